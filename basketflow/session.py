"""Session settings and shared storage locations.

Jobs in this library read their inputs from paths given as arguments.  They
write published tables under an output root and cut long lineages with
``DataFrame.checkpoint`` under the session's checkpoint folder.  Both folders
come from the session, so on a cluster they point at shared storage.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings this library is tuned for.  Adaptive execution re-plans joins at
# run time (broadcast when a side measures small, sort-merge otherwise) and
# splits skewed partitions, which covers the heavy store and heavy account in
# order data.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    # Streams remember every order and request they have seen, which memory alone can't hold.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_KEY = "spark.basketflow.output.dir"
# Set to "false" where executors already have this package installed (e.g. --py-files).
SHIP_PACKAGE_KEY = "spark.basketflow.shipPackage"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "basketflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_trailing(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: ``spark.basketflow.output.dir`` or the SQL warehouse."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/basketflow"
    return _strip_trailing(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    When the session names none, a folder under the output root is used, which
    on a cluster is shared storage like the warehouse itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    folder = configured or output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_stamp() -> str:
    """A unique, time-ordered name for one run's output version."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a new version of the table ``name``."""
    return f"{output_root(spark)}/{name}/v={run_stamp()}"


def name_for(name: str, source: str) -> str:
    """``name`` for what was made from the folder ``source``, so that results of other folders stay apart."""
    return f"{name}/of={hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def publish_table(df: DataFrame, name: str, path: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace the table ``name`` with the rows of ``df``.

    Each run writes a new version folder and then points the session's view
    ``name`` at it, so readers switch at once and nothing is deleted.  The
    returned DataFrame reads the written files, which also cuts the lineage.
    """
    spark = df.sparkSession
    target = path or new_output_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    published = spark.read.parquet(target).select(*df.columns)
    published.createOrReplaceTempView(name)
    return published


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The latest version of the table ``name``, published by this session or any other."""
    base = f"{output_root(spark)}/{name}"
    versions = {part for file in spark.read.parquet(base).inputFiles() for part in file.split("/") if part.startswith("v=")}
    return spark.read.parquet(f"{base}/{max(versions)}")


def latest_version(spark: SparkSession, name: str, last_part: str) -> str | None:
    """Folder of the newest version of ``name`` that has ``last_part``, the part written last; None without one."""
    base = f"{output_root(spark)}/{name}"
    try:
        files = spark.read.text(f"{base}/v=*/{last_part}").inputFiles()
    except AnalysisException:  # no such path
        return None
    versions = {part for file in files for part in file.split("/") if part.startswith("v=")}
    return f"{base}/{max(versions)}" if versions else None


def stored_once(spark: SparkSession, name: str, sources: list[str], settings: str,
                build: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``build``, written once for each state of the Parquet ``sources`` and read back from then on.

    A state is the set of files with their sizes and times, so that new or changed files lead to a new
    version, and a run on unchanged sources writes nothing.  ``settings`` names what else the rows depend on.
    """
    file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = reduce(DataFrame.unionByName, [spark.read.parquet(s).select(*file) for s in sources]).distinct()
    state = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    base = name_for(name, repr((*state, settings)))
    path = latest_version(spark, base, "complete")
    if path is None:
        path = new_output_path(spark, base)
        build().write.mode("errorifexists").parquet(f"{path}/rows")
        spark.range(1).selectExpr("string(id)").write.mode("errorifexists").text(f"{path}/complete")
    return spark.read.parquet(f"{path}/rows")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it.

    Used where a result feeds several later steps or an iterative loop; the
    checkpoint is reliable storage, so lost executors do not recompute lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Operators that run Python inside tasks (Arrow-batched pandas functions)
    call this once per SparkContext; the zipped package is distributed by
    Spark itself, so it also reaches executors of a cluster.
    """
    import os
    import sys
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or spark.conf.get(SHIP_PACKAGE_KEY, "true").lower() == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="basketflow-pyfiles-")
    archive = os.path.join(folder, "basketflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    if os.path.dirname(package_dir) not in sys.path:
        sys.path.append(os.path.dirname(package_dir))
    _SHIPPED.add(key)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least the session's default parallelism.

    Used before CPU-heavy per-row stages (scoring against a catalogue) whose
    input may be a handful of large files; inputs of at least as many files are
    left as they are.  Files are counted without running a job.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= target else df.repartition(target)
