"""Training and holdout tables that follow the order table load by load.

The folder of these tables holds one subfolder per load:

- ``versions``: what the order versions that the load brought count for,
- ``tables``: the parts of ``train`` and ``test`` that it changed; a part holds the pairs of a fixed
  share of the customers,
- ``commit``: written last, one row per part with the folder that holds its current rows, and
  the load's counts.

Readers follow the newest commit.  A load that fails leaves none, so the tables stay as they were
and the next run does the load again.  Parts without a change stay where an earlier load wrote them,
and a load that brings no new order version writes nothing.

Scale notes: only customers whose orders a load touches are worked out again.  The narrow
versions (four columns) are the one thing that every load reads in full.  The driver handles
one row per part, never rows of the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import splits
from basketflow.session import materialize, run_stamp
from basketflow.streaming.purchases import version_items

VERSIONS = "order_id long, loaded long, user_id long, item_id string"
PAIRS = "user_id long, item_id string"
COMMIT = "load_month date, table_name string, part int, path string, added long, removed long, rows long"
LOG = ["load_month", "table_name", "added", "removed", "rows"]
TABLES = ("train", "test")


@dataclass(frozen=True)
class Upkeep:
    """The tables under ``folder``, cut into ``parts`` (fixed for the life of the folder)."""

    spark: SparkSession
    folder: str
    parts: int = 32
    rule: splits.Eligibility = splits.DEFAULT_ELIGIBILITY

    def commits(self) -> DataFrame:
        """All commits, each row with its load's folder name in ``load``."""
        try:
            rows = self.spark.read.schema(COMMIT).parquet(f"{self.folder}/load=*/commit")
        except AnalysisException:  # no load yet
            return self.spark.createDataFrame([], COMMIT + ", load string")
        return rows.withColumn("load", F.regexp_extract(F.col("_metadata.file_path"), "/load=([^/]+)/commit/", 1))

    def loads(self) -> list[str]:
        """Folder names of the committed loads, oldest first."""
        found = self.commits().inputFiles()
        return sorted({part.removeprefix("load=") for file in found for part in file.split("/") if part.startswith("load=")})

    def current_parts(self, loads: list[str] | None = None) -> dict[tuple[str, int], tuple[str | None, int]]:
        """Folder and number of rows of every part after the newest commit; a part without rows has no folder."""
        loads = self.loads() if loads is None else loads
        if not loads:
            return {}
        newest = self.spark.read.schema(COMMIT).parquet(f"{self.folder}/load={loads[-1]}/commit")
        return {(r["table_name"], r["part"]): (r["path"], r["rows"]) for r in newest.collect()}

    def table(self, name: str, parts: dict | None = None) -> DataFrame:
        """``user_id, item_id`` of the table ``name`` as the newest commit left it."""
        found = self.current_parts() if parts is None else parts
        return self._read(PAIRS, sorted(path for (table, _), (path, _) in found.items() if table == name and path))

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        """Per load month and table, the pairs gained and lost, and those it had afterwards."""
        per_load = self.commits().groupBy("load", "load_month", "table_name").agg(*[F.sum(c).alias(c) for c in LOG[2:]])
        return per_load.groupBy("load_month", "table_name").agg(
            F.sum("added").alias("added"), F.sum("removed").alias("removed"), F.max_by("rows", "load").alias("rows"))

    def add_load(self, month, orders: DataFrame, dim_product: DataFrame) -> bool:
        """Bring both tables up to date with the order versions of a load; False if it has none that are new."""
        loads = self.loads()
        known = self._read(VERSIONS, [f"{self.folder}/load={load}/versions" for load in loads])
        items = version_items(orders, dim_product).select("order_id", "loaded", "user_id", "item_id").distinct()
        target = f"{self.folder}/load={run_stamp()}"
        fresh = materialize(items.join(known.select("order_id", "loaded").distinct(), ["order_id", "loaded"], "left_anti"))
        if fresh.isEmpty():
            return False
        fresh.write.mode("errorifexists").parquet(f"{target}/versions")

        before = self.current_parts(loads)
        versions = known.unionByName(fresh)
        # A later version can give an order to another customer, so customers of every version count.
        bought = versions.where(F.col("item_id").isNotNull())
        customers = materialize(bought.join(fresh.select("order_id"), "order_id", "left_semi").select("user_id").distinct())
        counts = {}
        if not customers.isEmpty():
            changes = materialize(self._changes(versions, customers, before))
            counts = {(r["table_name"], r["part"]): (r["added"], r["removed"]) for r in changes.groupBy("table_name", "part").agg(
                F.count_if(F.col("new") & ~F.col("old")).alias("added"),
                F.count_if(F.col("old") & ~F.col("new")).alias("removed")).collect()}
        changed = [key for key, found in counts.items() if any(found)]
        if changed:
            self._write_parts(changed, changes, before, f"{target}/tables")
        commit = []
        for key in ((name, part) for name in TABLES for part in range(self.parts)):
            added, removed = counts.get(key, (0, 0))
            path, rows = before.get(key, (None, 0))
            rows += added - removed
            if key in changed:
                path = f"{target}/tables/table_name={key[0]}/part={key[1]}" if rows else None
            commit.append((month, *key, path, added, removed, rows))
        self.spark.createDataFrame(commit, COMMIT).coalesce(1).write.mode("errorifexists").parquet(f"{target}/commit")
        return True

    def _part(self) -> F.Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self.parts)).cast("int").alias("part")

    def _changes(self, versions: DataFrame, customers: DataFrame, before: dict) -> DataFrame:
        """All pairs that ``customers`` had (``old``) or have now (``new``), in either table."""
        newest = versions.groupBy("order_id").agg(F.max("loaded").alias("loaded"))
        purchases = materialize(versions.where(F.col("item_id").isNotNull()).join(customers, "user_id", "left_semi")
                                .join(newest, ["order_id", "loaded"], "left_semi"))
        items = splits.user_items(purchases)
        eligible = splits.eligible_users(splits.user_activity(purchases), self.rule)
        now = {"train": splits.train_split(items, eligible), "test": splits.holdout_split(items, eligible)}
        both = None
        for name in TABLES:
            old = self.table(name, before).join(customers, "user_id", "left_semi")
            rows = old.select("*", F.lit(True).alias("old"), F.lit(False).alias("new")).unionByName(
                now[name].select("*", F.lit(False).alias("old"), F.lit(True).alias("new"))).withColumn("table_name", F.lit(name))
            both = rows if both is None else both.unionByName(rows)
        return both.groupBy("table_name", "user_id", "item_id").agg(
            F.bool_or("old").alias("old"), F.bool_or("new").alias("new")).withColumn("part", self._part())

    def _write_parts(self, changed: list[tuple[str, int]], changes: DataFrame, before: dict, target: str) -> None:
        """Write the changed parts anew: the new pairs of customers the load touched, and the old ones of all others."""
        columns = ["table_name", "part", "user_id", "item_id"]
        wanted = self.spark.createDataFrame(changed, "table_name string, part int")
        rows = changes.where("new").join(F.broadcast(wanted), ["table_name", "part"], "left_semi").select(*columns)
        for name in TABLES:
            old = self.table(name, {key: before[key] for key in changed if key in before})
            untouched = old.join(changes.where(F.col("old") & (F.col("table_name") == name)), ["user_id", "item_id"], "left_anti")
            rows = rows.unionByName(untouched.select(F.lit(name).alias("table_name"), self._part(), "user_id", "item_id"))
        rows.hint("rebalance", "table_name", "part").write.mode("errorifexists").partitionBy("table_name", "part").parquet(target)
