"""Dense row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted by the ordering, each partition
counts its rows, a running sum over those few counts gives every partition
its offset, and each row's number is its offset plus its index within the
partition.  The sorted rows are checkpointed first so that both passes see
the same partitioning even if executors are lost and tasks re-run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import materialize

_LOW_BITS = 33  # monotonically_increasing_id puts the row index in the low 33 bits


def number_rows(df: DataFrame, order_cols: list, group_cols: list | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: 0-based position of each row within its group in ``order_cols`` order.

    ``order_cols`` must order rows totally within a group (ties get an arbitrary
    but fixed order).  Groups may be arbitrarily large.
    """
    group_cols = list(group_cols or [])
    keys = [*group_cols, *order_cols]
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Range partitioning samples its input before the checkpoint writes it;
    # keeping the input for both passes avoids computing its lineage twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (kept.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_rid", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    kept.unpersist()
    ordered = ordered.withColumn("_idx", F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOW_BITS))
    # Per (group, partition): row count and index of the group's first row there
    # (rows of one group are contiguous within a partition).  At most
    # groups x partitions rows, so the running sum over them is small.
    stats = ordered.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(*group_cols, "_pid", "_first",
                           F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    out = (ordered.join(F.broadcast(offsets) if not group_cols else offsets, [*group_cols, "_pid"])
           .withColumn("_pos", F.col("_off") + F.col("_idx") - F.col("_first")))
    return out.drop("_pid", "_rid", "_idx", "_off", "_first")


def running_sum(df: DataFrame, order_cols: list, value_col: str, out_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows strictly before each row.

    Same scheme as :func:`number_rows`: a window runs only within one range
    partition, and partition totals (one row per partition) give the offsets.
    """
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (kept.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id()))
    ordered = materialize(ordered)
    kept.unpersist()
    totals = ordered.groupBy("_pid").agg(F.sum(value_col).alias("_tot"))
    w_all = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_tot").over(w_all), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_loc", F.coalesce(F.sum(value_col).over(w_in), F.lit(0)))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_off") + F.col("_loc")).drop("_pid", "_off", "_loc"))
