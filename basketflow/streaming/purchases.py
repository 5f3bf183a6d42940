"""Every customer's purchase history, kept current from the stream of order versions.

An order may arrive in several versions, in any order and however late; the one loaded
last is its only truth.  Keyed state remembers, order by order, what its newest version so far
counted for.  A newer version first takes back whatever of that no longer holds and then adds
its own purchases, as rows of a change log with ``change`` -1 and +1.  A micro-batch
therefore costs as much as its own orders, whatever the length of the history.

Spark writes the log exactly once, and a restart goes on from the checkpoint.  The history
is the sum of the log, so it does not depend on how the orders were cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketflow.operators.curation import DEFAULT_SCOPE, OrderScope, coded_lines
from basketflow.session import ship_package

CHANGES = "user_id long, item_id string, order_id long, registered long, change int"
COUNTED = "order_id array<long>, loaded array<long>, user_id array<long>, registered array<long>, items array<array<string>>"
BLOCK = 64  # order ids that share a state row: calling Python once per order would cost more than the work itself


def order_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The raw order table under ``path`` (a Parquet file, folder or glob) as a stream."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(path)


def version_items(orders: DataFrame, dim_product: DataFrame, scope: OrderScope = DEFAULT_SCOPE) -> DataFrame:
    """``order_id, loaded, user_id, registered, item_id`` for every order version; times in microseconds.

    Versions that count for nothing, being out of scope or without valid items, keep a row with
    a null item, as they can still overrule an earlier version.
    """
    counts = scope.predicate() & F.col("user.id").isNotNull()
    lines = coded_lines(orders, dim_product, {
        "loaded": F.unix_micros("loaded_at"), "user_id": F.coalesce("user.id", F.lit(0)), "registered": F.unix_micros("registered_at"),
    }, details=F.when(counts, F.col("details")))
    return lines.select("order_id", "loaded", "user_id", "registered",
                        F.when(F.col("has_gtin") == 1, F.col("gtin")).alias("item_id"))


class Version(NamedTuple):
    """What an order version counts for."""

    loaded: int
    user: int
    registered: int
    items: set[str]

    def purchases(self) -> set[tuple[int, str, int]]:
        return {(self.user, item, self.registered) for item in self.items}


def correct_orders(key: tuple, lines: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that newly arrived versions of a block of orders make to the purchases counted so far."""
    counted = {order: Version(*v, set(items)) for order, *v, items in zip(*state.get, strict=True)} if state.exists else {}
    arrived: dict[int, Version] = {}
    for part in lines:
        for order, loaded, user, registered, item in zip(
                *(part[c].tolist() for c in ("order_id", "loaded", "user_id", "registered", "item_id")), strict=True):
            if order not in arrived or loaded > arrived[order].loaded:
                arrived[order] = Version(loaded, user, registered, set())
            if loaded == arrived[order].loaded and item is not None:
                arrived[order].items.add(item)
    changes = []
    for order, now in arrived.items():
        before = counted.get(order)
        if before is None or now.loaded > before.loaded:
            counted[order] = now
            old, new = before.purchases() if before else set(), now.purchases()
            changes += [(user, item, order, registered, change) for rows, change in ((old - new, -1), (new - old, 1))
                        for user, item, registered in rows]
    state.update(tuple(map(list, zip(*[(order, *v[:3], sorted(v.items)) for order, v in counted.items()], strict=True))))
    if changes:
        yield pd.DataFrame(changes, columns=["user_id", "item_id", "order_id", "registered", "change"])


def start_history(orders: DataFrame, dim_product: DataFrame, folder: str, scope: OrderScope = DEFAULT_SCOPE,
                  available_now: bool = True) -> StreamingQuery:
    """Start (or go on) writing the change log of an order stream under ``folder``."""
    ship_package(orders.sparkSession)
    lines = version_items(orders, dim_product, scope).withColumn("block", F.expr(f"order_id div {BLOCK}"))
    changes = lines.groupBy("block").applyInPandasWithState(
        correct_orders, CHANGES, COUNTED, "append", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.format("parquet").option("path", f"{folder}/changes").option(
        "checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, item_id, orders, first_bought, last_bought`` after all batches written so far."""
    changes = spark.read.schema(CHANGES).parquet(f"{folder}/changes")
    counted = changes.groupBy("user_id", "item_id", "order_id", "registered").agg(F.sum("change").alias("n")).where("n > 0")
    return counted.groupBy("user_id", "item_id").agg(
        F.count("*").alias("orders"), F.timestamp_micros(F.min("registered")).alias("first_bought"),
        F.timestamp_micros(F.max("registered")).alias("last_bought"))


# Reference SQL (DuckDB): the history after the whole order table has arrived.
PURCHASE_HISTORY_SQL = """
    WITH current_versions AS (
      SELECT DISTINCT ON (order_id) * FROM fact_orders ORDER BY order_id, loaded_at DESC),
    lines AS (
      SELECT order_id, "user".id AS user_id, registered_at, unnest(details) AS d FROM current_versions
      WHERE registered_date BETWEEN DATE '2020-09-01' AND DATE '2021-09-30' AND order_status = 'CONFIRMED'
        AND business_type.business_type_id = 2 AND country.country_id = 3 AND "user".id IS NOT NULL),
    coded AS (
      SELECT order_id, user_id, registered_at, string_split(d.integration_code, '-') AS parts, p.gtin AS product_gtin
      FROM lines LEFT JOIN dim_product p ON p.id = d.product.product_id),
    items AS (
      SELECT order_id, user_id, registered_at,
             lpad(CASE WHEN parts[1] IN ('D', 'P') THEN parts[3] WHEN parts[1] IN ('S', 'G') THEN parts[4]
                       ELSE product_gtin END, 14, '0') AS item_id
      FROM coded)
    SELECT user_id, item_id, count(DISTINCT order_id) AS orders, min(registered_at) AS first_bought,
           max(registered_at) AS last_bought
    FROM items WHERE item_id IS NOT NULL GROUP BY user_id, item_id
"""
