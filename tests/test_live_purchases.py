"""The purchase history of the order stream: corrections, arrival order, batch sizes and restarts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from rowcheck import assert_same_rows, duck, rows_of

from basketflow.plans import datasets
from basketflow.sources.tables import read_table
from basketflow.streaming import purchases


def test_history_equals_reference_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(datasets.live_purchase_history(spark, folder), duck(folder), purchases.PURCHASE_HISTORY_SQL)


@pytest.mark.parametrize(("parts", "files_per_trigger"), [(1, None), (5, 1), (5, 2)])
def test_arrival_order_and_restarts_do_not_matter(spark, sf0001, scratch, parts, files_per_trigger):
    orders, products = read_table(spark, sf0001, "fact_orders"), read_table(spark, sf0001, "dim_product")
    # Made-up later versions of two thirds of the orders: cancelled, moved to another customer or short of lines.
    kind = F.col("order_id") % 3
    changed = (orders.where(kind > 0).withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 50 days"))
               .withColumn("order_status", F.when(kind == 1, F.lit("CANCELLED")).otherwise(F.col("order_status")))
               .withColumn("user", F.when(F.col("order_id") % 2 == 0, F.struct(F.lit(77).cast("long").alias("id"))).otherwise(F.col("user")))
               .withColumn("details", F.slice("details", 1, 2)))
    every = orders.unionByName(changed)
    root = os.path.join(scratch, "orders-" + uuid.uuid4().hex)
    arrival = F.pmod(F.xxhash64("order_id", "loaded_at"), F.lit(parts))
    counts = []
    for part in range(parts):
        every.where(arrival == part).coalesce(1).write.parquet(f"{root}/source/part={part}")
        if part in (0, parts - 1):  # the stream stops in between and goes on from its checkpoint
            stream = purchases.order_stream(spark, f"{root}/source/*", orders.schema, files_per_trigger)
            purchases.start_history(stream, products, f"{root}/run").awaitTermination()
            counts.append(purchases.purchase_history(spark, f"{root}/run").count())
    every.write.parquet(f"{root}/all/fact_orders.parquet")
    products.write.parquet(f"{root}/all/dim_product.parquet")
    wanted = datasets.live_purchase_history(spark, f"{root}/all")
    found = purchases.purchase_history(spark, f"{root}/run")
    assert rows_of(found) == rows_of(wanted) and counts[-1] == wanted.count() > 0
    con = duck(sf0001)
    con.execute(f"CREATE OR REPLACE VIEW fact_orders AS SELECT * FROM read_parquet('{root}/all/fact_orders.parquet/*.parquet')")
    assert_same_rows(found, con, purchases.PURCHASE_HISTORY_SQL)
