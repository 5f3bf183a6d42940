"""Recommendations that a customer can order: the best items of each store's own range.

A store's range is what it has sold to anyone.  Customers without a vector share the list that the
out-of-vocabulary vector gives at their store, so it is ranked once per store.

Scale notes: customers and range of a store are cut into blocks of bounded size that meet in
one task each, so the largest store is ranked by as many tasks as it needs.  Only k items per
customer and block are shuffled again to merge the blocks' lists.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.vectors import as_double_vector
from basketflow.operators.curation import CURATED_LINES_SQL, CURATED_ORDERS_SQL
from basketflow.operators.retrieval import OOV_USER, item_table, score_block
from basketflow.operators.serving import explode_ranked, lists_per_key
from basketflow.operators.skew import salted_join
from basketflow.session import materialize, ship_package


def store_sales(lines: DataFrame) -> DataFrame:
    """Distinct ``user_id, partner_id, item_id`` of order lines; lines without a usable code have a null item."""
    item = F.when(F.col("has_gtin") == 1, F.col("gtin")).alias("item_id")
    return lines.where(F.col("partner_id").isNotNull()).select("user_id", "partner_id", item).distinct()


def _in_blocks(rows: DataFrame, key: str, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a block number within their store, and the number of blocks of each store."""
    blocks = rows.groupBy("partner_id").agg(F.ceil(F.count("*") / block_rows).alias("_n"))
    numbered = salted_join(rows, blocks, ["partner_id"], salt_cols=[key])
    return numbered.withColumn("_block", F.pmod(F.xxhash64(key), F.col("_n"))).drop("_n"), blocks


def top_k_of_store(queries: DataFrame, ranges: DataFrame, k: int, query_block_rows: int = 20_000,
                   item_block_rows: int = 50_000) -> DataFrame:
    """``user_id, partner_id, shared, rank, item_id, score``: the k best items of the query's store, ties by item id.

    ``queries`` has ``user_id, partner_id, shared, _v`` and ``ranges`` has ``partner_id, item_id, _v``.
    """
    ship_package(queries.sparkSession)
    keys = ["user_id", "partner_id", "shared"]
    asked, query_blocks = _in_blocks(queries.withColumn("_excl", F.lit(None).cast("array<string>")), "user_id", query_block_rows)
    sold, item_blocks = _in_blocks(ranges, "item_id", item_block_rows)

    def for_each_block(rows: DataFrame, blocks: DataFrame, name: str, own: str) -> DataFrame:
        """Copy ``rows`` to every block of the other side."""
        met = salted_join(rows.withColumnRenamed("_block", own), blocks, ["partner_id"], salt_cols=[own])
        return met.withColumn(name, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1))).drop("_n")

    # Both sides stem from the same sales, so that their columns need names of their own.
    left = for_each_block(asked, item_blocks, "_ib", "_qb").groupBy("partner_id", "_qb", "_ib")
    right = for_each_block(sold, query_blocks, "_qb", "_ib").select(
        F.col("partner_id").alias("_store"), F.col("_qb").alias("_for"), F.col("_ib").alias("_of"), "item_id", "_v").groupBy("_store", "_for", "_of")

    def score(customers: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        return score_block(customers, items, keys, k)

    types = {f.name: f.dataType.simpleString() for f in queries.schema.fields}
    schema = ", ".join(f"{c} {types[c]}" for c in keys) + ", rank int, item_id string, score double"
    best = left.cogroup(right).applyInPandas(score, schema)
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "item_id")
    return best.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < k)


def recommend_per_store(sales: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, k: int = 10,
                        **block_rows: int) -> DataFrame:
    """``user_id, partner_id, rank, item_id, score`` for every store a customer has ordered from.

    ``sales`` comes from :func:`store_sales` and is read several times.  Without an out-of-vocabulary vector,
    customers who have none of their own get no list.
    """
    vectors = user_vectors.select("user_id", as_double_vector(F.col("vector")).alias("_v"))
    items = item_table(item_vectors).select("item_id", as_double_vector(F.col("vector")).alias("_v"))
    ranges = sales.select("partner_id", "item_id").distinct().join(items, "item_id")
    customers = sales.where(F.col("user_id").isNotNull()).select("user_id", "partner_id").distinct()
    unknown = customers.join(vectors, "user_id", "left_anti")
    shared = unknown.select("partner_id").distinct().withColumn("user_id", F.lit(OOV_USER).cast("bigint")).join(vectors, "user_id")
    columns = ["user_id", "partner_id", "shared", "_v"]
    queries = customers.join(vectors, "user_id").withColumn("shared", F.lit(False)).select(*columns).unionByName(
        shared.withColumn("shared", F.lit(True)).select(*columns))
    ranked = materialize(top_k_of_store(queries, ranges, k, **block_rows))
    lists = lists_per_key(ranked.where("shared"), ["partner_id"])
    result = ["user_id", "partner_id", "rank", "item_id", "score"]
    others = explode_ranked(salted_join(unknown, lists, ["partner_id"], salt_cols=["user_id"]), ["user_id", "partner_id"])
    return ranked.where(~F.col("shared")).select(*result).unionByName(others.select(*result))


# Reference SQL (DuckDB): the ten best items of every store a customer has ordered from.
RECOMMEND_PER_STORE_SQL = f"""
    WITH lines AS ({CURATED_LINES_SQL}), orders AS ({CURATED_ORDERS_SQL}),
    customers AS (
      SELECT DISTINCT user_id, partner_id FROM lines JOIN orders USING (order_id)
      WHERE user_id IS NOT NULL AND partner_id IS NOT NULL),
    ranges AS (SELECT DISTINCT partner_id, gtin FROM lines WHERE has_gtin = 1),
    vectors AS (
      SELECT c.*, coalesce(v.vector, (SELECT vector FROM user_vectors WHERE user_id = 0)) AS vector
      FROM customers c LEFT JOIN user_vectors v USING (user_id)),
    scores AS (
      SELECT c.user_id, c.partner_id, i.gtin AS item_id,
             list_dot_product(CAST(c.vector AS DOUBLE[]), CAST(i.vector AS DOUBLE[])) AS score
      FROM vectors c JOIN ranges r USING (partner_id) JOIN item_vectors i ON i.gtin = r.gtin WHERE c.vector IS NOT NULL)
    SELECT user_id, partner_id,
           CAST(row_number() OVER (PARTITION BY user_id, partner_id ORDER BY score DESC, item_id) - 1 AS INTEGER) AS rank,
           item_id, score
    FROM scores QUALIFY rank < 10
"""
