"""Items bought in the same order, and where order lines drop out on the way to the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.curation import CURATED_LINES_SQL, CURATED_ORDERS_SQL
from basketflow.operators.skew import salted_join
from basketflow.operators.splits import ELIGIBLE_USERS_SQL


def bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items most typically in the same order as each item.

    ``similarity`` is the number of orders with both items divided by the orders with
    at least one of them.  Each pair of an order is counted once, in one direction, and
    counts are combined before the shuffle, so frequent pairs cost one row per task.
    """
    baskets = lines.where((F.col("has_gtin") == 1) & F.col("gtin").isNotNull()).select(
        "order_id", F.col("gtin").alias("item_id")).distinct()
    orders = baskets.groupBy("item_id").agg(F.count("*").alias("orders"))
    others = baskets.withColumnRenamed("item_id", "other_item_id")
    pairs = (baskets.join(others, "order_id").where(F.col("item_id") < F.col("other_item_id"))
             .groupBy("item_id", "other_item_id").agg(F.count("*").alias("orders_together")))
    either = F.col("orders") + F.col("other_orders") - F.col("orders_together")
    scored = (pairs.join(orders, "item_id")
              .join(orders.select(F.col("item_id").alias("other_item_id"), F.col("orders").alias("other_orders")),
                    "other_item_id")
              .select("item_id", "other_item_id", "orders_together",
                      (F.col("orders_together") / either).alias("similarity")))
    both = scored.unionByName(scored.select(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"),
                                            "orders_together", "similarity"))
    best = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), "other_item_id")
    return (both.withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < k)
            .select("item_id", "rank", "other_item_id", "orders_together", "similarity"))


def line_losses(lines: DataFrame, orders: DataFrame, eligible: DataFrame) -> DataFrame:
    """Lines, orders and share of lines per store and outcome.

    A line's outcome is the first reason that keeps it out of the training data (no
    code, broken code, guest, inactive user, last order), else ``training``.
    """
    users = eligible.select("user_id", "last_order_id", F.lit(True).alias("active"))
    known = salted_join(lines.join(orders.select("order_id", "user_id"), "order_id"), users, ["user_id"], "left",
                        salt_cols=["order_id"])
    outcome = (F.when(F.col("has_gtin") == 0, "no code").when(F.col("gtin").isNull(), "broken code")
               .when(F.col("user_id").isNull(), "guest").when(F.col("active").isNull(), "inactive user")
               .when(F.col("order_id") == F.col("last_order_id"), "last order").otherwise("training"))
    counts = known.groupBy("partner_id", outcome.alias("outcome")).agg(
        F.max("partner_name").alias("name"), F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"))
    store = Window.partitionBy("partner_id")  # one row per outcome
    return counts.select("partner_id", "outcome", F.max("name").over(store).alias("partner_name"), "lines", "orders",
                         (F.col("lines") / F.sum("lines").over(store)).alias("share"))


# Reference SQL (DuckDB) at the default scope, thresholds and k.

BOUGHT_TOGETHER_SQL = f"""
    WITH b AS (SELECT DISTINCT order_id, gtin AS item_id FROM ({CURATED_LINES_SQL}) WHERE has_gtin = 1 AND gtin IS NOT NULL),
    n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
    p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS orders_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id != y.item_id GROUP BY ALL),
    s AS (SELECT p.*, orders_together / (a.n + o.n - orders_together) AS similarity
          FROM p JOIN n a ON a.item_id = p.item_id JOIN n o ON o.item_id = p.other_item_id)
    SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) - 1 AS INTEGER) AS rank,
           other_item_id, orders_together, similarity
    FROM s QUALIFY rank < 10
"""

LINE_LOSSES_SQL = f"""
    WITH x AS (
      SELECT l.partner_id, l.partner_name, l.order_id,
             CASE WHEN l.has_gtin = 0 THEN 'no code' WHEN l.gtin IS NULL THEN 'broken code'
                  WHEN o.user_id IS NULL THEN 'guest' WHEN e.user_id IS NULL THEN 'inactive user'
                  WHEN l.order_id = e.last_order_id THEN 'last order' ELSE 'training' END AS outcome
      FROM ({CURATED_LINES_SQL}) l JOIN ({CURATED_ORDERS_SQL}) o ON o.order_id = l.order_id
      LEFT JOIN ({ELIGIBLE_USERS_SQL}) e ON e.user_id = o.user_id),
    c AS (SELECT partner_id, outcome, max(partner_name) AS name, count(*) AS lines, count(DISTINCT order_id) AS orders
          FROM x GROUP BY partner_id, outcome)
    SELECT partner_id, outcome, max(name) OVER (PARTITION BY partner_id) AS partner_name, lines, orders,
           lines / sum(lines) OVER (PARTITION BY partner_id) AS share
    FROM c
"""
