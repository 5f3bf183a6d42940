"""Leave-last-order-out datasets built from valid purchases.

A *valid purchase* is an in-scope order line with a user, a non-null item code
and ``has_gtin = 1``.  A user's *last order* is the greatest valid order id
(not the latest in time).  Eligible users have enough distinct items and
orders; their last order is held out.

Scale notes: purchases are first reduced to one row per ``(user, item)`` with
the first and last order that contains the item.  Every user-keyed join then
sees at most one row per item a user bought, so a heavy account cannot put a
large share of all lines into one task.  Joins that must see individual
orders are keyed by ``order_id``, and the one join of orders with users is
salted (:func:`basketflow.operators.skew.salted_join`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.calendar import utc_hour, utc_weekday
from basketflow.operators.curation import DEFAULT_SCOPE, OrderScope, scoped_lines
from basketflow.operators.skew import salted_join


@dataclass(frozen=True)
class Eligibility:
    """Inclusive thresholds on a user's distinct items and orders."""

    min_items: int = 5
    min_orders: int = 2
    max_orders: int | None = None


DEFAULT_ELIGIBILITY = Eligibility()


def valid_purchases(fact: DataFrame, dim_product: DataFrame, scope: OrderScope = DEFAULT_SCOPE) -> DataFrame:
    """``user_id, order_id, item_id, timestamp, partner_id`` for every valid purchase line.

    Every consumer of purchases works on distinct values (pairs, counts of
    distinct ids, first and last orders), so copied order rows need not be
    removed first.
    """
    lines = scoped_lines(fact, dim_product, scope, order_columns={
        "user_id": F.col("user.id"), "timestamp": F.col("registered_at")}, drop_copies=False)
    return (lines.where(F.col("user_id").isNotNull() & F.col("gtin").isNotNull() & (F.col("has_gtin") == 1))
            .select("user_id", "order_id", F.col("gtin").alias("item_id"), "timestamp", "partner_id"))


def user_items(purchases: DataFrame) -> DataFrame:
    """One row per ``(user_id, item_id)`` with the first and last order containing the item."""
    return purchases.groupBy("user_id", "item_id").agg(
        F.min("order_id").alias("first_order_id"), F.max("order_id").alias("last_item_order_id"))


def user_activity(purchases: DataFrame) -> DataFrame:
    """Per user: distinct items, distinct orders and the greatest order id."""
    return purchases.groupBy("user_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"),
        F.max("order_id").alias("last_order_id"))


def eligible_users(activity: DataFrame, rule: Eligibility = DEFAULT_ELIGIBILITY) -> DataFrame:
    """Users of ``activity`` within the inclusive thresholds."""
    cond = (F.col("n_items") >= rule.min_items) & (F.col("n_orders") >= rule.min_orders)
    if rule.max_orders is not None:
        cond = cond & (F.col("n_orders") <= rule.max_orders)
    return activity.where(cond).select("user_id", "n_items", "n_orders", "last_order_id")


def train_split(items: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct ``(user_id, item_id)`` bought by an eligible user in an order before the last.

    An item qualifies when its first order precedes the user's last order.
    """
    return (items.join(eligible.select("user_id", "last_order_id"), "user_id")
            .where(F.col("first_order_id") < F.col("last_order_id"))
            .select("user_id", "item_id"))


def holdout_split(items: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct ``(user_id, item_id)`` of each eligible user's last order."""
    return (items.join(eligible.select("user_id", "last_order_id"), "user_id")
            .where(F.col("last_item_order_id") == F.col("last_order_id"))
            .select("user_id", "item_id"))


def bought_items(items: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct items any eligible user bought, last order included."""
    return items.join(eligible.select("user_id"), "user_id", "left_semi").select("item_id").distinct()


def candidate_items(items: DataFrame, eligible: DataFrame, attributes: DataFrame) -> DataFrame:
    """Candidate table: item id with category, brand and age as strings ('' or null when missing)."""
    attrs = attributes.select(F.col("gtin").alias("item_id"), "category_id", "brand_id", "age")
    return bought_items(items, eligible).join(attrs, "item_id").select(
        "item_id",
        F.coalesce(F.col("category_id").cast("string"), F.lit("")).alias("category_id"),
        F.coalesce(F.col("brand_id").cast("string"), F.lit("")).alias("brand_id"),
        F.col("age").cast("string").alias("age"))


def eligible_user_features(user_attrs: DataFrame, eligible: DataFrame) -> DataFrame:
    """City (as text), platform and segment ('Not set' when missing) of eligible users."""
    return user_attrs.join(eligible.select("user_id"), "user_id", "left_semi").select(
        "user_id", F.col("city_id").cast("string").alias("city_id"), "platform",
        F.coalesce(F.col("segment"), F.lit("Not set")).alias("segment"))


def non_last_orders(purchases: DataFrame, eligible: DataFrame) -> DataFrame:
    """Order ids of eligible users other than their last order (one row per order)."""
    orders = purchases.select("user_id", "order_id").distinct()
    return (salted_join(orders, eligible.select("user_id", "last_order_id"), ["user_id"], salt_cols=["order_id"])
            .where(F.col("order_id") != F.col("last_order_id")).select("order_id"))


def context_train_split(purchases: DataFrame, eligible: DataFrame, attributes: DataFrame) -> DataFrame:
    """Distinct purchases outside the last order with weekday, hour, store, category, brand and age.

    Missing ids are -1 and a missing age is 1000.
    """
    keep = non_last_orders(purchases, eligible)
    rows = purchases.join(keep, "order_id", "left_semi")
    attrs = attributes.where(F.col("gtin").isNotNull()).select(
        F.col("gtin").alias("item_id"), "category_id", "brand_id", "age")
    return (rows.join(attrs, "item_id", "left").select(
        "user_id",
        utc_weekday(F.col("timestamp")).alias("dow"),
        utc_hour(F.col("timestamp")).alias("hod"),
        "item_id",
        F.coalesce(F.col("partner_id"), F.lit(-1)).cast("bigint").alias("partner_id"),
        F.coalesce(F.col("category_id"), F.lit(-1)).cast("bigint").alias("category_id"),
        F.coalesce(F.col("brand_id"), F.lit(-1)).cast("bigint").alias("brand_id"),
        F.coalesce(F.col("age"), F.lit(1000)).cast("bigint").alias("age"),
    ).distinct())


def context_holdout_queries(purchases: DataFrame, eligible: DataFrame) -> DataFrame:
    """``(user_id, dow, hod)`` of each eligible user's last order."""
    last = eligible.select(F.col("last_order_id").alias("order_id"))
    rows = purchases.join(last, "order_id", "left_semi")
    return rows.select("user_id", utc_weekday(F.col("timestamp")).alias("dow"),
                       utc_hour(F.col("timestamp")).alias("hod")).distinct()


def _attributes_sql() -> str:
    from basketflow.operators.curation import CURATED_PRODUCT_ATTRIBUTES_SQL
    return CURATED_PRODUCT_ATTRIBUTES_SQL


# Reference SQL (DuckDB) for the datasets at default scope and thresholds.

VALID_PURCHASES_SQL = """
    WITH cur AS (
      SELECT f.* FROM fact_orders f
      JOIN (SELECT order_id, max(loaded_at) AS loaded_at FROM fact_orders GROUP BY order_id) l
        USING (order_id, loaded_at)
      QUALIFY row_number() OVER (PARTITION BY f.order_id) = 1),
    scoped AS (
      SELECT * FROM cur
      WHERE registered_date BETWEEN DATE '2020-09-01' AND DATE '2021-09-30'
        AND order_status = 'CONFIRMED' AND business_type.business_type_id = 2 AND country.country_id = 3),
    exploded AS (
      SELECT order_id, "user".id AS user_id, registered_at, restaurant.id AS partner_id,
             unnest(details) AS d FROM scoped),
    flat AS (
      SELECT e.order_id, e.user_id, e.registered_at, e.partner_id,
             string_split(e.d.integration_code, '-') AS parts, p.gtin AS dim_gtin
      FROM exploded e LEFT JOIN dim_product p ON p.id = e.d.product.product_id),
    coded AS (
      SELECT order_id, user_id, registered_at, partner_id,
             lpad(CASE WHEN parts[1] IN ('D', 'P') THEN parts[3]
                       WHEN parts[1] IN ('S', 'G') THEN parts[4] ELSE dim_gtin END, 14, '0') AS gtin,
             CASE WHEN parts[1] IN ('D', 'P', 'S', 'G') OR dim_gtin IS NOT NULL THEN 1 ELSE 0 END AS has_gtin
      FROM flat)
    SELECT user_id, order_id, gtin AS item_id, registered_at, partner_id FROM coded
    WHERE user_id IS NOT NULL AND gtin IS NOT NULL AND has_gtin = 1
"""

ELIGIBLE_USERS_SQL = f"""
    WITH p AS ({VALID_PURCHASES_SQL})
    SELECT user_id, count(DISTINCT item_id) AS n_items, count(DISTINCT order_id) AS n_orders,
           max(order_id) AS last_order_id
    FROM p GROUP BY user_id
    HAVING count(DISTINCT item_id) >= 5 AND count(DISTINCT order_id) >= 2
"""

TRAIN_SPLIT_SQL = f"""
    WITH p AS ({VALID_PURCHASES_SQL}), e AS ({ELIGIBLE_USERS_SQL})
    SELECT DISTINCT p.user_id, p.item_id FROM p JOIN e USING (user_id) WHERE p.order_id != e.last_order_id
"""

HOLDOUT_SPLIT_SQL = f"""
    WITH p AS ({VALID_PURCHASES_SQL}), e AS ({ELIGIBLE_USERS_SQL})
    SELECT DISTINCT p.user_id, p.item_id FROM p JOIN e ON p.user_id = e.user_id AND p.order_id = e.last_order_id
"""

CONTEXT_HOLDOUT_QUERIES_SQL = f"""
    WITH p AS ({VALID_PURCHASES_SQL}), e AS ({ELIGIBLE_USERS_SQL})
    SELECT DISTINCT p.user_id, CAST(dayofweek(timezone('UTC', p.registered_at)) + 1 AS INTEGER) AS dow,
           CAST(hour(timezone('UTC', p.registered_at)) AS INTEGER) AS hod
    FROM p JOIN e ON p.user_id = e.user_id AND p.order_id = e.last_order_id
"""

CONTEXT_TRAIN_SPLIT_SQL = f"""
    WITH p AS ({VALID_PURCHASES_SQL}), e AS ({ELIGIBLE_USERS_SQL}),
    a AS (SELECT * FROM ({_attributes_sql()}) WHERE gtin IS NOT NULL)
    SELECT DISTINCT p.user_id,
           CAST(dayofweek(timezone('UTC', p.registered_at)) + 1 AS INTEGER) AS dow,
           CAST(hour(timezone('UTC', p.registered_at)) AS INTEGER) AS hod,
           p.item_id, coalesce(p.partner_id, -1) AS partner_id, coalesce(a.category_id, -1) AS category_id,
           coalesce(a.brand_id, -1) AS brand_id, coalesce(a.age, 1000) AS age
    FROM p JOIN e ON p.user_id = e.user_id AND p.order_id != e.last_order_id
    LEFT JOIN a ON a.gtin = p.item_id
"""

CANDIDATE_ITEMS_SQL = f"""
    WITH p AS ({VALID_PURCHASES_SQL}), e AS ({ELIGIBLE_USERS_SQL}), a AS ({_attributes_sql()}),
    items AS (SELECT DISTINCT item_id FROM p WHERE user_id IN (SELECT user_id FROM e))
    SELECT i.item_id, coalesce(CAST(a.category_id AS VARCHAR), '') AS category_id,
           coalesce(CAST(a.brand_id AS VARCHAR), '') AS brand_id, CAST(a.age AS VARCHAR) AS age
    FROM items i JOIN a ON a.gtin = i.item_id
"""


def _user_attributes_sql() -> str:
    from basketflow.operators.curation import CURATED_USER_ATTRIBUTES_SQL
    return CURATED_USER_ATTRIBUTES_SQL


ELIGIBLE_USER_FEATURES_SQL = f"""
    WITH a AS ({_user_attributes_sql()}), e AS ({ELIGIBLE_USERS_SQL})
    SELECT user_id, CAST(city_id AS VARCHAR) AS city_id, platform, coalesce(segment, 'Not set') AS segment
    FROM a WHERE user_id IN (SELECT user_id FROM e)
"""
