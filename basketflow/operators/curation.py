"""Curation of raw order facts into flat order, line, product and user tables.

The raw fact table holds one row per *version* of an order.  Every job first
keeps each order's current version (greatest ``loaded_at``) and only then
applies its scope, so an earlier version never decides whether an order counts.

Scale notes: the current version is found with a narrow ``(order_id,
loaded_at)`` aggregate over all rows, while the wide rows (with their nested
line arrays) are filtered by scope at the Parquet scan before they are
shuffled.  The dimension tables are catalogue-sized; adaptive execution
broadcasts them when they measure small and sort-merges otherwise.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.calendar import utc_date
from basketflow.functions.codes import code_gtin, code_has_gtin


@dataclass(frozen=True)
class OrderScope:
    """Which orders a job looks at: a registration-date range and three equalities.

    ``None`` drops a condition; without ``start`` orders of any date count.
    """

    start: str | None = "2020-09-01"
    end: str = "2021-09-30"
    business_type_id: int | None = 2
    order_status: str | None = "CONFIRMED"
    country_id: int | None = 3

    def predicate(self) -> Column:
        d = F.col("registered_date")
        cond = d.isNotNull() if self.start is None else d.between(
            F.lit(_dt.date.fromisoformat(self.start)), F.lit(_dt.date.fromisoformat(self.end)))
        if self.order_status is not None:
            cond = cond & (F.col("order_status") == F.lit(self.order_status))
        if self.business_type_id is not None:
            cond = cond & (F.col("business_type.business_type_id") == F.lit(self.business_type_id))
        if self.country_id is not None:
            cond = cond & (F.col("country.country_id") == F.lit(self.country_id))
        return cond

    def with_(self, **changes) -> "OrderScope":
        return OrderScope(**{**self.__dict__, **changes})


DEFAULT_SCOPE = OrderScope()
DEFAULT_AS_OF = "2021-09-30"


def current_orders(fact: DataFrame, where: Column | None = None, drop_copies: bool = True) -> DataFrame:
    """One row per order: its current version, kept only when it satisfies ``where``.

    The greatest ``loaded_at`` of every order is computed over all versions;
    versions matching ``where`` join it on ``order_id`` and ``loaded_at``.
    Rows equal in both keys are copies, so one of each is kept; consumers that
    only use distinct values or minima and maxima pass ``drop_copies=False``
    and skip that aggregation of the wide rows.
    """
    latest = fact.groupBy("order_id").agg(F.max("loaded_at").alias("loaded_at"))
    rows = fact if where is None else fact.where(where)
    if drop_copies:
        # Copies collapse in the map-side partial aggregate, before the wide rows
        # are shuffled, so even a very large group of copies costs one row per task.
        rows = rows.dropDuplicates(["order_id", "loaded_at"])
    return rows.join(latest, ["order_id", "loaded_at"], "left_semi")


def curate_orders(fact: DataFrame, scope: OrderScope = DEFAULT_SCOPE) -> DataFrame:
    """Flat in-scope order table: ``user_id, is_pre_order, pickup, discount_type, order_id, timestamp``."""
    return current_orders(fact, scope.predicate()).select(
        F.col("user.id").alias("user_id"),
        "is_pre_order", "pickup", "discount_type", "order_id",
        F.col("registered_at").alias("timestamp"),
    )


def scoped_lines(fact: DataFrame, dim_product: DataFrame, scope: OrderScope = DEFAULT_SCOPE,
                 order_columns: dict[str, Column] | None = None, drop_copies: bool = True) -> DataFrame:
    """Order lines of in-scope current orders with their item code.

    ``order_columns`` carries order-level fields (user, time) onto each line
    through the explode, which saves joining the lines back to their orders.
    With ``drop_copies=False`` copied order rows repeat their lines, which is
    harmless for set-valued consumers (distinct pairs, distinct counts, min/max).
    """
    return coded_lines(current_orders(fact, scope.predicate(), drop_copies), dim_product, order_columns)


def coded_lines(orders: DataFrame, dim_product: DataFrame, order_columns: dict[str, Column] | None = None,
                details: Column | None = None) -> DataFrame:
    """The lines of raw order rows with ``gtin`` and ``has_gtin``; ``orders`` may be a stream.

    With ``details`` its lines are taken instead, and orders without any keep one row of nulls.
    """
    exploded = orders.select(
        "order_id",
        *[c.alias(n) for n, c in (order_columns or {}).items()],
        F.col("restaurant.id").alias("partner_id"),
        F.col("restaurant.name").alias("partner_name"),
        (F.explode("details") if details is None else F.explode_outer(details)).alias("line"),
    ).select(
        "*",
        F.col("line.integration_code").alias("integration_code"),
        F.col("line.product_name").alias("product_name"),
        F.col("line.product.product_id").alias("product_id"),
    ).drop("line")
    dim = dim_product.select(F.col("id").alias("_dim_id"), F.col("gtin").alias("_dim_gtin"),
                             F.col("date_created").alias("_dim_created"))
    joined = exploded.join(dim, exploded.product_id == dim._dim_id, "left")
    return joined.select(
        "*",
        code_gtin(F.col("integration_code"), F.col("_dim_gtin")).alias("gtin"),
        code_has_gtin(F.col("integration_code"), F.col("_dim_gtin")).alias("has_gtin"),
    )


LINE_COLUMNS = ["order_id", "gtin", "has_gtin", "integration_code", "product_id", "product_name",
                "partner_id", "partner_name"]


def curate_order_lines(fact: DataFrame, dim_product: DataFrame, scope: OrderScope = DEFAULT_SCOPE) -> DataFrame:
    """One row per line of every in-scope order, with ``gtin`` and ``has_gtin``."""
    return scoped_lines(fact, dim_product, scope).select(*LINE_COLUMNS)


def product_attributes(fact: DataFrame, dim_product: DataFrame, catalogue: DataFrame, brands: DataFrame,
                       categories: DataFrame, brand_groups: DataFrame, scope: OrderScope = DEFAULT_SCOPE,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Brand, brand group, category and age of every item code sold in scope.

    Each attribute is its own minimum over the code's joined rows, so values
    may come from different rows.  The joins only multiply rows, and a minimum
    ignores repeats, so every input is first reduced to distinct keys: lines
    to ``(gtin, date_created)`` and the catalogue to one row per attribute set.
    """
    lines = scoped_lines(fact, dim_product, scope).where(F.col("_dim_id").isNotNull())
    dates = (lines.select("gtin", F.col("_dim_created").alias("date_created")).distinct()
             .groupBy("gtin").agg(F.min("date_created").alias("date_created")))
    b = brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name"),
                      F.col("group_id").alias("brand_group_id"))
    g = brand_groups.select(F.col("id").alias("brand_group_id"), F.col("name").alias("brand_group_name"))
    c = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    cat = (catalogue.select("gtin", "brand_id", "category_id").distinct()
           .join(b, "brand_id", "left").join(g, "brand_group_id", "left").join(c, "category_id", "left"))
    sold = dates.select("gtin").where(F.col("gtin").isNotNull())
    attrs = (cat.join(sold, "gtin", "left_semi").groupBy("gtin").agg(
        *[F.min(x).alias(x) for x in ("category_id", "category_name", "brand_id", "brand_name",
                                      "brand_group_id", "brand_group_name")]))
    as_of_date = F.lit(_dt.date.fromisoformat(as_of))
    out = dates.join(attrs, "gtin", "left")
    return out.select(
        "gtin", "category_id", "category_name", "brand_id", "brand_name", "brand_group_id", "brand_group_name",
        F.datediff(as_of_date, utc_date(F.col("date_created"))).cast("bigint").alias("age"),
    )


def most_frequent(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Per ``key``, the ``value`` held by most rows (exact).

    Null counts as a value; ties go to the smallest value with null first.
    Counting per ``(key, value)`` first keeps a heavy key from landing in one
    task with all its rows: the second step sees one row per distinct value.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col(value).isNotNull().alias("nn"),
                       F.col(value).alias("v"))).alias("_best"))
    return best.select(key, F.col("_best.v").alias(alias or value))


def user_attributes(fact: DataFrame, segments: DataFrame, scope: OrderScope = DEFAULT_SCOPE,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each in-scope ordering user with modal city and platform and the as-of segment snapshot.

    City and platform are modes over current orders of the same status,
    country and period but of any business type.
    """
    users = curate_orders(fact, scope).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    mode_scope = scope.with_(business_type_id=None)
    mode_orders = current_orders(fact, mode_scope.predicate()).select(
        F.col("user.id").alias("user_id"), F.col("city.city_id").alias("city_id"),
        F.col("application").alias("platform")).where(F.col("user_id").isNotNull())
    city = most_frequent(mode_orders, "user_id", "city_id")
    platform = most_frequent(mode_orders, "user_id", "platform")
    as_of_date = F.lit(_dt.date.fromisoformat(as_of))
    snaps = (segments.where(utc_date(F.col("date")) == as_of_date)
             .select("user_id", "date", "segment", "last_order_date", "days_from_first_order").distinct()
             .select("user_id", "segment", "last_order_date", "days_from_first_order"))
    return (users.join(city, "user_id", "left").join(platform, "user_id", "left")
            .join(snaps, "user_id", "left")
            .select("user_id", "city_id", "platform", "segment", "last_order_date", "days_from_first_order"))


# Reference SQL (DuckDB) for the curated tables at the default scope.  Each
# statement computes the same rows as the operator above from the raw tables.

CURRENT_ORDERS_SQL = """
    SELECT f.* FROM fact_orders f
    JOIN (SELECT order_id, max(loaded_at) AS loaded_at FROM fact_orders GROUP BY order_id) l
      USING (order_id, loaded_at)
    QUALIFY row_number() OVER (PARTITION BY f.order_id) = 1
"""

SCOPE_SQL = """registered_date BETWEEN DATE '2020-09-01' AND DATE '2021-09-30'
      AND order_status = 'CONFIRMED' AND business_type.business_type_id = 2 AND country.country_id = 3"""

CURATED_ORDERS_SQL = f"""
    WITH cur AS ({CURRENT_ORDERS_SQL})
    SELECT "user".id AS user_id, is_pre_order, pickup, discount_type, order_id, registered_at AS "timestamp"
    FROM cur WHERE {SCOPE_SQL}
"""

CURATED_LINES_SQL = f"""
    WITH cur AS ({CURRENT_ORDERS_SQL}),
    exploded AS (
      SELECT order_id, restaurant.id AS partner_id, restaurant.name AS partner_name,
             unnest(details) AS d
      FROM cur WHERE {SCOPE_SQL}),
    lines AS (
      SELECT order_id, partner_id, partner_name, d.integration_code AS integration_code,
             d.product_name AS product_name, d.product.product_id AS product_id
      FROM exploded),
    flat AS (
      SELECT l.*, string_split(l.integration_code, '-') AS parts, p.gtin AS dim_gtin
      FROM lines l LEFT JOIN dim_product p ON p.id = l.product_id)
    SELECT order_id,
           lpad(CASE WHEN parts[1] IN ('D', 'P') THEN parts[3]
                     WHEN parts[1] IN ('S', 'G') THEN parts[4]
                     ELSE dim_gtin END, 14, '0') AS gtin,
           CASE WHEN parts[1] IN ('D', 'P', 'S', 'G') OR dim_gtin IS NOT NULL THEN 1 ELSE 0 END AS has_gtin,
           integration_code, product_id, product_name, partner_id, partner_name
    FROM flat
"""

CURATED_PRODUCT_ATTRIBUTES_SQL = f"""
    WITH lines AS ({CURATED_LINES_SQL}),
    joined AS (
      SELECT l.gtin, p.date_created, cp.category_id, c.name AS category_name, cp.brand_id,
             b.name AS brand_name, b.group_id AS brand_group_id, g.name AS brand_group_name
      FROM lines l
      JOIN dim_product p ON p.id = l.product_id
      LEFT JOIN catalogue_products cp ON cp.gtin = l.gtin
      LEFT JOIN brands b ON b.id = cp.brand_id
      LEFT JOIN categories c ON c.id = cp.category_id
      LEFT JOIN brand_groups g ON g.id = b.group_id)
    SELECT gtin, min(category_id) AS category_id, min(category_name) AS category_name,
           min(brand_id) AS brand_id, min(brand_name) AS brand_name,
           min(brand_group_id) AS brand_group_id, min(brand_group_name) AS brand_group_name,
           CAST(DATE '2021-09-30' - CAST(timezone('UTC', min(date_created)) AS DATE) AS BIGINT) AS age
    FROM joined GROUP BY gtin
"""

CURATED_USER_ATTRIBUTES_SQL = f"""
    WITH cur AS ({CURRENT_ORDERS_SQL}),
    users AS (SELECT DISTINCT "user".id AS user_id FROM cur WHERE {SCOPE_SQL} AND "user".id IS NOT NULL),
    mode_orders AS (
      SELECT "user".id AS user_id, city.city_id AS city_id, application AS platform FROM cur
      WHERE registered_date BETWEEN DATE '2020-09-01' AND DATE '2021-09-30'
        AND order_status = 'CONFIRMED' AND country.country_id = 3 AND "user".id IS NOT NULL),
    city AS (
      SELECT user_id, city_id FROM (SELECT user_id, city_id, count(*) AS n FROM mode_orders GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city_id ASC NULLS FIRST) = 1),
    platform AS (
      SELECT user_id, platform FROM (SELECT user_id, platform, count(*) AS n FROM mode_orders GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, platform ASC NULLS FIRST) = 1),
    snaps AS (
      SELECT DISTINCT user_id, "date", segment, last_order_date, days_from_first_order FROM user_segments
      WHERE CAST(timezone('UTC', "date") AS DATE) = DATE '2021-09-30')
    SELECT u.user_id, c.city_id, p.platform, s.segment, s.last_order_date, s.days_from_first_order
    FROM users u LEFT JOIN city c USING (user_id) LEFT JOIN platform p USING (user_id)
    LEFT JOIN snaps s USING (user_id)
"""
