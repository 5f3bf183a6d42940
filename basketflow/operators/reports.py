"""Behaviour reports: user order profiles, cohorts, store loyalty and sales patterns.

Scale notes: profile counts are computed in two aggregation levels, first per
``(user, month)`` and then per user, so distinct-month counts need no
``count(distinct)`` expansion and a heavy account is pre-aggregated before any
shuffle by user.  Histogram bins are fixed expressions with exact edges
(``i / 10`` and ``i / 5``), never ``width_bucket``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.calendar import day_name, month_start, monday_first_order, utc_hour, utc_weekday
from basketflow.functions.text import merge_labels
from basketflow.operators.curation import DEFAULT_SCOPE, OrderScope, current_orders, most_frequent, scoped_lines

MARKETS = 2
PROFILE_MONTHS = ["2021-04", "2021-05", "2021-06", "2021-07", "2021-08", "2021-09"]


def _d(s: str) -> Column:
    return F.lit(_dt.date.fromisoformat(s))


def user_order_profile(fact: DataFrame, dim_user: DataFrame, start: str = "2020-09-01", end: str = "2021-09-30",
                       window_end: str = "2021-10-04", months: list[str] | None = None,
                       business_type_id: int = MARKETS) -> DataFrame:
    """Per-user profile of market customers (see ``PROFILE_COLUMNS``).

    Users have a market order dated ``start``..``end``.  First dates look at
    all confirmed history up to ``end``; counts look at orders dated
    ``start``..``window_end``.  Only current confirmed versions count.
    """
    months = months or PROFILE_MONTHS
    cur = current_orders(fact, F.col("order_status") == "CONFIRMED").select(
        F.col("user.id").alias("user_id"), F.col("registered_date").alias("d"),
        (F.col("business_type.business_type_id") == business_type_id).alias("market"),
        F.col("restaurant.name").alias("store"), F.col("is_first_confirmed_order_user").alias("flag"),
    ).where(F.col("user_id").isNotNull())
    in_scope = cur.where(F.col("market") & F.col("d").between(_d(start), _d(end)))
    users = most_frequent(in_scope, "user_id", "store", "top_market")
    firsts = cur.where(F.col("d") <= _d(end)).groupBy("user_id").agg(
        F.min(F.when(F.col("market"), F.col("d"))).alias("first_market_order_date"),
        F.min(F.when(F.col("flag") == 1, F.col("d"))).alias("first_order_date"))
    users = users.join(firsts, "user_id", "left")
    # Orders per (user, day, kind, store) before the user-keyed join: a heavy
    # account brings at most one row per day and store, not one per order.
    daily = (cur.where(F.col("d").between(_d(start), _d(window_end)))
             .groupBy("user_id", "d", "market", "store").agg(F.count(F.lit(1)).alias("_n")))
    window = daily.join(users.select("user_id", "top_market", "first_market_order_date"), "user_id")
    monthly = window.groupBy("user_id", month_start(F.col("d")).alias("m")).agg(
        F.sum("_n").alias("n"),
        F.sum(F.when(F.col("d") > F.col("first_market_order_date"), F.col("_n")).otherwise(0)).alias("n_after"),
        F.sum(F.when(F.col("market"), F.col("_n")).otherwise(0)).alias("n_market"),
        F.sum(F.when(F.col("market") & (F.col("store") == F.col("top_market")), F.col("_n")).otherwise(0))
        .alias("n_top"))

    def in_month(ym: str, c: str) -> Column:
        return F.sum(F.when(F.col("m") == _d(ym + "-01"), F.col(c)).otherwise(0))

    per_user = monthly.groupBy("user_id").agg(
        F.sum("n").alias("total_orders"), F.count_if(F.col("n") > 0).alias("months_with_orders"),
        F.sum("n_after").alias("total_orders_after_first_market"),
        F.count_if(F.col("n_after") > 0).alias("months_with_orders_after_first_market"),
        F.sum("n_market").alias("total_orders_markets"),
        F.count_if(F.col("n_market") > 0).alias("_market_months"),
        F.count_if(F.col("n_top") > 0).alias("months_most_freq"),
        F.sum("n_top").alias("orders_most_freq"),
        *[in_month(ym, "n_market").alias("market_orders_" + ym.replace("-", "_")) for ym in months],
        *[in_month(ym, "n").alias("orders_" + ym.replace("-", "_")) for ym in months])
    countries = dim_user.select("user_id", F.col("country.country_name").alias("country_name"))
    out = users.join(per_user, "user_id", "left").join(countries, "user_id", "left")
    longs = ["total_orders", "months_with_orders", "total_orders_after_first_market",
             "months_with_orders_after_first_market", "total_orders_markets", "months_most_freq", "orders_most_freq"]
    month_cols = ["market_orders_" + ym.replace("-", "_") for ym in months] + \
                 ["orders_" + ym.replace("-", "_") for ym in months]
    return out.select(
        "user_id", "country_name", "top_market",
        "first_order_date", month_start(F.col("first_order_date")).alias("first_order_month"),
        "first_market_order_date", month_start(F.col("first_market_order_date")).alias("first_market_order_month"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in longs],
        F.try_divide(F.col("orders_most_freq").cast("double"), F.col("total_orders_markets")).alias("pct_orders_most_freq"),
        F.try_divide(F.col("months_most_freq").cast("double"), F.col("_market_months")).alias("pct_months_most_freq"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in month_cols])


def segment_users(profile: DataFrame, country: str = "Valdoria", focus: str = "2021-08",
                  cutoff: str = "2020-09-01", cap: int = 15, chain: str = "Despensa Express") -> DataFrame:
    """One country's profiled users with report labels for cohorts, bands and capped counts."""
    n = F.col("total_orders_markets")
    focus_col = F.col("market_orders_" + focus.replace("-", "_"))
    before = "Before " + cutoff[:7]

    def month_label(c: Column) -> Column:
        return F.when(c.isNull() | (c < _d(cutoff)), F.lit(before)).otherwise(F.date_format(c, "yyyy-MM-dd"))

    return profile.where(F.col("country_name") == country).select(
        "user_id",
        merge_labels(F.col("top_market"), containing={chain: chain}).alias("top_market"),
        "total_orders_markets",
        F.when(n.between(1, 5), n.cast("string")).otherwise(F.lit("6+")).alias("order_band"),
        (focus_col > 0).alias("active_focus"),
        focus_col.alias("orders_focus"),
        F.coalesce(F.col("first_market_order_month") == F.col("first_order_month"), F.lit(False)).alias("is_acq"),
        month_label(F.col("first_market_order_month")).alias("cohort"),
        month_label(F.col("first_order_month")).alias("first_month"),
        F.when(n > cap, F.lit(f"+ {cap}")).otherwise(n.cast("string")).alias("quantity_orders"),
        "pct_orders_most_freq")


def cohort_summary(segments: DataFrame) -> DataFrame:
    """Per cohort: users, acquisitions, focus-month activity and order-count shares."""
    n = F.col("total_orders_markets")
    return segments.groupBy("cohort").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("is_acq"), F.col("user_id"))).alias("acquisitions"),
        F.count_distinct(F.when(F.col("active_focus"), F.col("user_id"))).alias("active_focus"),
        F.coalesce(F.sum("orders_focus"), F.lit(0)).cast("bigint").alias("orders_focus"),
        *[F.avg(F.when(n == i, 1.0).otherwise(0.0)).alias(f"share_{i}") for i in range(1, 6)],
        F.avg(F.when(n >= 6, 1.0).otherwise(0.0)).alias("share_6_plus"))


def activity_by_order_count(segments: DataFrame) -> DataFrame:
    """Per capped order-count label: users, focus-month active users and their orders."""
    return segments.groupBy("quantity_orders").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("active_focus"), F.col("user_id"))).alias("active_focus"),
        F.coalesce(F.sum("orders_focus"), F.lit(0)).cast("bigint").alias("orders_focus"))


def histogram(df: DataFrame, value: Column, edges: list[float], count_name: str) -> DataFrame:
    """Counts per bin on explicit edges: ``lower <= x < upper``, the last bin also closed above.

    Values outside the edges or null fall in no bin.  All bins are returned,
    and ``share`` divides a bin's count by the number of rows of ``df``.
    """
    n_bins = len(edges) - 1
    bin_expr = None
    for i in range(n_bins - 1, -1, -1):
        upper = (value < edges[i + 1]) if i < n_bins - 1 else (value <= edges[i + 1])
        cond = (value >= edges[i]) & upper
        bin_expr = F.when(cond, F.lit(i)) if bin_expr is None else F.when(cond, F.lit(i)).otherwise(bin_expr)
    bins = df.sparkSession.createDataFrame([(i, float(edges[i]), float(edges[i + 1])) for i in range(n_bins)],
                                           "bin int, lower double, upper double")
    counts = (df.select(bin_expr.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("_n"))
              .unionByName(bins.select("bin", F.lit(0).cast("bigint").alias("_n"))).groupBy("bin").agg(F.sum("_n").alias("_n")))
    # At most one row per bin by now; values outside all bins count in the total only.
    counts = counts.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    return (bins.join(counts, "bin")
            .select("bin", "lower", "upper", F.col("_n").alias(count_name), F.try_divide("_n", "_total").alias("share"))
            .orderBy("bin"))


def store_loyalty_histogram(segments: DataFrame, min_orders: int = 5) -> DataFrame:
    """Ten bins of the modal store's order share for users with at least ``min_orders`` market orders."""
    loyal = segments.where(F.col("total_orders_markets") >= min_orders)
    return histogram(loyal, F.col("pct_orders_most_freq"), [i / 10 for i in range(11)], "users")


def top_stores(segments: DataFrame, min_orders: int = 5) -> DataFrame:
    """Modal stores ranked by distinct loyal users (0-based, ties by label)."""
    from basketflow.operators.numbering import number_rows

    counts = (segments.where(F.col("total_orders_markets") >= min_orders)
              .groupBy("top_market").agg(F.count_distinct("user_id").alias("users")))
    ranked = number_rows(counts.withColumn("_neg", -F.col("users")), ["_neg", "top_market"])
    return ranked.select("top_market", F.col("users").cast("bigint"), F.col("_pos").cast("int").alias("rank"))


def sales_by_category_time(fact: DataFrame, dim_product: DataFrame, attributes: DataFrame,
                           scope: OrderScope = DEFAULT_SCOPE) -> DataFrame:
    """Lines with ``has_gtin = 1`` counted per category name, weekday and hour (null category kept)."""
    lines = scoped_lines(fact, dim_product, scope, order_columns={"timestamp": F.col("registered_at")})
    lines = lines.where(F.col("has_gtin") == 1).select("gtin", "timestamp")
    names = attributes.where(F.col("gtin").isNotNull()).select("gtin", "category_name")
    return (lines.join(names, "gtin", "left")
            .groupBy("category_name", utc_weekday(F.col("timestamp")).alias("dow"),
                     utc_hour(F.col("timestamp")).alias("hod"))
            .agg(F.count(F.lit(1)).alias("times"))
            .orderBy(F.col("category_name").asc_nulls_first(), "dow", "hod"))


def fold_category(name: Column, prefix: str = "Bebidas > ", label: str = "Bebidas") -> Column:
    """Merge every ``prefix...`` category into ``label``."""
    return merge_labels(name, prefixes={label: prefix})


def sales_by_weekday(sales: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Lines per merged category and weekday, Monday first."""
    s = sales.select(fold_category(F.col("category_name")).alias("category"), "dow", "times")
    s = s.where(F.col("category").isin(*categories)) if categories else s.where(F.col("category").isNotNull())
    return (s.groupBy("category", "dow").agg(F.sum("times").cast("bigint").alias("times"))
            .select("category", "dow", day_name(F.col("dow")).alias("day_name"),
                    monday_first_order(F.col("dow")).alias("day_order"), "times")
            .orderBy("category", "day_order"))


def sales_by_hour(sales: DataFrame, category: str = "Bebidas", days: tuple[int, ...] = (3, 6, 7, 1)) -> DataFrame:
    """Lines per weekday and hour of one merged category on chosen weekdays."""
    s = sales.where((fold_category(F.col("category_name")) == category) & F.col("dow").isin(*days))
    return (s.groupBy("dow", "hod").agg(F.sum("times").cast("bigint").alias("times"))
            .select("dow", day_name(F.col("dow")).alias("day_name"), "hod", "times").orderBy("dow", "hod"))


def product_age_histogram(attributes: DataFrame) -> DataFrame:
    """Twelve bins of age in years on [0, 2.4]; shares of all rows with a non-null code."""
    coded = attributes.where(F.col("gtin").isNotNull())
    return histogram(coded, F.col("age") / 365.0, [i / 5 for i in range(13)], "products")


def product_name_counts(lines: DataFrame) -> DataFrame:
    """Lines per product name, each code named by its greatest recorded name."""
    per_code = (lines.where((F.col("has_gtin") == 1) & F.col("gtin").isNotNull())
                .groupBy("gtin").agg(F.max("product_name").alias("name"), F.count(F.lit(1)).alias("n")))
    return (per_code.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.sum("n").cast("bigint").alias("count")))


def top_product_names(counts: DataFrame, n: int = 150) -> DataFrame:
    """The ``n`` most frequent names, ranked from 0 (ties by name)."""
    top = counts.orderBy(F.col("count").desc(), F.col("name").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("name").asc())
    return top.select("name", "count", (F.row_number().over(w) - 1).cast("int").alias("rank"))


def _curated_sql():
    from basketflow.operators.curation import (CURATED_LINES_SQL, CURATED_ORDERS_SQL,
                                               CURATED_PRODUCT_ATTRIBUTES_SQL)
    return CURATED_LINES_SQL, CURATED_ORDERS_SQL, CURATED_PRODUCT_ATTRIBUTES_SQL


# Reference SQL (DuckDB) for the sales and word-cloud reports at default scope.
SALES_BY_CATEGORY_TIME_SQL = """
    WITH l AS ({0}), o AS ({1}), a AS ({2})
    SELECT a.category_name, CAST(dayofweek(timezone('UTC', o."timestamp")) + 1 AS INTEGER) AS dow,
           CAST(hour(timezone('UTC', o."timestamp")) AS INTEGER) AS hod, count(*) AS times
    FROM l JOIN o USING (order_id) LEFT JOIN a ON a.gtin = l.gtin
    WHERE l.has_gtin = 1
    GROUP BY ALL
""".format(*_curated_sql())

PRODUCT_NAME_COUNTS_SQL = """
    WITH l AS ({0}),
    per AS (SELECT gtin, max(product_name) AS name, count(*) AS n FROM l
            WHERE has_gtin = 1 AND gtin IS NOT NULL GROUP BY gtin)
    SELECT name, CAST(sum(n) AS BIGINT) AS count FROM per WHERE name IS NOT NULL GROUP BY name
""".format(_curated_sql()[0])

TOP_PRODUCT_NAMES_SQL = f"""
    WITH c AS ({PRODUCT_NAME_COUNTS_SQL})
    SELECT name, count, CAST(row_number() OVER (ORDER BY count DESC, name) - 1 AS INTEGER) AS rank
    FROM c ORDER BY count DESC, name LIMIT 150
"""

PRODUCT_AGE_HISTOGRAM_SQL = """
    WITH a AS ({0}), coded AS (SELECT age / 365.0 AS y FROM a WHERE gtin IS NOT NULL),
    bins AS (SELECT b AS bin, b / 5.0 AS lower, (b + 1) / 5.0 AS upper FROM range(12) t(b))
    SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
           (SELECT count(*) FROM coded WHERE y >= lower AND (y < upper OR (bin = 11 AND y <= upper))) AS products,
           (SELECT count(*) FROM coded WHERE y >= lower AND (y < upper OR (bin = 11 AND y <= upper)))
             / (SELECT count(*) FROM coded) AS share
    FROM bins
""".format(_curated_sql()[2])


def _current_sql() -> str:
    from basketflow.operators.curation import CURRENT_ORDERS_SQL
    return CURRENT_ORDERS_SQL


def _month_filters() -> str:
    parts = []
    for ym in PROFILE_MONTHS:
        y, m = (int(x) for x in ym.split("-"))
        nxt = f"{y + (m == 12)}-{(m % 12) + 1:02d}-01"
        col = ym.replace("-", "_")
        parts.append(f"count(*) FILTER (WHERE market AND d >= DATE '{ym}-01' AND d < DATE '{nxt}') "
                     f"AS market_orders_{col}")
    for ym in PROFILE_MONTHS:
        y, m = (int(x) for x in ym.split("-"))
        nxt = f"{y + (m == 12)}-{(m % 12) + 1:02d}-01"
        col = ym.replace("-", "_")
        parts.append(f"count(*) FILTER (WHERE d >= DATE '{ym}-01' AND d < DATE '{nxt}') AS orders_{col}")
    return ",\n           ".join(parts)


_MONTH_COLUMNS = ", ".join(f"coalesce(a.market_orders_{ym.replace('-', '_')}, 0) AS market_orders_{ym.replace('-', '_')}"
                           for ym in PROFILE_MONTHS) + ", " + ", ".join(
    f"coalesce(a.orders_{ym.replace('-', '_')}, 0) AS orders_{ym.replace('-', '_')}" for ym in PROFILE_MONTHS)

# Reference SQL (DuckDB) for the customer reports with their default parameters.
USER_ORDER_PROFILE_SQL = f"""
    WITH cur AS ({_current_sql()}),
    c AS (SELECT "user".id AS user_id, registered_date AS d, business_type.business_type_id = 2 AS market,
                 restaurant.name AS store, is_first_confirmed_order_user AS flag
          FROM cur WHERE order_status = 'CONFIRMED' AND "user".id IS NOT NULL),
    top AS (
      SELECT user_id, store AS top_market FROM (
        SELECT user_id, store, count(*) AS n FROM c
        WHERE market AND d BETWEEN DATE '2020-09-01' AND DATE '2021-09-30' GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, store ASC NULLS FIRST) = 1),
    firsts AS (
      SELECT user_id, min(CASE WHEN market THEN d END) AS fm, min(CASE WHEN flag = 1 THEN d END) AS fo
      FROM c WHERE d <= DATE '2021-09-30' GROUP BY user_id),
    w AS (
      SELECT c.*, t.top_market, f.fm, CAST(date_trunc('month', c.d) AS DATE) AS m
      FROM c JOIN top t USING (user_id) LEFT JOIN firsts f USING (user_id)
      WHERE c.d BETWEEN DATE '2020-09-01' AND DATE '2021-10-04'),
    a AS (
      SELECT user_id, count(*) AS total_orders, count(DISTINCT m) AS months_with_orders,
           count(*) FILTER (WHERE d > fm) AS total_orders_after_first_market,
           count(DISTINCT m) FILTER (WHERE d > fm) AS months_with_orders_after_first_market,
           count(*) FILTER (WHERE market) AS total_orders_markets,
           count(DISTINCT m) FILTER (WHERE market) AS market_months,
           count(DISTINCT m) FILTER (WHERE market AND store = top_market) AS months_most_freq,
           count(*) FILTER (WHERE market AND store = top_market) AS orders_most_freq,
           {_month_filters()}
      FROM w GROUP BY user_id)
    SELECT t.user_id, u.country.country_name AS country_name, t.top_market,
           f.fo AS first_order_date, CAST(date_trunc('month', f.fo) AS DATE) AS first_order_month,
           f.fm AS first_market_order_date, CAST(date_trunc('month', f.fm) AS DATE) AS first_market_order_month,
           coalesce(a.total_orders, 0) AS total_orders, coalesce(a.months_with_orders, 0) AS months_with_orders,
           coalesce(a.total_orders_after_first_market, 0) AS total_orders_after_first_market,
           coalesce(a.months_with_orders_after_first_market, 0) AS months_with_orders_after_first_market,
           coalesce(a.total_orders_markets, 0) AS total_orders_markets,
           coalesce(a.months_most_freq, 0) AS months_most_freq, coalesce(a.orders_most_freq, 0) AS orders_most_freq,
           a.orders_most_freq / nullif(a.total_orders_markets, 0) AS pct_orders_most_freq,
           a.months_most_freq / nullif(a.market_months, 0) AS pct_months_most_freq,
           {_MONTH_COLUMNS}
    FROM top t LEFT JOIN firsts f USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN dim_user u USING (user_id)
"""

SEGMENT_USERS_SQL = f"""
    WITH p AS ({USER_ORDER_PROFILE_SQL})
    SELECT user_id,
           CASE WHEN contains(top_market, 'Despensa Express') THEN 'Despensa Express' ELSE top_market END AS top_market,
           total_orders_markets,
           CASE WHEN total_orders_markets BETWEEN 1 AND 5 THEN CAST(total_orders_markets AS VARCHAR) ELSE '6+' END
             AS order_band,
           market_orders_2021_08 > 0 AS active_focus, market_orders_2021_08 AS orders_focus,
           coalesce(first_market_order_month = first_order_month, false) AS is_acq,
           CASE WHEN first_market_order_month IS NULL OR first_market_order_month < DATE '2020-09-01'
                THEN 'Before 2020-09' ELSE strftime(first_market_order_month, '%Y-%m-%d') END AS cohort,
           CASE WHEN first_order_month IS NULL OR first_order_month < DATE '2020-09-01'
                THEN 'Before 2020-09' ELSE strftime(first_order_month, '%Y-%m-%d') END AS first_month,
           CASE WHEN total_orders_markets > 15 THEN '+ 15' ELSE CAST(total_orders_markets AS VARCHAR) END
             AS quantity_orders,
           pct_orders_most_freq
    FROM p WHERE country_name = 'Valdoria'
"""

COHORT_SUMMARY_SQL = f"""
    WITH s AS ({SEGMENT_USERS_SQL})
    SELECT cohort, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (WHERE is_acq) AS acquisitions,
           count(DISTINCT user_id) FILTER (WHERE active_focus) AS active_focus,
           CAST(coalesce(sum(orders_focus), 0) AS BIGINT) AS orders_focus,
           avg(CASE WHEN total_orders_markets = 1 THEN 1.0 ELSE 0.0 END) AS share_1,
           avg(CASE WHEN total_orders_markets = 2 THEN 1.0 ELSE 0.0 END) AS share_2,
           avg(CASE WHEN total_orders_markets = 3 THEN 1.0 ELSE 0.0 END) AS share_3,
           avg(CASE WHEN total_orders_markets = 4 THEN 1.0 ELSE 0.0 END) AS share_4,
           avg(CASE WHEN total_orders_markets = 5 THEN 1.0 ELSE 0.0 END) AS share_5,
           avg(CASE WHEN total_orders_markets >= 6 THEN 1.0 ELSE 0.0 END) AS share_6_plus
    FROM s GROUP BY cohort
"""

ACTIVITY_BY_ORDER_COUNT_SQL = f"""
    WITH s AS ({SEGMENT_USERS_SQL})
    SELECT quantity_orders, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (WHERE active_focus) AS active_focus,
           CAST(coalesce(sum(orders_focus), 0) AS BIGINT) AS orders_focus
    FROM s GROUP BY quantity_orders
"""

STORE_LOYALTY_HISTOGRAM_SQL = f"""
    WITH s AS ({SEGMENT_USERS_SQL}), l AS (SELECT * FROM s WHERE total_orders_markets >= 5),
    bins AS (SELECT b AS bin, b / 10 AS lower, (b + 1) / 10 AS upper FROM range(10) t(b))
    SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
           (SELECT count(*) FROM l WHERE pct_orders_most_freq >= lower
              AND (pct_orders_most_freq < upper OR (bin = 9 AND pct_orders_most_freq <= upper))) AS users,
           (SELECT count(*) FROM l WHERE pct_orders_most_freq >= lower
              AND (pct_orders_most_freq < upper OR (bin = 9 AND pct_orders_most_freq <= upper)))
             / (SELECT count(*) FROM l) AS share
    FROM bins
"""

TOP_STORES_SQL = f"""
    WITH s AS ({SEGMENT_USERS_SQL})
    SELECT top_market, count(DISTINCT user_id) AS users,
           CAST(row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, top_market ASC NULLS FIRST) - 1 AS INTEGER)
             AS rank
    FROM s WHERE total_orders_markets >= 5 GROUP BY top_market
"""

SALES_BY_WEEKDAY_SQL = f"""
    WITH s AS ({SALES_BY_CATEGORY_TIME_SQL}),
    f AS (SELECT CASE WHEN starts_with(category_name, 'Bebidas > ') THEN 'Bebidas' ELSE category_name END AS category,
                 dow, times FROM s)
    SELECT category, dow,
           ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'][dow] AS day_name,
           CAST((dow + 5) % 7 AS INTEGER) AS day_order, CAST(sum(times) AS BIGINT) AS times
    FROM f WHERE category IS NOT NULL GROUP BY category, dow
"""

SALES_BY_HOUR_SQL = f"""
    WITH s AS ({SALES_BY_CATEGORY_TIME_SQL})
    SELECT dow, ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'][dow] AS day_name,
           hod, CAST(sum(times) AS BIGINT) AS times
    FROM s
    WHERE (CASE WHEN starts_with(category_name, 'Bebidas > ') THEN 'Bebidas' ELSE category_name END) = 'Bebidas'
      AND dow IN (3, 6, 7, 1)
    GROUP BY dow, hod
"""
