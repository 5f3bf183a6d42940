"""Histogram edges, report labels and report queries against reference SQL."""

from __future__ import annotations

import pytest
from rowcheck import assert_same_rows, duck

from basketflow.operators import reports
from basketflow.plans import reports as report_jobs


def test_loyalty_bins_on_exact_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (1.0,), (1.2,), (None,), (0.95,)], "pct_orders_most_freq double")
    df = df.selectExpr("pct_orders_most_freq", "5L AS total_orders_markets")
    got = {r["bin"]: r["users"] for r in reports.store_loyalty_histogram(df).collect()}
    assert got[0] == 1 and got[3] == 1 and got[9] == 2 and sum(got.values()) == 4 and len(got) == 10


def test_age_bins(spark):
    df = spark.createDataFrame([("a", 511), ("b", 876), ("c", 877), ("d", None), ("e", -3)], "gtin string, age bigint")
    got = {r["bin"]: (r["products"], r["share"]) for r in reports.product_age_histogram(df).collect()}
    assert got[7] == (1, 0.2) and got[11] == (1, 0.2)
    assert sum(v[0] for v in got.values()) == 2


def test_segment_labels(spark):
    cols = ("user_id bigint, country_name string, top_market string, total_orders_markets bigint, "
            "market_orders_2021_08 bigint, first_market_order_month date, first_order_month date, "
            "pct_orders_most_freq double")
    import datetime as dt
    # Made-up profile rows for the test.
    rows = [(1, "Valdoria", "Despensa Express Centro", 3, 1, dt.date(2020, 10, 1), dt.date(2020, 10, 1), 1.0),
            (2, "Valdoria", "Otro", 20, 0, dt.date(2019, 1, 1), None, 0.5),
            (3, "Calvera", "Otro", 1, 0, None, None, 1.0)]
    got = {r["user_id"]: r for r in reports.segment_users(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {1, 2}
    assert got[1]["top_market"] == "Despensa Express" and got[1]["order_band"] == "3" and got[1]["is_acq"]
    assert got[1]["cohort"] == "2020-10-01" and got[1]["active_focus"]
    assert got[2]["order_band"] == "6+" and got[2]["quantity_orders"] == "+ 15"
    assert got[2]["cohort"] == "Before 2020-09" and got[2]["first_month"] == "Before 2020-09" and not got[2]["is_acq"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,sql", [
    ("segment_users", reports.SEGMENT_USERS_SQL),
    ("cohort_summary", reports.COHORT_SUMMARY_SQL),
    ("top_stores", reports.TOP_STORES_SQL),
    ("store_loyalty_histogram", reports.STORE_LOYALTY_HISTOGRAM_SQL),
    ("sales_by_weekday", reports.SALES_BY_WEEKDAY_SQL),
    ("product_name_counts", reports.PRODUCT_NAME_COUNTS_SQL),
])
def test_report_matches_reference_sql(spark, sf001, con, name, sql):
    assert_same_rows(getattr(report_jobs, name)(spark, sf001), con, sql)
