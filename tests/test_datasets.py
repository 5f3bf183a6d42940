"""Curated tables and leave-last-order-out datasets against reference SQL."""

from __future__ import annotations

import pytest
from rowcheck import assert_same_rows, duck, rows_of

from basketflow.operators import curation, splits
from basketflow.plans import datasets as jobs


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_curated_orders(spark, sf001, con):
    assert_same_rows(jobs.Datasets(spark, sf001).orders(), con, curation.CURATED_ORDERS_SQL)


def test_curated_lines(spark, sf001, con):
    assert_same_rows(jobs.Datasets(spark, sf001).lines(), con, curation.CURATED_LINES_SQL)


def test_product_attributes(spark, sf001, con):
    assert_same_rows(jobs.Datasets(spark, sf001).attributes(), con, curation.CURATED_PRODUCT_ATTRIBUTES_SQL)


def test_user_attributes(spark, sf001, con):
    assert_same_rows(jobs.Datasets(spark, sf001).user_attributes(), con, curation.CURATED_USER_ATTRIBUTES_SQL)


def test_eligible_users(spark, sf001, con):
    assert_same_rows(jobs.Datasets(spark, sf001).eligible(), con, splits.ELIGIBLE_USERS_SQL)


def test_train_and_holdout(spark, sf001, con):
    ds = jobs.Datasets(spark, sf001)
    assert_same_rows(ds.train(), con, splits.TRAIN_SPLIT_SQL)
    assert_same_rows(ds.holdout(), con, splits.HOLDOUT_SPLIT_SQL)


def test_split_law(spark, sf001):
    """Train and holdout together are all distinct pairs of eligible users' purchases."""
    ds = jobs.Datasets(spark, sf001)
    union = ds.train().union(ds.holdout()).distinct()
    everything = (ds.purchases().join(ds.eligible().select("user_id"), "user_id", "left_semi")
                  .select("user_id", "item_id").distinct())
    assert rows_of(union) == rows_of(everything)


def test_context_queries(spark, sf001, con):
    ds = jobs.Datasets(spark, sf001)
    assert_same_rows(ds.context_queries(), con, splits.CONTEXT_HOLDOUT_QUERIES_SQL)
    assert ds.context_queries().count() == ds.eligible().count()


def test_item_codes(spark):
    """Hand-computed item codes for clean and dirty integration codes."""
    from pyspark.sql import functions as F

    from basketflow.functions.codes import code_gtin, code_has_gtin
    cases = [("D-9-123", "5", "00000000000123", 1), ("G-9-x-45", None, "00000000000045", 1),
             ("D-9", "5", None, 1), ("d-9-123", "5", "00000000000005", 1), (None, "5", "00000000000005", 1),
             ("X-1", None, None, 0), ("P-9-", None, "00000000000000", 1),
             ("P-9-123456789012345", None, "12345678901234", 1)]
    df = spark.createDataFrame([(c, d) for c, d, _, _ in cases], "code string, dim string")
    got = df.select(code_gtin(F.col("code"), F.col("dim")), code_has_gtin(F.col("code"), F.col("dim"))).collect()
    assert [tuple(r) for r in got] == [(g, h) for _, _, g, h in cases]


def test_odd_tables_run(spark, odd_dir):
    """Nulls, repeated rows and repeated keys do not break the dataset jobs."""
    ds = jobs.Datasets(spark, odd_dir)
    orders, attributes, train = ds.orders(), ds.attributes(), ds.train()
    assert orders.count() == orders.select("order_id").distinct().count()
    assert attributes.count() == attributes.select("gtin").distinct().count()
    assert train.count() == train.distinct().count()
    assert train.join(ds.eligible(), "user_id", "left_anti").isEmpty()
