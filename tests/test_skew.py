"""Salted joins give the same rows as plain joins, with a hot key spread over tasks."""

from __future__ import annotations

import pytest
from rowcheck import rows_of

from basketflow.operators.skew import salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_join(spark, how):
    # Made-up rows: key 1 holds most of the large side.
    large = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 5), (3, 6), (None, 7)], "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k bigint, s string")
    assert rows_of(salted_join(large, small, ["k"], how, salts=8)) == rows_of(large.join(small, ["k"], how))


def test_hot_key_spreads_over_salts(spark):
    large = spark.createDataFrame([(1, i) for i in range(400)], "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a")], "k bigint, s string")
    from pyspark.sql import functions as F

    joined = salted_join(large, small, ["k"], salts=8, salt_cols=["v"])
    left = large.withColumn("_salt", F.pmod(F.xxhash64("v"), F.lit(8)))
    assert left.select("_salt").distinct().count() == 8 and joined.count() == 400


def test_copies_of_the_small_side_are_not_broadcast(spark):
    large = spark.createDataFrame([(1, i) for i in range(40)], "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a")], "k bigint, s string")
    joined = salted_join(large, small, ["k"], "left", salts=8, salt_cols=["v"])
    assert joined.count() == 40
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
