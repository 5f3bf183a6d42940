"""Distributed numbering, vocabularies, batches, shards and encodings."""

from __future__ import annotations

import pytest
from rowcheck import rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.operators import features
from basketflow.operators.numbering import number_rows, running_sum


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_number_rows_matches_row_number(spark, parts):
    df = spark.createDataFrame([(g, v) for g in ("a", "b", "c") for v in range(0, 40, 3)] + [("d", 5)],
                               "g string, v int").repartition(5)
    got = number_rows(df, order_cols=["v"], group_cols=["g"], partitions=parts).select("g", "v", "_pos")
    want = df.select("g", "v", (F.row_number().over(Window.partitionBy("g").orderBy("v")) - 1).alias("_pos"))
    assert rows_of(got) == rows_of(want)


def test_running_sum(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "k int, v int")
    got = {r["k"]: r["before"] for r in running_sum(df, ["k"], "v", "before", partitions=4).collect()}
    assert all(got[k] == sum(i % 3 for i in range(k)) for k in range(30))


def test_vocabulary_order_and_sentinels(spark):
    df = spark.createDataFrame([(10, "b", -1), (2, "a", 7), (10, "c", 7), (None, "a", 3)],
                               "user_id bigint, item_id string, brand_id bigint")
    got = rows_of(features.build_vocabulary(df, numeric=["user_id", "brand_id"], text=["item_id"]))
    assert got == sorted([("user_id", "2", 1), ("user_id", "10", 2), ("brand_id", "3", 1), ("brand_id", "7", 2),
                          ("item_id", "a", 1), ("item_id", "b", 2), ("item_id", "c", 3)], key=repr)


def test_index_ids_unknown_is_zero(spark):
    vocab = spark.createDataFrame([("user_id", "5", 1)], "feature string, token string, idx bigint")
    df = spark.createDataFrame([(5,), (6,)], "user_id bigint")
    assert rows_of(features.index_ids(df, vocab, "user_id", out="u")) == [(5, 1), (6, 0)]


def test_one_hot(spark):
    q = spark.createDataFrame([(1, 1, 0), (2, 7, 23), (3, 9, 24)], "user_id bigint, dow int, hod int")
    got = {r["user_id"]: (r["dow_onehot"], r["hod_onehot"]) for r in features.context_one_hot(q).collect()}
    assert got[1][0] == [1, 0, 0, 0, 0, 0, 0] and got[1][1][0] == 1 and sum(got[1][1]) == 1
    assert got[2][0][6] == 1 and got[2][1][23] == 1
    assert sum(got[3][0]) == 0 and sum(got[3][1]) == 0


def test_batches_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(u, f"i{u % 13}") for u in range(100)], "user_id bigint, item_id string")
    a = features.shuffle_into_batches(df.repartition(1), ["user_id", "item_id"], size=16, seed=3)
    b = features.shuffle_into_batches(df.repartition(9), ["user_id", "item_id"], size=16, seed=3)
    assert rows_of(a) == rows_of(b)
    sizes = sorted(r["count"] for r in a.groupBy("batch_id").count().collect())
    assert sizes == [4] + [16] * 6
    assert a.select("batch_id", "position").distinct().count() == 100


def test_shard_split_counts(spark):
    df = spark.createDataFrame([(i, i + 1, i % 2) for i in range(95)], "item_a bigint, item_b bigint, target int")
    out = features.shard_split(df, ["item_a", "item_b", "target"], shard_rows=10, seed=1)
    per = {r["shard"]: r["split"] for r in out.select("shard", "split").distinct().collect()}
    assert len(per) == 10 and list(per.values()).count("validation") == 1
    one = features.shard_split(df, ["item_a", "item_b", "target"], shard_rows=1000, seed=1)
    assert one.where("split = 'validation'").count() == 0


def test_sampling_probabilities_sum_to_one(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (1, "c")], "user_id bigint, item_id string")
    got = features.sampling_probability(df)
    per_item = got.select("item_id", "candidate_sampling_probability").distinct().collect()
    assert abs(sum(r[1] for r in per_item) - 1.0) < 1e-12
