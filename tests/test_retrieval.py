"""Top-k retrieval, the cell index and approximate search."""

from __future__ import annotations

import numpy as np
import pytest
from rowcheck import rows_of
from pyspark.sql import functions as F

from basketflow.operators import retrieval


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id string, vector array<double>")


def _queries(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, vector array<double>")


def test_inner_product_not_cosine(spark):
    """Query (1, 0) against a=(1,0), b=(3,4), c=(1,9), d=(-1,0): b then a; cosine would put a first."""
    items = _items(spark, [("a", [1.0, 0.0]), ("b", [3.0, 4.0]), ("c", [1.0, 9.0]), ("d", [-1.0, 0.0])])
    q = _queries(spark, [(1, [1.0, 0.0])])
    got = retrieval.exact_top_k(q, items, 2, ["user_id"]).orderBy("rank").collect()
    assert [(r["rank"], r["item_id"], r["score"]) for r in got] == [(0, "b", 3.0), (1, "a", 1.0)]
    excl = spark.createDataFrame([(1, "b")], "user_id bigint, item_id string")
    got = retrieval.exact_top_k(q, items, 2, ["user_id"], exclusions=excl).orderBy("rank").collect()
    assert [r["item_id"] for r in got] == ["a", "c"]


def test_ties_break_by_item_id(spark):
    items = _items(spark, [("z", [1.0]), ("m", [1.0]), ("a", [1.0]), ("b", [0.5])])
    q = _queries(spark, [(7, [2.0])])
    got = retrieval.exact_top_k(q, items, 2, ["user_id"]).orderBy("rank").collect()
    assert [r["item_id"] for r in got] == ["a", "m"]


def _brute(qs, its, k):
    out = []
    for uid, qv in qs:
        scored = sorted(((-float(np.dot(qv, iv)), iid) for iid, iv in its))
        out += [(uid, r, iid, -s) for r, (s, iid) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("max_broadcast", [10_000, 0])
def test_matches_brute_force_both_plans(spark, max_broadcast):
    """Broadcast scoring and blocked cogroup scoring both equal a brute-force ranking."""
    rng = np.random.default_rng(3)
    its = [(f"i{j:03d}", [float(x) for x in rng.integers(-3, 4, size=4)]) for j in range(60)]
    qs = [(u, [float(x) for x in rng.normal(size=4)]) for u in range(25)]
    got = retrieval.exact_top_k(_queries(spark, qs), _items(spark, its), 7, ["user_id"],
                                max_broadcast_items=max_broadcast, item_block_rows=13, query_block_rows=6)
    want = _brute(qs, its, 7)
    assert [(a, b, c, round(d, 9)) for a, b, c, d in sorted(tuple(r) for r in got.collect())] == \
        [(a, b, c, round(d, 9)) for a, b, c, d in want]


def test_fewer_items_than_k_and_all_excluded(spark):
    items = _items(spark, [("a", [1.0]), ("b", [2.0])])
    q = _queries(spark, [(1, [1.0]), (2, [1.0])])
    excl = spark.createDataFrame([(2, "a"), (2, "b")], "user_id bigint, item_id string")
    got = rows_of(retrieval.exact_top_k(q, items, 5, ["user_id"], exclusions=excl).select("user_id", "rank", "item_id"))
    assert got == [(1, 0, "b"), (1, 1, "a")]


def test_cold_start_shares_one_list(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    uv = spark.createDataFrame([(0, [0.0, 1.0]), (1, [1.0, 0.0])], "user_id bigint, vector array<float>")
    iv = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "gtin string, vector array<float>")
    got = rows_of(retrieval.recommend_cold_start(users, uv, iv, 1))
    assert got == [(1, 0, "a", 1.0, "model"), (2, 0, "b", 2.0, "oov"), (3, 0, "b", 2.0, "oov")]
    popular = spark.createDataFrame([(0, "a")], "rank int, item_id string")
    got = rows_of(retrieval.recommend_cold_start(users, uv, iv, 1, popular=popular))
    assert (2, 0, "a", None, "popular") in got


@pytest.fixture(scope="module")
def clustered(spark):
    rng = np.random.default_rng(11)
    centers = rng.normal(scale=5.0, size=(6, 8))
    rows = [(f"i{j:04d}", [float(x) for x in centers[j % 6] + rng.normal(size=8)]) for j in range(300)]
    return _items(spark, rows)


def test_short_vectors_are_not_scored(spark):
    # Made-up vectors: 40 long ones, and 360 that no query's list can hold.
    rng = np.random.default_rng(3)
    mat = np.abs(rng.normal(size=(400, 8))) * np.where(np.arange(400) < 40, 50.0, 0.1)[:, None]
    items = spark.createDataFrame([(f"i{i:03d}", v.tolist()) for i, v in enumerate(mat)], "item_id string, vector array<double>")
    queries = spark.createDataFrame([(u, np.abs(rng.normal(size=8)).tolist()) for u in range(30)], "user_id long, vector array<double>")
    small = dict(max_broadcast_items=0, item_block_rows=40, query_block_rows=10)
    assert rows_of(retrieval.exact_top_k(queries, items, 5, ["user_id"], **small)) == rows_of(
        retrieval.exact_top_k(queries, items, 5, ["user_id"]))
    cuts = retrieval.length_cuts(items.withColumnRenamed("vector", "_v"), 10)
    found = retrieval.exact_top_k(queries, items, 5, ["user_id"]).groupBy("user_id").agg(
        F.count("*").alias("_found"), F.min("score").alias("_least"))
    asked = retrieval.reachable_blocks(queries.withColumnRenamed("vector", "_v").join(found, "user_id"), cuts, 5)
    assert len(cuts) == 10 and asked.groupBy("user_id").count().agg(F.max("count")).first()[0] in (None, 1)


def test_ranking_holds_little_besides_the_scores():
    import tracemalloc

    from basketflow.operators.retrieval import top_k_rows

    scores = np.random.default_rng(1).integers(0, 5000, size=(50, 40_000)).astype(float)
    scores[0, 5:] = -np.inf
    tracemalloc.start()
    idx, valid = top_k_rows(scores, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert valid[0].sum() == 5 and valid[1:].all() and peak < scores.nbytes / 2
    for row in range(1, 50):
        assert idx[row].tolist() == np.argsort(-scores[row], kind="stable")[:10].tolist()
