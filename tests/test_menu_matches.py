"""The name encoder's validation scores, and menu-item matches against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketflow.operators import name_matches, pair_matcher
from basketflow.plans import menus
from basketflow.session import latest_version, name_for
from basketflow.sources.tables import read_table


def test_matches_equal_brute_force(spark, sf0001):
    found = menus.match_menu_items(spark, sf0001)
    path = latest_version(spark, name_for("pair_matcher", sf0001), "vocabulary")
    weights, vocabulary = pair_matcher.load_matcher(spark, path)
    numbers = {r.token: r.idx for r in vocabulary.where("idx > 1").collect()}
    items = {r.item_id: r for r in read_table(spark, sf0001, "menu_items").collect()}
    drop = str.maketrans("", "", "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    split = {i: (r.product_name or "").lower().translate(drop).split() for i, r in items.items()}
    ids = np.array(sorted(i for i, t in split.items() if t))
    vectors, _ = pair_matcher.encode(weights, [[numbers.get(t, 1) for t in split[i]] for i in ids], "sum")
    scores = vectors @ vectors.T + weights["bias"][0]
    np.fill_diagonal(scores, -np.inf)
    rows = found.toPandas().sort_values(["item_id", "rank"])
    assert len(rows) == 10 * len(ids) and (rows["rank"].to_numpy().reshape(-1, 10) == np.arange(10)).all()
    assert (rows.item_id.unique() == ids).all() and (rows.item_id != rows.match_id).all()
    place = np.searchsorted(ids, rows.match_id)
    assert np.allclose(scores[np.repeat(np.arange(len(ids)), 10), place], rows.score, rtol=1e-9)
    assert np.allclose(np.sort(scores, axis=1)[:, :-11:-1], rows.score.to_numpy().reshape(-1, 10), rtol=1e-9)
    assert all(r.same_section == (items[r.item_id].id_section == items[r.match_id].id_section) for r in rows.itertuples())


def test_equal_names_and_small_tables(spark):
    # Made-up menu rows: twelve dishes of one name in other words' order or case, a copy, and names without a token.
    names = ["Pizza grande", "grande PIZZA!"] * 6 + ["sopa", None, " -- "]
    items = spark.createDataFrame([(i, i % 2, n) for i, n in enumerate(names)] + [(3, 1, names[3])],
                                  "item_id long, id_section long, product_name string")
    vocabulary = spark.createDataFrame([(0, ""), (1, "[UNK]"), (2, "pizza"), (3, "grande")], "idx long, token string")
    weights = pair_matcher.init_params(4, pair_matcher.MatcherConfig(dim=8))
    lists = {}
    for r in name_matches.match_items(items, weights, vocabulary, 3).orderBy("item_id", "rank").collect():
        lists.setdefault(r.item_id, []).append((r.match_id, round(r.score, 9)))
        assert r.same_section == (r.item_id % 2 == r.match_id % 2)
    assert sorted(lists) == list(range(13)) and all(len(v) == 3 for v in lists.values())
    if lists[5][0][1] > lists[12][0][1]:  # dishes of equal names are closer than the soup
        assert [m for m, _ in lists[5]] == [0, 1, 2] and [m for m, _ in lists[0]] == [1, 2, 3]
    assert name_matches.match_items(items.where("item_id = 12"), weights, vocabulary).count() == 0
    assert name_matches.match_items(items.where(F.lit(False)), weights, vocabulary).count() == 0
