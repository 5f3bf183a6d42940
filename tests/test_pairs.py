"""Labelled pairs, item texts, vocabulary, encoding and pair shards."""

from __future__ import annotations

from rowcheck import rows_of
from pyspark.sql import functions as F

from basketflow.operators import pairs, text
from basketflow.sources.files import read_pairs_csv, write_csv_shards

MENU = "item_id bigint, id_section bigint, section_name string, product_name string, product_description string"


def _menu(spark):
    # Made-up menu rows for the test, with a newline, nulls, an upper-cased name and a repeated row.
    rows = [(1, 10, "Pizzas", "Pizza muzza", "Con\nqueso"), (2, 10, "Pizzas", "Pizza napo", None),
            (3, 10, None, "PIZZA Fugazza!", "Cebolla"), (4, 20, "Tacos", "Taco pollo", ""),
            (5, 20, "Tacos", "Taco carne", "Picante, rico."), (6, 30, "Postres", "Flan", "Casero"),
            (1, 10, "Pizzas", "Pizza muzza", "Con\nqueso")]
    return spark.createDataFrame(rows, MENU)


def test_pair_counts(spark):
    """Sections of 3, 2 and 1 items give 4 positives and 4 negatives (a repeated row counts once)."""
    out = pairs.labelled_pairs(_menu(spark), seed=9)
    assert out.where("target = 1").count() == 4 and out.where("target = 0").count() == 4
    pos = rows_of(out.where("target = 1").select("item_a", "item_b"))
    assert pos == [(1, 2), (1, 3), (2, 3), (4, 5)]
    neg_a = sorted(r[0] for r in out.where("target = 0").select("item_a").collect())
    assert neg_a == sorted(r[0] for r in pos)
    row = out.where("item_a = 1 AND item_b = 2 AND target = 1").collect()[0]
    assert row["product_description_a"] == "Con queso" and row["product_description_b"] == ""


def test_salting_keeps_every_pair(spark):
    menu = spark.createDataFrame([(i, 1 if i < 40 else 2, "s", f"n{i}", "d") for i in range(45)], MENU)
    items = pairs.menu_items(menu)
    a = rows_of(pairs.same_section_pairs(items, salt_rows=3))
    b = rows_of(pairs.same_section_pairs(items, salt_rows=10_000))
    assert a == b and len(a) == 40 * 39 // 2 + 5 * 4 // 2


def test_item_text_keeps_separators(spark):
    got = {r["item_id"]: r["text"] for r in pairs.item_texts(_menu(spark)).collect()}
    assert got[2] == "Pizzas Pizza napo " and got[3] == " PIZZA Fugazza! Cebolla" and got[1] == "Pizzas Pizza muzza Con queso"


def test_vocabulary_and_encoding(spark):
    texts = spark.createDataFrame([(1, "Pizza PIZZA, queso!"), (2, "queso rico"), (3, "")], "item_id bigint, text string")
    vocab = text.text_vocabulary(texts, max_tokens=4)
    got = rows_of(vocab)
    assert sorted(got, key=lambda r: r[0]) == [(0, "", None), (1, "[UNK]", None), (2, "pizza", 2), (3, "queso", 2)]
    enc = {r["item_id"]: r["tokens"] for r in text.encode_texts(texts, vocab).collect()}
    assert enc == {1: [2, 2, 3], 2: [3, 1], 3: []}


def test_pair_shards_round_trip_and_skip_malformed(spark, scratch):
    import os
    import uuid

    out = pairs.labelled_pairs(_menu(spark), seed=9)
    folder = os.path.join(scratch, "pairs-" + uuid.uuid4().hex)
    write_csv_shards(out, folder, shard_rows=3, sep=";")
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) >= 3
    back = read_pairs_csv(spark, folder)
    assert rows_of(back) == rows_of(out.select(*[F.col(c).cast("string") if c in ("item_a", "item_b") else F.col(c)
                                                 for c in out.columns]))
    # A made-up malformed shard: too few fields, and a label that is not an integer.
    with open(os.path.join(folder, "part-bad.csv"), "w") as fh:
        fh.write("item_a;product_name_a;product_description_a;section_name_a;item_b;product_name_b;"
                 "product_description_b;section_name_b;target\n1;x;y\n1;a;b;c;2;d;e;f;yes\n")
    assert read_pairs_csv(spark, folder).count() == out.count()


def test_stack_text_columns(spark):
    df = spark.createDataFrame([("a", "b"), ("c", "a")], "x string, y string")
    assert sorted(r[0] for r in pairs.stack_text_columns(df, ["x", "y"]).collect()) == ["a", "a", "b", "c"]
