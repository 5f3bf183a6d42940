"""Jobs over shared or saved tables: baskets, lost lines, published datasets, column profiles and saved models."""

from __future__ import annotations

from pyspark.sql import functions as F
from rowcheck import assert_same_rows, duck, rows_of

from basketflow.operators import baskets, profiling
from basketflow.plans import datasets, features, training
from basketflow.session import read_published


def test_items_of_the_same_orders(spark, sf001):
    lines = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "C"), (2, "C"), (3, "A"), (3, None)],
                                  "order_id long, gtin string").withColumn("has_gtin", F.lit(1))
    got = rows_of(baskets.bought_together(lines).where("item_id = 'A'"))
    assert got == [("A", 0, "B", 2, 0.666667), ("A", 1, "C", 1, 0.333333)]
    assert_same_rows(datasets.bought_together(spark, sf001), duck(sf001), baskets.BOUGHT_TOGETHER_SQL)


def test_lost_lines_add_up_to_the_splits(spark, sf001):
    report = datasets.line_loss_report(spark, sf001)
    assert_same_rows(report, duck(sf001), baskets.LINE_LOSSES_SQL)
    assert report.agg(F.sum("lines")).first()[0] == datasets.Datasets(spark, sf001).lines().count()


def test_published_datasets_are_read_by_name(spark, sf0001):
    first, again = (rows_of(datasets.publish_datasets(spark, sf0001)) for _ in range(2))
    assert first == again and len(first) == 8
    other = spark.newSession()
    other.conf.set("spark.basketflow.output.dir", spark.conf.get("spark.basketflow.output.dir"))
    for name, rows, *_ in first:
        assert read_published(other, name).count() == rows


def test_one_odd_value_makes_a_column_text(spark):
    rows = [("1", "0.5", "7", "", "001")] * 3 + [("-20", "3", "x", None, "002"), ("9007199254740993", "1e2", "8", "", "001")]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    got = {r.column_name: tuple(r)[1:] for r in profiling.profile_columns(table, ("e",)).collect()}
    assert got == {"a": ("integer", 5, 0, 3, "-20", "9007199254740993"), "b": ("decimal", 5, 0, 3, "0.5", "1e2"),
                   "c": ("text", 5, 0, 3, "7", "x"), "d": ("text", 5, 5, 0, None, None), "e": ("text", 5, 0, 2, "001", "002")}


def test_training_files_keep_item_codes(spark, sf0001):
    got = {r.column_name: r for r in features.profile_training_csv(spark, sf0001).collect()}
    assert {c for c, r in got.items() if r.type == "text"} == {"item_id"} and len(got) == 6
    assert len(got["item_id"].min_value) == 14
    assert dict(read_published(spark, "typed_training_rows").dtypes)["item_id"] == "string"


def test_saved_indexes_list_items_for_everyone(spark, sf0001):
    lists = training.recommend_from_saved_index(spark, sf0001)
    exact, approx = (lists.where(F.col("index_kind") == kind) for kind in ("exact", "approximate"))
    shared = exact.join(approx.select("user_id", "item_id", F.col("score").alias("other")), ["user_id", "item_id"])
    assert shared.count() >= 0.9 * exact.count() > 0
    assert shared.where(F.abs(F.col("score") - F.col("other")) > 1e-6 * F.abs("score")).isEmpty()


def test_evaluations_read_the_order_table_once(spark, sf0001):
    ds = datasets.Datasets(spark, sf0001)
    ds.purchases()
    plan = ds.holdout_with_orders().join(ds.train(), "user_id")
    assert not any("fact_orders" in file for file in plan.inputFiles())
