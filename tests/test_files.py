"""Text survives the CSV formats exactly, and published tables are found by other sessions."""

from __future__ import annotations

import os
import uuid

import pytest

from basketflow.plans.training import check_same_columns
from basketflow.session import publish_table, read_published, spread
from basketflow.sources.files import PAIR_COLUMNS, export_csv, read_csv_inferred, read_pairs_csv, write_csv_shards

# Made up for the test: text that CSV readers like to change.
TEXTS = [" outer ", "a\rb", "a\nb", 'say "hi"', "semi;colon, comma", "back\\slash\\", '\\"', "\ttab", "ñandú 🥐"]


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None)]
    back = export_csv(spark.createDataFrame(rows, "id long, name string"), f"{scratch}/csv-{uuid.uuid4().hex}")
    assert sorted(map(tuple, back.collect())) == rows


def test_pair_shards_keep_every_pair(spark, scratch):
    rows = [(str(i), t, t, "s", str(i + 1), t, "d", t, "1") for i, t in enumerate(TEXTS)]
    path = f"{scratch}/pairs-{uuid.uuid4().hex}"
    write_csv_shards(spark.createDataFrame(rows, PAIR_COLUMNS), path, shard_rows=3, sep=";")
    assert sorted(tuple(map(str, r)) for r in read_pairs_csv(spark, path).collect()) == sorted(rows)


def test_inferred_csv_keeps_codes(spark, scratch):
    path = f"{scratch}/codes-{uuid.uuid4().hex}"
    export_csv(spark.createDataFrame([("007", 1.5)], "code string, price double"), path)
    assert read_csv_inferred(spark, path, ["code"]).collect() == [("007", 1.5)]


def test_trainer_accepts_small_ids_on_one_side(spark, scratch):
    root = f"{scratch}/ids-{uuid.uuid4().hex}"
    for side, user in (("a", 5), ("b", 5_000_000_000)):
        export_csv(spark.createDataFrame([(user, "x1")], "user_id long, item_id string"), f"{root}/{side}")
    check_same_columns(spark, f"{root}/a", f"{root}/b")
    export_csv(spark.createDataFrame([("u", "x1")], "user_id string, item_id string"), f"{root}/c")
    with pytest.raises(ValueError):
        check_same_columns(spark, f"{root}/a", f"{root}/c")


def test_other_sessions_read_the_latest_version(spark):
    name = f"table_{uuid.uuid4().hex}"
    for value in (1, 2):
        publish_table(spark.createDataFrame([(value,)], "n int"), name)
    assert read_published(spark.newSession(), name).collect() == [(2,)]


def test_spread_starts_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    rows = spark.read.parquet(os.path.join(sf0001, "fact_orders.parquet")).groupBy("order_id").count()
    spark.sparkContext.setJobGroup("spread", "spread")
    try:
        spread(rows)
        assert list(tracker.getJobIdsForGroup("spread")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_trainer_accepts_item_codes_with_letters_on_one_side(spark, scratch):
    root = f"{scratch}/codes-{uuid.uuid4().hex}"
    for side, code in (("a", "07721601832213"), ("b", "0772160183221X")):
        export_csv(spark.createDataFrame([(5, code)], "user_id long, item_id string"), f"{root}/{side}")
    check_same_columns(spark, f"{root}/a", f"{root}/b")
