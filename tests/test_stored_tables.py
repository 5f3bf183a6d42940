"""Results kept between jobs: purchases per state of the orders, models per data folder, and odd inputs of reports."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from basketflow.operators import curation, profiling, reports
from basketflow.plans.datasets import Datasets
from basketflow.session import latest_version, name_for, new_output_path, output_root
from basketflow.sources.tables import read_table


def test_purchases_are_written_once_per_state(spark, sf0001, scratch):
    folder = os.path.join(scratch, "orders-" + uuid.uuid4().hex)
    orders = read_table(spark, sf0001, "fact_orders")
    read_table(spark, sf0001, "dim_product").write.parquet(f"{folder}/dim_product.parquet")
    orders.where("order_id % 2 = 0").write.parquet(f"{folder}/fact_orders.parquet")

    def versions() -> int:
        return sum(len(dirs) for _, dirs, _ in os.walk(os.path.join(output_root(spark), "valid_purchases")))

    first, before = Datasets(spark, folder).purchases().count(), versions()
    assert Datasets(spark, folder).purchases().count() == first and versions() == before
    orders.where("order_id % 2 = 1").write.mode("append").parquet(f"{folder}/fact_orders.parquet")
    assert Datasets(spark, folder).purchases().count() > first and versions() > before


def test_models_belong_to_their_folder(spark):
    paths = {f: new_output_path(spark, name_for("made_up_model", f)) for f in ("/data/a", "/data/b")}
    for path in paths.values():
        spark.range(1).selectExpr("string(id)").write.text(f"{path}/history")
    for folder, path in paths.items():
        assert latest_version(spark, name_for("made_up_model", folder + "/"), "history") == path
    assert latest_version(spark, name_for("made_up_model", "/data/c"), "history") is None


@pytest.mark.parametrize(("values", "share"), [([7.0, None], 0.0), ([0.5, 7.0], 0.5), ([], None)])
def test_histogram_shares_of_all_rows(spark, values, share):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    found = reports.histogram(rows, F.col("v"), [0.0, 1.0, 2.0], "n").collect()
    assert [r.bin for r in found] == [0, 1] and found[0].share == share


def test_files_without_rows_have_a_profile(spark):
    found = profiling.profile_columns(spark.createDataFrame([], "a string, b string")).orderBy("column_name").collect()
    assert [tuple(r) for r in found] == [(c, "text", 0, 0, 0, None, None) for c in "ab"]


def test_users_keep_all_snapshots_of_a_day(spark, sf0001):
    orders = read_table(spark, sf0001, "fact_orders")
    user = curation.curate_orders(orders).where("user_id is not null").first()["user_id"]
    day = dt.datetime(2021, 9, 30, 12)
    # Made-up snapshots: two that differ at one time, and a copy.
    snapshots = spark.createDataFrame([(user, day, s, None, None) for s in ("New", "Loyal", "Loyal")],
                                      "user_id long, date timestamp, segment string, last_order_date date, days_from_first_order long")
    found = curation.user_attributes(orders, snapshots).where(F.col("user_id") == user)
    assert sorted(r.segment for r in found.collect()) == ["Loyal", "New"]
