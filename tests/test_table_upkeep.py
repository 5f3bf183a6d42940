"""Training and holdout tables kept up to date load by load."""

from __future__ import annotations

import os
import uuid

import pytest
from rowcheck import duck, rows_of

from basketflow.operators import splits
from basketflow.operators.table_upkeep import Upkeep
from basketflow.plans import datasets


def rebuilt_log(folder: str) -> tuple[list[tuple], dict[str, set]]:
    """The log and the last tables when both are built from scratch after every month of loads."""
    con = duck(folder)
    con.execute("CREATE TABLE every AS SELECT * FROM fact_orders")
    con.execute("CREATE OR REPLACE TABLE loaded AS SELECT * FROM every LIMIT 0")
    con.execute("CREATE OR REPLACE VIEW fact_orders AS SELECT * FROM loaded")
    log, tables = [], {"train": set(), "test": set()}
    month = "CAST(date_trunc('month', loaded_at) AS DATE)"
    for (load,) in con.execute(f"SELECT DISTINCT {month} FROM every ORDER BY 1").fetchall():
        con.execute(f"INSERT INTO loaded SELECT * FROM every WHERE {month} = ?", [load])
        for name, sql in (("train", splits.TRAIN_SPLIT_SQL), ("test", splits.HOLDOUT_SPLIT_SQL)):
            now, before = set(con.execute(sql).fetchall()), tables[name]
            log.append((load, name, len(now - before), len(before - now), len(now)))
            tables[name] = now
    return sorted(log, key=repr), tables


def files_under(folder: str) -> set[str]:
    return {os.path.join(where, f) for where, _, files in os.walk(folder) for f in files}


def test_every_load_equals_a_rebuild(spark, sf0001, scratch):
    folder = os.path.join(scratch, "upkeep-" + uuid.uuid4().hex)
    log, tables = rebuilt_log(sf0001)
    assert rows_of(datasets.refresh_training_tables(spark, sf0001, folder)) == log
    assert any(removed for *_, removed, _ in log)
    for name, pairs in tables.items():
        assert {tuple(r) for r in spark.table(name).collect()} == pairs and spark.table(name).count() == len(pairs)
    written = files_under(folder)
    assert rows_of(datasets.refresh_training_tables(spark, sf0001, folder)) == log
    assert files_under(folder) == written


ORDERS = """order_id long, loaded_at timestamp, registered_at timestamp, registered_date date, order_status string,
    business_type struct<business_type_id: long>, country struct<country_id: long>, user struct<id: long>,
    restaurant struct<id: long, name: string>,
    details array<struct<integration_code: string, product_name: string, product: struct<product_id: long>>>"""


def test_corrections_and_failed_loads(spark, scratch, monkeypatch):
    """Customer 1's last order moves to customer 2, while customer 3's part stays in its file."""
    import datetime as dt

    start = dt.datetime(2021, 1, 1)

    def order(number: int, version: int, user: int, codes: str) -> tuple:  # made-up confirmed orders of coded items
        return (number, start + dt.timedelta(days=version), start, start.date(), "CONFIRMED", (2,), (3,), (user,), (9, "Store"),
                [(f"D-1-{code}", None, (None,)) for code in codes])

    products = spark.createDataFrame([], "id long, gtin string, date_created timestamp")
    upkeep = Upkeep(spark, os.path.join(scratch, "upkeep-" + uuid.uuid4().hex), parts=64, rule=splits.Eligibility(1, 2))
    first = spark.createDataFrame([order(n, 0, u, c) for n, u, c in (
        (1, 1, "AB"), (2, 1, "C"), (3, 1, "D"), (4, 2, "E"), (5, 3, "A"), (6, 3, "B"))], ORDERS)
    assert upkeep.add_load(start.date(), first, products)

    def pairs(name: str) -> set[tuple]:
        return {(user, item[-1]) for user, item in rows_of(upkeep.table(name))}

    before = {"train": {(1, "A"), (1, "B"), (1, "C"), (3, "A")}, "test": {(1, "D"), (3, "B")}}
    assert {name: pairs(name) for name in before} == before
    parts = upkeep.current_parts()
    second = spark.createDataFrame([order(3, 40, 2, "D"), order(3, 35, 1, "X")], ORDERS)
    write = Upkeep._write_parts

    def fail(self, *rest):
        write(self, *rest)
        raise OSError("made-up failure before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(Upkeep, "_write_parts", fail)
        with pytest.raises(OSError):
            upkeep.add_load(dt.date(2021, 2, 1), second, products)
    assert {name: pairs(name) for name in before} == before
    assert upkeep.add_load(dt.date(2021, 2, 1), second, products) and not upkeep.add_load(dt.date(2021, 2, 1), second, products)
    assert pairs("train") == {(1, "A"), (1, "B"), (2, "D"), (3, "A")} and pairs("test") == {(1, "C"), (2, "E"), (3, "B")}
    kept = [key for key, found in upkeep.current_parts().items() if found[0] and found == parts[key]]
    assert sorted(name for name, _ in kept) == ["test", "train"]
    assert [r[1:] for r in rows_of(upkeep.log())[2:]] == [("test", 2, 1, 3), ("train", 1, 1, 4)]
