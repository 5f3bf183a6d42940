"""Curated tables, splits and the user profile on a few made-up orders, with every expected row written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from basketflow.operators import curation, reports, splits

ORDERS = """order_id long, registered_at timestamp, registered_date date, order_status string, is_pre_order boolean,
    pickup boolean, discount_type string, application string, is_first_confirmed_order_user long, user struct<id: long>,
    business_type struct<business_type_id: long>, country struct<country_id: long>, city struct<city_id: long>,
    restaurant struct<id: long, name: string>,
    details array<struct<integration_code: string, product_name: string, product: struct<product_id: long>>>,
    loaded_at timestamp"""


def order(order_id, user, items, day="2021-05-03", loaded=1, status="CONFIRMED", kind=2, city=1, app="web", store="Sol", first=0):
    at = dt.datetime.fromisoformat(day + "T10:00:00")
    lines = [(f"D-1-{i}", f"item {i}", (i,)) for i in items]
    return (order_id, at, at.date(), status, False, False, None, app, first, (user,), (kind,), (3,),
            None if city is None else (city,), (1, store), lines, at + dt.timedelta(minutes=loaded))


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        order(10, 1, [1, 2], day="2021-05-20", first=1),   # later in time than order 12
        order(12, 1, [2, 3], day="2021-05-03", city=None, app=None, store="Luna"),
        order(11, 1, [4], city=2, app="ios", store="Luna"),
        order(11, 1, [4], city=2, app="ios", store="Luna"),  # a copy
        order(13, 1, [9], loaded=1),                       # this older version alone would count
        order(13, 1, [9], loaded=5, status="CANCELLED"),
        order(14, 1, [8], kind=1, city=None, app=None),    # a restaurant: counts for city and platform only
        order(20, 2, [1]),
        order(21, None, [1]),
    ], ORDERS)


@pytest.fixture(scope="module")
def products(spark):
    day = dt.datetime(2021, 1, 1)
    return spark.createDataFrame([(i, str(i), day + dt.timedelta(days=i)) for i in (1, 2, 3, 4, 8, 9)],
                                 "id long, gtin string, date_created timestamp")


def code(i: int) -> str:
    return f"{i:014d}"


def test_only_current_versions_count(fact):
    got = curation.curate_orders(fact).select("order_id", "user_id").collect()
    assert sorted(map(tuple, got)) == [(10, 1), (11, 1), (12, 1), (20, 2), (21, None)]


def test_city_and_platform_prefer_null_and_then_the_smallest_in_ties(spark, fact):
    segments = spark.createDataFrame([(1, dt.datetime(2021, 9, 30, 3), "Loyal", None, 7), (1, dt.datetime(2021, 9, 29, 3), "New", None, 6)],
                                     "user_id long, date timestamp, segment string, last_order_date date, days_from_first_order long")
    got = curation.user_attributes(fact, segments).collect()
    # User 1: city null twice, 1 once, 2 once; platform null twice, web once, ios once.
    assert sorted(map(tuple, got)) == [(1, None, None, "Loyal", None, 7), (2, 1, "web", None, None, None)]
    ties = spark.createDataFrame([(1, "b"), (1, "a"), (2, "b"), (2, None)], "k int, v string")
    assert sorted(map(tuple, curation.most_frequent(ties, "k", "v").collect())) == [(1, "a"), (2, None)]


def test_each_attribute_is_its_own_minimum(spark, fact, products):
    catalogue = spark.createDataFrame([(code(1), 5, 8), (code(1), 6, 7)], "gtin string, brand_id long, category_id long")
    brands = spark.createDataFrame([(5, "Z", 1), (6, "A", 2)], "id long, name string, group_id long")
    categories = spark.createDataFrame([(7, "pan"), (8, "agua")], "id long, name string")
    groups = spark.createDataFrame([(1, "uno"), (2, "dos")], "id long, name string")
    got = {r.gtin: tuple(r)[1:] for r in curation.product_attributes(fact, products, catalogue, brands, categories, groups).collect()}
    assert got[code(1)] == (7, "agua", 5, "A", 1, "dos", 271)  # from 2021-01-02 to 2021-09-30
    assert got[code(2)] == (None, None, None, None, None, None, 270)
    assert set(got) == {code(i) for i in (1, 2, 3, 4)}


def test_the_last_order_has_the_greatest_id(fact, products):
    purchases = splits.valid_purchases(fact, products)
    eligible = splits.eligible_users(splits.user_activity(purchases), splits.Eligibility(min_items=4, min_orders=2))
    assert [tuple(r) for r in eligible.collect()] == [(1, 4, 3, 12)]
    items = splits.user_items(purchases)
    assert sorted(r.item_id for r in splits.train_split(items, eligible).collect()) == [code(1), code(2), code(4)]
    assert sorted(r.item_id for r in splits.holdout_split(items, eligible).collect()) == [code(2), code(3)]


def test_user_profile(spark, fact):
    users = spark.createDataFrame([(1, ("Valdoria",), dt.datetime(2021, 5, 1))],
                                  "user_id long, country struct<country_name: string>, created_at timestamp")
    row = {r.user_id: r for r in reports.user_order_profile(fact, users).collect()}[1]
    assert row.top_market == "Luna" and row.first_market_order_date == dt.date(2021, 5, 3)
    assert row.first_order_date == dt.date(2021, 5, 20)  # the day of the order that carries the flag
