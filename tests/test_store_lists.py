"""Lists of items that a customer's own stores sell."""

from __future__ import annotations

from rowcheck import  rows_of

from basketflow.operators import store_lists

SALES = "user_id long, partner_id long, item_id string"


def test_blocks_and_shared_lists(spark):
    """Customers 1 and 0 have vectors, 8 and 9 do not; a guest alone bought C, and D has no vector."""
    sales = spark.createDataFrame([(1, 5, "A"), (8, 5, "B"), (9, 5, None), (None, 5, "C"), (1, 5, "D"), (1, 6, "B"), (0, 6, None),
                                   (9, 7, None)], SALES)
    users = spark.createDataFrame([(0, [0.0, 1.0]), (1, [1.0, 0.0])], "user_id long, vector array<float>")
    items = spark.createDataFrame([("A", [1.0, 5.0]), ("B", [2.0, 3.0]), ("C", [2.0, 4.0]), ("E", [9.0, 9.0])],
                                  "gtin string, vector array<float>")
    wanted = [(0, 6, 0, "B", 3.0), (1, 5, 0, "B", 2.0), (1, 5, 1, "C", 2.0), (1, 6, 0, "B", 2.0),
              (8, 5, 0, "A", 5.0), (8, 5, 1, "C", 4.0), (9, 5, 0, "A", 5.0), (9, 5, 1, "C", 4.0)]
    for rows in (1, 100):  # one customer and item a block, or all in one
        found = store_lists.recommend_per_store(sales, users, items, k=2, query_block_rows=rows, item_block_rows=rows)
        assert rows_of(found) == wanted
    known = store_lists.recommend_per_store(sales, users.where("user_id = 1"), items, k=2)
    assert {r[0] for r in rows_of(known)} == {1}
    assert store_lists.recommend_per_store(sales.limit(0), users, items).isEmpty()
