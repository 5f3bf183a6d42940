"""Item codes recovered through product names."""

from __future__ import annotations

from rowcheck import assert_same_rows, duck, rows_of

from basketflow.operators import lost_codes
from basketflow.plans import datasets


def test_codes_equal_reference_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(datasets.recover_item_codes(spark, folder), duck(folder), lost_codes.CODES_BY_NAME_SQL)


def test_lost_lines_take_the_code_of_most(spark):
    # Made-up lines; the last character but one in the second name is a no-break space.
    rows = [(1, "A", 1, "Leche  Sur"), (2, "A", 1, "leche sur "), (3, "B", 1, "LECHE SUR"), (4, None, 0, " leche sur"),
            (5, "0000", 1, "Leche sur"), (6, "A", 1, "pan"), (7, "B", 1, "pan"), (8, "C", 0, "Pan"), (9, None, None, None), (9, None, None, None)]
    lines = spark.createDataFrame([(*r, None, None) for r in rows],
                                  "order_id long, gtin string, has_gtin int, product_name string, product_id long, integration_code string")
    codes = lost_codes.codes_by_name(lines)
    assert rows_of(codes) == [("leche sur", 2, 3, "A", 0.666667), ("pan", 1, 2, None, None)]
    found = lost_codes.with_recovered_codes(lines, codes)
    assert found.columns == lines.columns
    wanted = [(*r, None, None) for r in rows]
    for i in (3, 4):
        wanted[i] = (rows[i][0], "A", 1, rows[i][3], None, None)
    assert rows_of(found) == sorted(wanted, key=repr)
    assert lost_codes.with_recovered_codes(lines.limit(0), codes).count() == 0
