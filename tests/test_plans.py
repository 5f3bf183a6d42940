"""Physical plans: filters and columns reach the scan, no row-at-a-time Python UDFs."""

from __future__ import annotations

import pytest

from basketflow.plans import datasets, reports
from basketflow.plans.datasets import Datasets


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scope_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(Datasets(spark, sf001).orders())
    assert "GreaterThanOrEqual(registered_date,2020-09-01)" in plan
    assert "EqualTo(business_type.business_type_id,2)" in plan
    assert "EqualTo(country.country_id,3)" in plan
    # The version scan reads two columns; no scan of the order table reads the line arrays.
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<order_id:bigint,loaded_at:timestamp>" in schemas
    assert not any("details" in line for line in schemas)


@pytest.mark.parametrize("job", [datasets.holdout_split, datasets.context_train_split, reports.user_order_profile,
                                 reports.sales_by_category_time, datasets.evaluate_popular_baseline])
def test_no_row_at_a_time_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
