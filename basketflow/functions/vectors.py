"""Vector expressions on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double_vector(c: Column) -> Column:
    """Widen a float or integer vector to ``array<double>``."""
    return c.cast("array<double>")


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equally long vectors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def one_hot(position: Column, width: int) -> Column:
    """An ``array<int>`` of ``width`` slots with a 1 at ``position`` (all zeros when out of range)."""
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.when(i == position, 1).otherwise(0))
