"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join`` spreads every key of the large side over ``salts`` buckets
(a hash of the row) and repeats each row of the small side once per bucket,
so a heavy account or store is processed by ``salts`` tasks instead of one.
The small side must hold few rows per key (one row per user, per token);
it grows by the factor ``salts``, which is why that factor stays small.
Its copies compress so well in a shuffle that they look small enough to broadcast
when they are not, so the join is always done by sorting and merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_join(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                salts: int = DEFAULT_SALTS, salt_cols: list[str] | None = None) -> DataFrame:
    """``large.join(small, on, how)`` with the large side's keys split over ``salts`` buckets.

    ``how`` is one of inner, left, left_semi, left_anti (the large side on the left).
    """
    if salts <= 1:
        return large.join(small, on, how)
    cols = salt_cols or large.columns
    left = large.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)).cast("int"))
    right = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")
