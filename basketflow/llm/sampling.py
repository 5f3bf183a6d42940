"""Bounded, repeatable samples of labelled rows for fitting a model on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_per_label(rows: DataFrame, label_col: str, key_cols: list[str], per_label: int) -> DataFrame:
    """About ``per_label`` rows of every non-null label, chosen by a hash of ``key_cols``; equal rows count once.

    The share kept of a label follows from its number of distinct rows, so rare labels
    keep all of them and the sample does not grow with the table, even if ids are null
    or repeated.  Labels must be few.
    """
    rows = rows.where(F.col(label_col).isNotNull()).withColumn("_key", F.xxhash64(*key_cols))
    counts = rows.groupBy(label_col).agg(F.approx_count_distinct("_key", 0.01).alias("count")).collect()
    place = F.pmod("_key", F.lit(_STEPS))
    # The count may be a few hundredths too high, which must not cost a rare label any rows.
    return rows.where(reduce(lambda a, b: a | b, [
        (F.col(label_col) == r[label_col]) & (place < min(_STEPS, _STEPS * per_label * 21 // (20 * r["count"])))
        for r in counts], F.lit(False))).dropDuplicates([label_col, "_key"]).drop("_key")


def sample_pieces(text: Column, chars: int, pieces: int = 8) -> Column:
    """About ``chars`` characters of a text, in ``pieces`` drawn from all over it; shorter texts are taken whole.

    The pieces follow from the text alone and keep their order; each stands for itself, between line ends.
    """
    width = chars // pieces
    places = F.ceil(F.char_length(text) / width)
    drawn = F.array_sort(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.lit(pieces)), lambda i: F.pmod(F.xxhash64(text, i), places))))
    return F.when(text.isNull() | (F.char_length(text) <= chars), text).otherwise(F.array_join(F.transform(
        drawn, lambda p: F.substring(text, (p * width + 1).cast("int"), F.lit(width))), "\n"))
