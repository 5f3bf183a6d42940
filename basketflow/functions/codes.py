"""Item-code normalisation for order lines.

An order line's ``integration_code`` is split on ``-``.  The first part names
the code's layout; the rest carries a store SKU and usually a GTIN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code layouts that carry a GTIN, and the 0-based part that holds it.
GTIN_PART_BY_PREFIX = {"D": 2, "P": 2, "S": 3, "G": 3}

GTIN_WIDTH = 14


def _prefix(code: Column) -> Column:
    return F.get(F.split(code, "-"), 0)


def code_gtin(code: Column, fallback_gtin: Column) -> Column:
    """The 14-character item code of a line.

    Known prefixes take their GTIN part (null when missing, empty stays empty);
    other codes fall back to the product dimension's GTIN.  Values are
    left-padded with ``0`` to 14 characters and longer ones keep their first 14.
    """
    parts = F.split(code, "-")
    prefix = F.get(parts, 0)
    raw = fallback_gtin
    for part in sorted(set(GTIN_PART_BY_PREFIX.values()), reverse=True):
        prefixes = [p for p, i in GTIN_PART_BY_PREFIX.items() if i == part]
        raw = F.when(prefix.isin(*prefixes), F.get(parts, part)).otherwise(raw)
    return F.lpad(raw, GTIN_WIDTH, "0")


def code_has_gtin(code: Column, fallback_gtin: Column) -> Column:
    """1 when the code has a known prefix or the dimension has a GTIN, else 0."""
    known = _prefix(code).isin(*GTIN_PART_BY_PREFIX)
    return F.when(known | fallback_gtin.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("int")


def pad_gtin(gtin: Column) -> Column:
    """Left-pad a GTIN with zeros to 14 characters."""
    return F.lpad(gtin, GTIN_WIDTH, "0")
