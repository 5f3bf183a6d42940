"""Text cleaning and standardisation expressions for menu texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII punctuation characters removed by standardisation.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_PUNCT_CLASS = "[" + "".join("\\" + c for c in ASCII_PUNCTUATION) + "]"


def clean_field(c: Column) -> Column:
    """Null becomes the empty string and every newline one space."""
    return F.translate(F.coalesce(c, F.lit("")), "\n", " ")


def standardize(c: Column) -> Column:
    """Lower-case (Unicode) and delete ASCII punctuation."""
    return F.regexp_replace(F.lower(c), _PUNCT_CLASS, "")


def tokens(c: Column) -> Column:
    """Standardised text split on runs of white space, empty pieces dropped."""
    pieces = F.split(standardize(F.coalesce(c, F.lit(""))), r"\s+")
    return F.filter(pieces, lambda t: t != "")


def merge_labels(c: Column, into: dict[str, list[str]] | None = None, containing: dict[str, str] | None = None,
                 prefixes: dict[str, str] | None = None) -> Column:
    """Fold labels into one: by list membership (``into``), substring (``containing``) or prefix.

    ``into`` maps a new label to the labels it replaces; ``containing`` maps a
    new label to a substring; ``prefixes`` maps a new label to a prefix.  Case
    counts.  Labels matching no rule stay as they are.
    """
    out = c
    for label, prefix in (prefixes or {}).items():
        out = F.when(c.startswith(prefix), F.lit(label)).otherwise(out)
    for label, part in (containing or {}).items():
        out = F.when(c.contains(part), F.lit(label)).otherwise(out)
    for label, members in (into or {}).items():
        out = F.when(c.isin(*members), F.lit(label)).otherwise(out)
    return out
