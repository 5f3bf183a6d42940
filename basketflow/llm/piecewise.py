"""Context-triggered piecewise fingerprints: texts that share long stretches get similar strings.

A rolling hash of the last few bytes decides where a chunk ends, so an edit moves
only the boundaries next to it.  Each chunk becomes one character.  Chunks end where
the rolling hash has at least ``level`` trailing one bits, that is every ``2^level``
bytes on average; the level is the lowest that leaves at most 63 boundaries in the
whole text.  A fingerprint holds the characters for this block size and for twice
it, so that texts of somewhat different lengths still have a block size in common.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.session import ship_package

_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_WINDOW = 7
_BLOCK = 1 << 20
_LONGEST = 64
_COMMON = 5  # signatures without so long a common run are unrelated, whatever their edit distance
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _levels(data: np.ndarray) -> np.ndarray:
    """Trailing one bits of the rolling hash at each byte (32 at most)."""
    out = np.empty(len(data), np.uint8)
    for at in range(0, len(data), _BLOCK):
        start = max(0, at - _WINDOW + 1)
        part = data[start:at + _BLOCK].astype(np.uint64) + np.uint64(1)
        rolled = np.zeros(len(part), np.uint64)
        for back in range(_WINDOW):
            rolled[back:] = rolled[back:] + part[:max(0, len(part) - back)] * _BASE ** np.uint64(back + 1)
        mixed = _mix(rolled)[at - start:].astype(np.uint32)
        lowest_zero = ~mixed & (mixed + np.uint32(1))
        out[at:at + _BLOCK] = np.where(lowest_zero, np.log2(np.maximum(lowest_zero, 1)), 32)
    return out


def _signature(data: np.ndarray, ends: np.ndarray) -> str:
    """One character per chunk; ``ends`` are the last bytes of the chunks before the rest."""
    starts = np.concatenate([[0], ends + 1]).astype(np.int64)
    starts = starts[starts < len(data)]
    if not len(starts):
        return ""
    inner = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, np.diff(np.append(starts, len(data)))).astype(np.uint64)
    sums = np.add.reduceat(_mix((data + np.uint64(1)) * _BASE + inner), starts)
    return _ALPHABET[(_mix(sums) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the block size``; null and empty texts give ``1::``."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    levels = _levels(data)
    at_least = np.bincount(levels, minlength=34)[::-1].cumsum()[::-1]
    level = int(np.argmax(at_least < _LONGEST))
    return ":".join([str(1 << level), *(_signature(data, np.flatnonzero(levels >= x)) for x in (level, level + 1))])


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Levenshtein distance of each pair of ASCII strings, computed for all pairs at once."""
    width = max([1, *map(len, left), *map(len, right)])
    a, b = (np.array([s.encode() for s in x], f"S{width}").view(np.uint8).reshape(len(x), width) for x in (left, right))
    long_a, long_b = (np.array(list(map(len, x)), np.int64) for x in (left, right))
    places = np.arange(width + 1, dtype=np.int16)
    row = np.tile(places, (len(left), 1))
    out = long_b.copy()
    for i in range(int(long_a.max(initial=0))):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        np.minimum(row[:, 1:] + 1, row[:, :-1] + (a[:, i, None] != b), out=new[:, 1:])
        row = np.minimum.accumulate(new - places, axis=1) + places  # insertions run along the row
        done = long_a == i + 1
        out[done] = row[done, long_b[done]]
    return out


def _related(a: str, b: str) -> bool:
    run = min(_COMMON, len(a), len(b))
    return run > 0 and any(a[i:i + run] in b for i in range(len(a) - run + 1))


def likeness(left: list[str | None], right: list[str | None]) -> np.ndarray:
    """Likeness (0 to 1) of each pair of fingerprints; 1 for equal ones, 0 without a common block size."""
    out, pairs = np.zeros(len(left)), []
    for i, (x, y) in enumerate(zip(left, right, strict=True)):
        if x is None or y is None:
            continue
        if x == y:
            out[i] = 1.0
            continue
        (n, a, a2), (m, b, b2) = x.split(":"), y.split(":")
        sizes = {int(n): a, 2 * int(n): a2}
        pairs += [(i, sizes[k], s) for k, s in ((int(m), b), (2 * int(m), b2)) if k in sizes and _related(sizes[k], s)]
    if pairs:
        where, a, b = zip(*pairs, strict=True)
        longest = np.maximum([len(s) for s in a], [len(s) for s in b])
        np.maximum.at(out, list(where), 1 - edit_distances(list(a), list(b)) / longest)
    return out


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text column to the new name."""
    ship_package(texts.sparkSession)

    def per_batch(values):
        return values.map(lambda t: fingerprint(t if isinstance(t, str) else None))

    make = F.pandas_udf(per_batch, "string")
    return texts.select(*[F.col(f"`{c}`") for c in texts.columns if c not in columns],
                        *[make(F.col(f"`{c}`")).alias(new) for c, new in columns.items()])


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """Likeness of two fingerprint columns (0 where one is null)."""
    def per_batch(a, b):
        import pandas as pd

        return pd.Series(likeness(*([x if isinstance(x, str) else None for x in s] for s in (a, b))))

    return F.pandas_udf(per_batch, "double")(left, right)
