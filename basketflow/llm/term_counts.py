"""Occurrences and document counts of every term, from sorted pointers to the places where terms start.

A task joins the UTF-8 bytes of its texts, straight from the Arrow buffers, and points at the
first byte of every term.  The pointers are sorted by the text they point at, eight bytes
at a time: pointers that agree so far are sorted by the next eight, until no tied term goes on.
Runs of equal terms then give occurrences and documents.  A slice of pointers is bounded by the
bytes of its texts, and its counts are few rows, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.session import ship_package

_SLICE_BYTES = 8 << 20

#: A term's bytes in lower case; 0 for bytes that no term holds.  Letters are A to Z and all beyond ASCII.
_LOWER = np.zeros(256, np.uint8)
_LOWER[128:] = np.arange(128, 256)
_LOWER[65:91] = _LOWER[97:123] = np.arange(97, 123)


def term_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of every term in the order of their bytes; equal terms have equal numbers.

    ``data`` needs eight spare bytes at its end.
    """
    window = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    number = np.zeros(len(starts), np.int64)
    tied, at = np.arange(len(starts)), starts
    while len(tied):
        left = np.minimum(ends[tied] - at, 8)
        unused = (8 * np.minimum(8 - left, 7)).astype(np.uint64)
        key = np.where(left > 0, window[np.where(left > 0, at, 0)].astype(np.uint64) >> unused << unused, 0)
        order = np.argsort(key, kind="stable")
        order = order[np.argsort(number[tied[order]], kind="stable")]  # sorted within terms that agree so far
        was, now = number[tied[order]], key[order]
        fresh = np.append(True, (was[1:] != was[:-1]) | (now[1:] != now[:-1]))
        group = np.append(True, was[1:] != was[:-1])
        # A run's number: the first place its terms can take among all terms.
        place = np.arange(len(order))
        first = np.maximum.accumulate(np.where(fresh, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        number[tied[order]] = was + first
        run = np.cumsum(fresh) - 1
        goes_on = np.bincount(run, ends[tied[order]] - at[order] > 8)[run] > 0
        many = np.bincount(run)[run] > 1
        keep = np.sort(order[goes_on & many])
        tied, at = tied[keep], at[keep] + 8
    return number


def count_slice(texts: list[pa.Array], group: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Term, group, occurrences and documents for every term of each group of texts (``group`` has a number per text)."""
    buffers, lengths = [], []
    for part in texts:
        offsets = np.frombuffer(part.buffers()[1], np.int64 if pa.types.is_large_string(part.type) else np.int32,
                                len(part) + 1, part.offset * (8 if pa.types.is_large_string(part.type) else 4))
        raw = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        # One more byte after each text keeps the terms of neighbours apart.
        spread = np.zeros(len(raw) + len(part), np.uint8)
        sizes = np.diff(offsets).astype(np.int64)
        spread[np.arange(len(raw)) + np.repeat(np.arange(len(part)), sizes)] = _LOWER[raw]
        buffers.append(spread)
        lengths.append(sizes + 1)
    data = np.concatenate([np.zeros(1, np.uint8), *buffers, np.zeros(8, np.uint8)])
    inside = data > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    if not len(starts):
        return [], *np.zeros((3, 0), np.int64)
    begins = np.cumsum(np.concatenate(lengths)) + 1
    doc = np.searchsorted(begins, starts, side="right")
    by_group = np.argsort(group, kind="stable")
    rank = np.empty(len(group), np.int64)
    rank[by_group] = np.arange(len(group))
    number = term_numbers(data, starts, ends)
    example = np.zeros(len(starts), np.int64)
    example[number] = np.arange(len(starts))
    pairs = np.sort(number * len(group) + rank[doc])  # runs of equal terms, in them runs of equal documents
    term, at = np.divmod(pairs, len(group))
    kind = group[by_group[at]]
    new_doc = np.append(True, pairs[1:] != pairs[:-1])
    new_row = np.append(True, (term[1:] != term[:-1]) | (kind[1:] != kind[:-1]))
    rows = np.flatnonzero(new_row)
    places = example[term[rows]]
    whole = data.tobytes()
    return ([whole[a:b] for a, b in zip(starts[places], ends[places], strict=True)], kind[rows],
            np.diff(np.append(rows, len(pairs))), np.add.reduceat(new_doc.astype(np.int64), rows))


def count_terms(documents: DataFrame, group_cols: list[str], text_col: str = "text") -> DataFrame:
    """``group_cols, term, n, docs``: how often each term stands in the texts of a group, and in how many rows.

    Terms are runs of ASCII letters and characters beyond ASCII, with A to Z in lower case.  Null texts count as
    empty, null group values as ``''``; repeated rows count separately.  Groups without a term have no row.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            names = pa.concat_tables([pa.Table.from_batches([b]) for b in held]).select(group_cols).to_pandas()
            group = names.groupby(group_cols, sort=False).ngroup().to_numpy()
            terms, kind, n, docs = count_slice([b.column(b.num_columns - 1) for b in held], group)
            first = names.assign(_g=group).drop_duplicates("_g").sort_values("_g")
            return pa.RecordBatch.from_arrays(
                [*[pa.array(first[c], pa.string()).take(pa.array(kind)) for c in group_cols],
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
                [*group_cols, "term", "n", "docs"])

        held, size = [], 0
        for batch in batches:
            step = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, step):
                held.append(batch.slice(at, step))
                size += held[-1].nbytes
                if size >= _SLICE_BYTES:
                    yield emit(held)
                    held, size = [], 0
        if held:
            yield emit(held)

    texts = documents.select(*[F.coalesce(documents[c].cast("string"), F.lit("")).alias(c) for c in group_cols],
                             F.coalesce(documents[text_col], F.lit("")).alias("_text"))
    found = texts.mapInArrow(count, ", ".join(f"`{c}` string" for c in group_cols) + ", term string, n long, docs long")
    return found.groupBy(*group_cols, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
