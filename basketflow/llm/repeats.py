"""Passages that occur more than once anywhere in a corpus, found byte by byte.

A suffix array with its longest-previous-factor values tells for every position
whether the text from there on has occurred before.  For a fixed least length only
the order of the first ``length`` bytes of each suffix matters.

Only suffixes that can have a partner are put in order.  Every string of ``length``
bytes chooses an anchor, its k-gram with the smallest hash; equal strings choose equal
anchors at equal places, so they meet when Spark groups by anchor.  Neighbouring
strings share anchors, about one per hundred bytes, and three steps settle them:

1. anchors that occur once: their strings are unique;
2. anchors whose whole surroundings (all strings that chose them) occur again: all
   these strings are repeated, and one copy stands for the others below;
3. anchors in differing surroundings, at the borders of repeated passages: their
   suffixes are sorted, and previous factors of full length are the repeated strings.
   An anchor with very many surroundings has its strings grouped by hash over the
   whole cluster instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import materialize, ship_package

LENGTH = 400
_BLOCK = 1 << 19          # string starts handled at once, so that very long texts need little memory
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_FEW = 5000               # surroundings of an anchor that one task compares (about 3 MB of text, 50 MB of hashes)
_KEYS = ["_id", "_text"]  # a row's id and text hash: equal rows are equal in both


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, and a random value per byte."""
    def powers(base: int) -> np.ndarray:
        out = np.full(_BLOCK + 4096, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64)), np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any part follows."""
    up, _, values = _powers()
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[:len(data)], dtype=np.uint64)])


def _hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _mix((sums[end] - sums[start]) * _powers()[1][start])


def anchors(data: bytes, length: int) -> list[np.ndarray]:
    """First and last string start, anchor hash and surroundings hash of every anchor (four arrays)."""
    gram = length // 3
    width = length - gram + 1
    found = []
    for block in range(0, len(data) - length + 1, _BLOCK):
        part = np.frombuffer(data, np.uint8, min(len(data) - block, _BLOCK + length - 1), block)
        sums = _sums(part)
        grams = _mix((sums[gram:] - sums[:-gram]) * _powers()[1][:len(sums) - gram])
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size < width:  # smallest of ever wider stretches
            step = min(size, width - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        chosen = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        around = _hash(sums, first, last + length) + _mix((chosen[first] - first).astype(np.uint64))
        found.append((first + block, last + block, grams[chosen[first]], around))
    return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [
        np.zeros(0, np.uint64)] * 2


def string_hashes(data: bytes, first: int, last: int, length: int) -> np.ndarray:
    """Hash of each string of ``length`` bytes that starts from ``first`` to ``last``."""
    part = np.frombuffer(data, np.uint8, last - first + length, first)
    sums = _sums(part)
    at = np.arange(last - first + 1)
    return _hash(sums, at, at + length)


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every position by the ``length`` bytes from there on: suffix order, compared to that depth.

    Ranks of short prefixes are joined, two or three at a time, to ranks of longer ones.
    """
    key, width = data.astype(np.uint64), 1
    while 2 * width <= min(length, 8):
        key = key[:-width] << np.uint64(8 * width) | key[width:]
        width *= 2
    rank = np.unique(key, return_inverse=True)[1]
    while width < length:
        many = len(rank)
        wider = min(length, (3 if many < 1 << 21 else 2) * width)  # the joined number has to fit 63 bits
        key = rank[:many - wider + width]
        for at in sorted({min(width, wider - width), wider - width}):
            key = key * many + rank[at:at + len(key)]
        rank, width = np.unique(key, return_inverse=True)[1], wider
    return rank


def previous_factors(ranks: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which suffixes share their whole prefix with an earlier one or, unless ``keep_first``, with any other.

    Equal ranks stand in order of position.  So the previous smaller position of a
    suffix is its left neighbour, and its longest previous factor reaches the full
    length if the two have equal ranks.
    """
    order = np.argsort(ranks, kind="stable")
    same = ranks[order[1:]] == ranks[order[:-1]]
    found = np.zeros(len(ranks), bool)
    found[order[1:][same]] = True
    if not keep_first:
        found[order[:-1][same]] = True
    return found


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``key``, never parting rows of equal key."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows >= rows:
            keys = held.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]


def _surroundings(keyed: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """The bytes around each anchor of ``asked``: all strings that start from ``first`` to ``last``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row_id, text_hash, text, ask in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                out += [(row_id, text_hash, a["anchor"], a["first"], data[a["first"]:a["last"] + length])
                        for a in ask]
            for at in range(0, len(out), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[at:at + 20_000], strict=True), (
                        *[pa.int64()] * 3, pa.int32(), pa.binary()), strict=True)],
                    [*_KEYS, "anchor", "first", "bytes"])

    per_row = asked.groupBy(*_KEYS).agg(F.collect_set(F.struct("first", "last", "anchor")).alias("ask"))
    return keyed.join(per_row, _KEYS).select(*_KEYS, "text", "ask").mapInArrow(
        cut, "_id long, _text long, anchor long, first int, bytes binary").dropDuplicates([*_KEYS, "first"])


def _compare_in_task(around: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated strings of anchors with few different surroundings, which meet in one task."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "anchor", 500):
            data = table.column("bytes").to_pylist()
            counts = np.array([len(d) - length + 1 for d in data])
            row = np.repeat(np.arange(len(data)), counts)
            starts = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            # In the joined bytes every row is longer than its number of starts by length - 1.
            ranks = prefix_ranks(np.frombuffer(b"".join(data), np.uint8), length)[np.arange(len(row)) + row * (length - 1)]
            again = np.flatnonzero(previous_factors(ranks, keep_first))
            if len(again):
                # strings of different rows are kept apart by a step of two
                first, last = _runs(again + row[again])
                first_row = row[again][np.searchsorted(again + row[again], first)]
                first, last = starts[first - first_row], starts[last - first_row]
                taken = table.take(pa.array(first_row))
                base = taken.column("first").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [taken.column(k).combine_chunks() for k in _KEYS]
                    + [pa.array((base + x).astype(np.int32)) for x in (first, last)], [*_KEYS, "first", "last"])

    return around.repartition("anchor").sortWithinPartitions("anchor", *_KEYS, "first").mapInArrow(
        compare, "_id long, _text long, first int, last int")


def _compare_by_string(around: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated strings of anchors with many different surroundings: one row per string, grouped by its hash."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data = part.column("bytes").to_pylist()
                counts = np.array([len(d) - length + 1 for d in data])
                row = np.repeat(np.arange(len(data)), counts)
                starts = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                names = np.concatenate([string_hashes(d, 0, len(d) - length, length) for d in data])
                yield pa.RecordBatch.from_arrays(
                    [part.column(k).take(pa.array(row)) for k in (*_KEYS, "anchor")]
                    + [pa.array((part.column("first").to_numpy()[row] + starts).astype(np.int32)),
                       pa.array(names.view(np.int64))], [*_KEYS, "anchor", "first", "string"])

    rows = around.mapInArrow(strings, "_id long, _text long, anchor long, first int, string long")
    place = F.struct(*_KEYS, "first")
    again = rows.groupBy("anchor", "string").agg(F.count("*").alias("n"), *[F.min(place).alias("one")] * keep_first)
    again = rows.join(again.where("n > 1").drop("n"), ["anchor", "string"])
    return (again.where(place != F.col("one")) if keep_first else again).select(
        *_KEYS, "first", F.col("first").alias("last"))


def repeated_starts(keyed: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """Per row key, runs of string starts (``first`` to ``last``) whose string also starts elsewhere.

    With ``keep_first``, only those whose string also starts earlier, in the order of row keys and places.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [anchors(t.as_py().encode("utf-8", "surrogatepass"), length) for t in batch.column(2)]
            rows = pa.array(np.repeat(np.arange(len(got)), [len(g[0]) for g in got]), pa.int64())
            first, last, anchor, around = (np.concatenate([g[i] for g in got]) if got else np.zeros(0, np.int64)
                                           for i in range(4))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
                [*_KEYS, "first", "last", "anchor", "around"])

    # Found anew for each of its two uses: that costs less than keeping a row per anchor.
    every = keyed.where(F.octet_length("text") >= length).mapInArrow(
        find, "_id long, _text long, first int, last int, anchor long, around long")
    shared = every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b")
                                         ).where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed"))
    # Written out first, the counts are a join side of their own, and Spark can split an anchor with very many rows.
    found = materialize(every.join(materialize(shared), "anchor"))
    place = F.struct(*_KEYS, "first") if keep_first else F.xxhash64(*_KEYS, "first")
    mixed = (found if keep_first else found.where("mixed")).withColumn("place", place)
    groups = mixed.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min("place").alias("one"))
    mixed = mixed.join(materialize(groups), ["anchor", "around"])
    around = materialize(_surroundings(keyed, mixed.where("mixed and place = one"), length))
    many = around.groupBy("anchor").count().where(F.col("count") > _FEW).select("anchor")
    if keep_first:  # equal surroundings after the first are later copies as a whole
        whole = mixed.where("place != one").select(*_KEYS, "first", "last")
    else:
        whole = found.where("not mixed").select(*_KEYS, "first", "last").unionByName(
            mixed.where("n > 1").select(*_KEYS, "first", "last"))
    return (whole.unionByName(_compare_in_task(around.join(many, "anchor", "left_anti"), length, keep_first))
            .unionByName(_compare_by_string(around.join(many, "anchor", "left_semi"), length, keep_first)))


def find_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                 text_col: str = "text", keep_first: bool = False) -> DataFrame:
    """Add ``repeats``: the byte ranges (``start``, ``end`` exclusive) covered by repeated strings.

    A string of ``length`` UTF-8 bytes is repeated if it also starts anywhere else,
    in another row or in the same text; overlapping repeats count and ranges are
    merged.  With ``keep_first``, a string counts only if it also starts earlier: in a row
    of smaller id (equal ids: smaller text hash) or further up in the same text, so that
    the first copy of a passage stays; rows equal in id and text then count as one row.
    Null texts count as empty and stay null; repeated rows are copies of each
    other.  Rows without a repeat get an empty array.  All columns pass through, but
    for an existing ``repeats``, which is replaced.
    """
    ship_package(documents.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    row_id = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    keyed = documents.select(row_id.alias("_id"), F.xxhash64(text).alias("_text"), text.alias("text"))
    runs = repeated_starts(keyed, length, keep_first).select(*_KEYS, F.col("first").alias("start"),
                                                 (F.col("last") + length).alias("end"))
    before = Window.partitionBy(*_KEYS).orderBy("start", "end")  # within one text
    covered = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = (runs.withColumn("_new", F.when(covered >= F.col("start"), 0).otherwise(1))
            .withColumn("_range", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*_KEYS, "_range").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*_KEYS).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_runs")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    kept = [c for c in documents.columns if c.lower() != "repeats"]
    return (documents.select(*[documents[c] for c in kept], row_id.alias("_id"), F.xxhash64(text).alias("_text"))
            .join(runs, _KEYS, "left")
            .select(*[F.col(f"`{c}`") for c in kept],
                    F.coalesce("_runs", none).alias("repeats")))


def without_ranges(text: Column, ranges: Column) -> Column:
    """The text's UTF-8 bytes without the given byte ranges."""
    data = F.encode(text, "UTF-8")
    none = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    cut = F.aggregate(ranges, none, lambda s, r: F.struct(
        F.concat(s["kept"], F.substring(data, s["at"] + 1, r["start"] - s["at"])).alias("kept"), r["end"].alias("at")))
    return F.when(F.size(ranges) > 0, F.concat(cut["kept"], F.substring(data, cut["at"] + 1, F.octet_length(text))))\
        .otherwise(data)


def whole_characters(data: Column) -> Column:
    """UTF-8 bytes as text, leaving out characters of which only a part is there."""
    def per_batch(values):
        return values.map(lambda b: None if b is None else bytes(b).decode("utf-8", "ignore"))

    return F.pandas_udf(per_batch, "string")(data)
