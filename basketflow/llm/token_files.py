"""Token-id files: frequency-ranked ids in a variable-length code with separate control bytes.

A file set is a Parquet dataset of blocks in document order.  Each block holds
whole documents and about ``BLOCK_IDS`` ids: a table of its ids by falling
frequency, and for every id its rank in one to four bytes.  The lengths stand
apart from the data, two bits per id and four ids per control byte, so a block is
decoded by looking its control bytes up in a table of 256 rows.  Ranks are per
block, so one pass over the corpus writes it and blocks can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.word_ids import word_encoder
from basketflow.session import ship_package

BLOCK_IDS = 2_000_000
COUNTED_IDS = 1 << 22  # ids below this are counted in a table of that many rows at most

#: Bytes taken by each of the four ids of a control byte (two bits each, lowest first).
CONTROL_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1

_BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_id", pa.list_(pa.int64())),
                     ("n_tokens", pa.list_(pa.int64())), ("ranked_ids", pa.binary()), ("control", pa.binary()),
                     ("data", pa.binary())])
_BLOCKS_SQL = ("part int, block int, doc_id array<bigint>, n_tokens array<bigint>, ranked_ids binary, control binary, "
               "data binary")


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, data bytes) of an array of unsigned 32-bit ids."""
    if not len(ids):
        return b"", b"", b""
    if ids.max() < COUNTED_IDS:  # a vocabulary's ids are counted in a table, without sorting them
        place, counts = ids, np.bincount(ids)
        known = np.flatnonzero(counts)
        counts = counts[known]
    else:
        known, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank_of = np.empty(int(place.max()) + 1, "<u4")
    rank_of[known[order] if place is ids else order] = np.arange(len(order))
    ranks = rank_of[place]
    extra = (ranks > 0xFF).astype(np.uint8)
    if len(order) > 0x10000:
        extra += (ranks > 0xFFFF).astype(np.uint8) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[:len(ids)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return known[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(ranked_ids: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`encode_ids` was given."""
    lengths = CONTROL_LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(lengths)
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = np.zeros(count, np.uint32)
    for i in range(4):
        has = lengths > i
        if i and not has.any():
            break
        ranks[has] |= padded[(ends - lengths)[has] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(ranked_ids, "<u4")[ranks]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids under ``path`` in ascending id order.

    Null texts count as empty (only the end id); documents with a null id come
    first; equal ids keep all their rows, ordered by text.  An empty table writes
    no block.  Only the two named columns are read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, number, docs, counts, coded, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def block():
            ranked, control, data = encode_ids(np.frombuffer(b"".join(coded), "<u4"))
            return pa.RecordBatch.from_pylist([{"part": part, "block": number, "doc_id": docs, "n_tokens": counts,
                                                "ranked_ids": ranked, "control": control, "data": data}], _BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                docs.append(doc_id)
                counts.append(len(ids) // 4)
                coded.append(ids)
                size += counts[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    number, docs, counts, coded, size = number + 1, [], [], [], 0
        if docs:
            yield block()

    ordered.mapInArrow(blocks, _BLOCKS_SQL).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: per document ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    files = spark.read.schema(_BLOCKS_SQL).parquet(path)
    totals = files.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda s, x: s + x).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.groupBy("part").agg(F.sum("n").alias("n")).select(  # one row per file
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    blocks = totals.join(F.broadcast(parts), "part").select(
        "part", "block", (F.col("part_start") + F.coalesce(
            F.sum("n").over(before.partitionBy("part").orderBy("block")), F.lit(0))).alias("block_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, docs, counts, ranked, control, data = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum(counts)
                ids = decode_ids(ranked, control, data, int(ends[-1])).astype("<u4").tobytes()
                checks = [zlib.crc32(ids[4 * (end - n):4 * end]) for end, n in zip(ends.tolist(), counts, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * len(docs), pa.int32()), pa.array([block] * len(docs), pa.int32()),
                    pa.array(docs, pa.int64()), pa.array(ends - counts, pa.int64()), pa.array(counts, pa.int64()),
                    pa.array(checks, pa.int64())], ["part", "block", "doc_id", "inner", "n_tokens", "ids_crc32"])

    decoded = files.mapInArrow(documents, "part int, block int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return decoded.join(blocks, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
