"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Documents longer than the capacity are cut into full pieces and a rest; nothing
else is cut.  Packing runs in rounds from the longest pieces to the shortest.  In
a round all pieces of one length look for the smallest gap that still holds them
(their successor among the sorted gaps), their rank decides which of them gets
which gap, the gaps shrink, and pieces without a gap open new sequences.

A length is a whole number up to the capacity, so the rounds need only the number
of pieces per length: at most ``capacity`` rows, whatever the corpus size.  They
yield a table that says which ranks of a length go to which sequences, and Spark
places every piece by its length and rank.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.word_ids import word_encoder
from basketflow.operators.numbering import number_rows
from basketflow.session import materialize, ship_package


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's pieces (null text: only the end id)."""
    ship_package(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3),
                                                strict=True)] if out else
                [pa.array([], t) for t in (pa.int64(), pa.int32(), *[pa.int64()] * 3)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, first sequence, per sequence, offset).

    Pieces ``first rank <= r < end rank`` of that length fill consecutive
    sequences, ``per sequence`` each, one after another from ``offset``.
    """
    plan, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of sequences (first, how many)
    rooms: list[int] = []                        # its keys in rising order

    def add(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in gaps:
                gaps[room] = []
                bisect.insort(rooms, room)
            gaps[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first, many = capacity, opened, -(-(end - rank) // (capacity // length))
                opened += many
            each = room // length
            placed = min(end - rank, many * each)
            plan.append((length, rank, rank + placed, first, each, capacity - room))
            full, rest = divmod(placed, each)
            add(room - each * length, first, full)
            add(room - rest * length, first + full, int(rest > 0))
            add(room, first + full + (rest > 0), many - full - (rest > 0))
            rank += placed
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every piece gets a place, sequences have no gaps before their last piece, and
    ties are broken by document id, piece and checksum.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)  # tokenized once; used for the counts and for the placement
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), "_length long, _from long, _to long, _first long, "
                                                                  "_each long, _offset long")
    ranked = number_rows(pieces, ["doc_id", "piece", "ids_crc32"], ["length"])
    inner = F.col("_pos") - F.col("_from")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_pos") >= F.col("_from"))
                        & (F.col("_pos") < F.col("_to")))
            .select(*pieces.columns, (F.col("_first") + F.floor(inner / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + inner % F.col("_each") * F.col("length")).alias("offset")))
