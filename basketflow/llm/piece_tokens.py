"""SentencePiece models run by the ``tokenizers`` library.

The model file is read directly: its vocabulary, scores and piece types, the
normaliser's character map and flags, and byte fallback become an equivalent
``tokenizers`` pipeline with a metaspace marker for blanks.  New words of a batch are
encoded together on as many threads as a task has cores, each is compared with what
``sentencepiece`` makes of it, and ids are decoded back to text by piece.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.session import ship_package

BLANK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)
_PIECES = re.compile(r"(?<=[^ ])(?= )")
_KEEP_WORDS = 500_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of a protobuf message's fields; lengths and fixed-width values stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield key >> 3, data[at:at + size]
            at += size


class PieceModel:
    """What a SentencePiece model file says."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = list(_fields(file.read()))
        rows = [dict(_fields(v)) for k, v in model if k == 1]
        self.pieces = [r[1].decode() for r in rows]
        self.scores = [struct.unpack("<f", r.get(2, bytes(4)))[0] for r in rows]
        self.types = [r.get(3, _NORMAL) for r in rows]
        trainer, normalizer = ({n: v for k, m in model if k == part for n, v in _fields(m)} for part in (2, 3))
        self.unigram = trainer.get(3, 1) == 1
        self.byte_fallback = bool(trainer.get(35, 0))
        self.char_map = normalizer.get(2, b"")
        self.dummy_prefix, self.one_blank = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
        self.unknown = self.types.index(_UNKNOWN)
        #: Whether no piece runs from text into a blank, so that words can be encoded apart.
        self.by_word = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.pieces)

    def tokenizer(self):
        """The equivalent ``tokenizers`` pipeline, for text that already has its leading blank."""
        from tokenizers import Tokenizer, models, normalizers

        if self.unigram:
            model = models.Unigram(list(zip(self.pieces, self.scores, strict=True)), self.unknown, self.byte_fallback)
        else:
            ids = {p: i for i, p in enumerate(self.pieces)}
            merges = []
            for piece, kind, score in zip(self.pieces, self.types, self.scores, strict=True):
                if kind == _NORMAL:
                    splits = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
                    merges += [(-score, ids[piece], ids[a], ids[b], a, b) for a, b in splits if a in ids and b in ids]
            model = models.BPE(ids, [m[-2:] for m in sorted(merges)], unk_token=self.pieces[self.unknown],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.char_map)] if self.char_map else []
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", BLANK)])
        return out


class PieceCodec:
    """Encodes and decodes texts, and counts words on which the two libraries differ."""

    def __init__(self, path: str, threads: int = 1):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true" if threads > 1 else "false")
        from sentencepiece import SentencePieceProcessor

        self.model = PieceModel(path)
        self.tokenizer, self.other = self.model.tokenizer(), SentencePieceProcessor(model_file=path)
        self.known: dict[str, bytes] = {}
        self.differ: set[str] = set()
        self.bytes = [bytes([int(p[3:5], 16)]) if t == _BYTE else b"" if t == _CONTROL else
                      " ⁇ ".encode() if t == _UNKNOWN else p.replace(BLANK, " ").encode()
                      for p, t in zip(self.model.pieces, self.model.types, strict=True)]

    def pieces(self, text: str) -> list[str]:
        """The text in parts that can be encoded apart, each with its leading blank."""
        if self.model.one_blank:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return []
        text = " " + text if self.model.dummy_prefix else text
        return _PIECES.split(text) if self.model.by_word else [text]

    def learn(self, pieces: set[str]) -> None:
        """Encode the new pieces as one batch and compare each with ``sentencepiece``."""
        if len(self.known) > _KEEP_WORDS:
            self.known, self.differ = {}, set()
            new = list(pieces)
        else:
            new = [p for p in pieces if p not in self.known]
        if not new:
            return
        coded = [e.ids for e in self.tokenizer.encode_batch(new, add_special_tokens=False)]
        prefix = int(self.model.dummy_prefix)  # sentencepiece puts the first blank itself; it can't be given a lone one
        others = self.other.encode([p[prefix:] if p[:1] == " " else p for p in new], num_threads=1)
        self.known.update({p: np.array(c, "<u4").tobytes() for p, c in zip(new, coded, strict=True)})
        self.differ.update(p for p, a, b in zip(new, coded, others, strict=True) if a != b and p != " ")

    def encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


_CODECS: dict[str, PieceCodec] = {}


def encode_pieces(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  with_ids: bool = True) -> DataFrame:
    """Encode every whole text: ``doc_id, ids, n_tokens, ids_crc32, same_ids, round_trip``.

    ``ids`` is left out unless ``with_ids``.  ``same_ids`` says that ``sentencepiece``
    gives the same ids for all parts of the text, ``round_trip`` that decoding the ids
    returns the text.  Null texts count as empty: no ids, both true.
    """
    spark = documents.sparkSession
    ship_package(spark)
    threads = int(spark.conf.get("spark.task.cpus", "1"))
    schema = f"doc_id long, {'ids array<int>, ' * with_ids}n_tokens long, ids_crc32 long, same_ids boolean, round_trip boolean"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _CODECS:
            _CODECS[model_file] = PieceCodec(model_file, threads)
        codec = _CODECS[model_file]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                pieces = [codec.pieces(t) for t in texts]
                codec.learn({p for ps in pieces for p in ps})
                coded = [codec.encode(ps) for ps in pieces]
                ids = [np.frombuffer(c, "<u4") for c in coded]
                columns = [part.column(0), *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else []),
                           pa.array([len(i) for i in ids], pa.int64()), pa.array(map(zlib.crc32, coded), pa.int64()),
                           pa.array([codec.differ.isdisjoint(ps) for ps in pieces]),
                           pa.array([codec.decode(i) == t for i, t in zip(ids, texts, strict=True)])]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, schema)
