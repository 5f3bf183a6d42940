"""Token counts per section of a text, from one encoding of the whole text.

Encoding sections apart would count other tokens than the model sees, since tokens
can reach over a border.  Here the whole text is encoded once, every token keeps the
place of its first character, and an interval join of the sorted token places with
the sorted section starts gives each token to the section that holds that first
character.  Section counts therefore add up to the text's count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.word_ids import Memory
from basketflow.session import ship_package

LINES = r"(?m)^"
_PIECES = re.compile(r"(?<=\S)(?= )")


class TokenPlaces:
    """Character range of every token; as with ids, each distinct word is encoded once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.memory = Memory(lambda memory, word: self.encode_piece(memory.lead + word))

    def encode_piece(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).offsets, "<i4").tobytes()

    def places(self, text: str) -> np.ndarray:
        """First character and end of each token, one row per token."""
        first, *words = text.split(" ")
        coded = [None] if not first or first[-1].isspace() else [self.encode_piece(first), *map(
            self.memory.__getitem__, words)]
        if None in coded:
            pieces = _PIECES.split(text)
            coded, sizes = list(map(self.encode_piece, pieces)), list(map(len, pieces))
        else:
            sizes = [len(first), *(len(w) + 1 for w in words)]
        starts = np.cumsum([0, *sizes[:-1]])
        inner = np.frombuffer(b"".join(coded), "<i4").reshape(-1, 2)
        return inner + np.repeat(starts, [len(c) // 8 for c in coded])[:, None]


_PLACES: dict[str, TokenPlaces] = {}


def section_counts(places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach into the next one."""
    section = np.searchsorted(starts, places[:, 0], "right") - 1
    ends = np.append(starts[1:], np.iinfo(np.int32).max)
    across = places[:, 1] > ends[section]
    return np.bincount(section, minlength=len(starts)), np.bincount(section[across], minlength=len(starts))


def section_token_counts(documents: DataFrame, tokenizer_file: str, section_start: str = LINES,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per section: ``doc_id, section, start, end, n_tokens, n_crossing``.

    Sections begin where the regular expression ``section_start`` matches (by default
    at every line) and run to the next one; text before the first match belongs to
    section 0.  ``start`` and ``end`` are code points, ``n_crossing`` counts tokens that
    begin here and end in a later section.  Null and empty texts give one section
    without tokens; repeated rows are counted each.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _PLACES:
            _PLACES[tokenizer_file] = TokenPlaces(tokenizer_file)
        encoder, begins = _PLACES[tokenizer_file], re.compile(section_start)
        for batch in batches:
            parts = []
            for text in batch.column(1):
                text = text.as_py() or ""
                starts = np.unique([0, *(m.start() for m in begins.finditer(text) if m.start() < len(text))])
                tokens, across = section_counts(encoder.places(text), starts) if text else (np.zeros(1, int),) * 2
                parts.append((np.arange(len(starts)), starts, np.append(starts[1:], len(text)), tokens, across))
            rows = pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows)] + [pa.array(np.concatenate([p[i] for p in parts] or [[]]).astype(np.int64))
                                                for i in range(5)],
                ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        count, "doc_id long, section long, start long, end long, n_tokens long, n_crossing long")
