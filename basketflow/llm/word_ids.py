"""Token ids of whole texts, with each distinct word encoded once per worker.

The byte-level and word-level BPE tokenizers used here never build a token that
runs from a visible character into white space.  A text cut in front of a space
that follows a visible character therefore gives the same ids piece by piece,
and since natural text repeats its words, a bounded memory of encoded pieces
replaces most calls of the tokenizer.
"""

from __future__ import annotations

import re
import struct

import numpy as np

_PIECES = re.compile(r"(?<=\S)(?= )")
_WORD_AND_SIGNS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]+)")  # ASCII signs but for the apostrophe
_KEEP_CHARS = 48        # longer pieces are encoded each time: they rarely repeat
_KEEP_WORDS = 600_000   # about 150 MB; the memory starts afresh beyond it

#: How byte-level tokenizers write each byte: visible Latin-1 characters stand for themselves, others follow from 256.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: b for b in _VISIBLE} | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(_VISIBLE))}


class Memory(dict):
    """Encoded form of ``lead + word``; None where the next cut would fall into white space."""

    def __init__(self, encode, lead: str = " "):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, word: str):
        value = None if not word or word[-1].isspace() else self.encode(self, word)
        if len(word) <= _KEEP_CHARS:
            if len(self) >= _KEEP_WORDS:
                self.clear()
            self[word] = value
        return value


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file; ids come as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_file: str):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self.model = self.tokenizer.model
        self.lower = self.encode_piece("ABC") == self.encode_piece("abc")
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ab") if self.tokenizer.pre_tokenizer else []
        self.leads = {" ": shown[0][0][:-2] if len(shown) == 1 else " ", "": ""}
        self.direct = True
        self.direct = all(self._letters(lead, w) == self.encode_piece(lead + w)
                          for lead in self.leads for w in ("the", "Word", "Übergröße", "ñandú", "internationally"))
        self.after_blank, self.bare = Memory(self._word), Memory(self._word, "")
        self.newline = self.encode_piece("\n")

    def encode_piece(self, piece: str) -> bytes:
        return np.asarray(self.tokenizer.encode(piece, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _letters(self, lead: str, word: str) -> bytes:
        """Ids of a word of Latin letters, which the tokenizer's model takes as a whole."""
        if self.lower:
            word = word.lower()
        if not word.isascii():  # ASCII letters stand for themselves
            word = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        ids = [t.id for t in self.model.tokenize(self.leads[lead] + word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, memory: Memory, word: str) -> bytes:
        """Ids of a new word, put together from its parts where no token can join them."""
        if word.isalpha():
            if self.direct and (word.isascii() or max(word) < "\u0130"):
                return self._letters(memory.lead, word)
        elif parts := _WORD_AND_SIGNS.fullmatch(word):
            return memory[parts[1]] + self.bare[parts[2]]
        else:
            left, _, right = word.partition("\n")
            if left and right and not left[-1].isspace() and not right[0].isspace():
                return memory[left] + self.newline + self.bare[right]
        return self.encode_piece(memory.lead + word)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text (null: none)."""
        if not text:
            return b""
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.bare[first] + b"".join(map(self.after_blank.__getitem__, words))
            except TypeError:  # a None: some cut lies inside white space
                pass
        return b"".join(map(self.encode_piece, _PIECES.split(text)))


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """This worker's encoder for the file, with what it remembers from earlier tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]
