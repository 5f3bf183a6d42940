"""Licence notices in texts, found through their rarest words.

Licence templates are kept as an index from words to postings, each a template's key phrase and the
word's position in it.  Of the licence words a text holds, only the rarest of each key phrase is looked
up, judged by the number of documents that hold it.  Where it stands, the posting tells where the phrase
would have to begin, and the phrase's words are compared there.  A template with several key phrases is
found where their positions agree, give or take some changed words between them.

A key phrase can only be present with its rarest word, so no place is missed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.session import ship_package

#: Label and wording of each template; phrases in brackets have to be present word by word.
TEMPLATES = [
    ("mit", "[under the mit license]"),
    ("apache-2", "[apache license version 2]"),
    ("cc-by-nc", "[cc by nc]"),
    ("mit", "[permission is hereby granted free of charge to any person obtaining a copy] of this software and associated"
            " documentation files the software [to deal in the software without restriction]"),
    ("gpl-2", "[gnu general public license version 2]"),
    ("gpl-3", "[gnu general public license version 3]"),
    ("gpl-2", "under the terms of the [gnu general public license] as published by the free software foundation"
              " [either version 2 of the license]"),
    ("gpl-3", "under the terms of the [gnu general public license] as published by the free software foundation"
              " [either version 3 of the license]"),
    ("lgpl", "[gnu lesser general public license]"),
    ("agpl-3", "[gnu affero general public license]"),
    ("mpl-2", "[mozilla public license] v 2 0"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification [are permitted provided that"
            " the following conditions are met]"),
    ("isc", "[permission to use copy modify and or distribute this software] for any purpose with or without fee"
            " [is hereby granted]"),
    ("cc-by-nc", "[creative commons attribution noncommercial]"),
    ("cc-by-sa", "[creative commons attribution sharealike]"),
    ("cc-by-sa", "[cc by sa]"),
    ("cc0", "[cc0 1 0 universal]"),
    ("unlicense", "[this is free and unencumbered software] released into the public domain"),
]
PLACES = "array<struct<template:string,label:string,start:int,score:double>>"
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


@dataclass(frozen=True)
class Template:
    label: str
    wording: str                                        # without brackets
    phrases: tuple[tuple[int, tuple[bytes, ...]], ...]  # key phrases and their positions


def read_template(label: str, wording: str) -> Template:
    at, phrases = 0, []
    for number, part in enumerate(wording.replace("]", "[").split("[")):
        words = tuple(words_of(part))
        if number % 2:
            phrases.append((at, words))
        at += len(words)
    return Template(label, " ".join(wording.replace("[", "").replace("]", "").split()), tuple(phrases))


class LicenceIndex:
    """Postings of the rarest word of every key phrase; ``documents_with`` tells how many documents hold a word."""

    def __init__(self, templates: list[Template], documents_with: dict[str, int], slack: int = 10):
        self.templates, self.slack = templates, slack
        self.postings: dict[bytes, list[tuple[int, int, int]]] = {}
        for t, template in enumerate(templates):
            for p, (_, words) in enumerate(template.phrases):
                rarest = min(words, key=lambda w: (documents_with.get(w.decode(), 0), w))
                self.postings.setdefault(rarest, []).append((t, p, words.index(rarest)))

    def find(self, words: list[bytes]) -> list[tuple[str, str, int, float]]:
        """Template, label, first word and likeness of every place with a template's key phrases, by place."""
        starts: dict[tuple[int, int], list[int]] = {}
        for word in self.postings.keys() & set(words):
            at = -1
            for _ in range(words.count(word)):
                at = words.index(word, at + 1)
                for t, p, inner in self.postings[word]:
                    phrase = self.templates[t].phrases[p][1]
                    if at >= inner and tuple(words[at - inner:at - inner + len(phrase)]) == phrase:
                        starts.setdefault((t, p), []).append(at - inner)
        found = []
        for t in sorted({t for t, _ in starts}):
            template = self.templates[t]
            first_at = template.phrases[0][0]
            for start in starts.get((t, 0), ()):
                begin = start - first_at
                if all(self._near(starts.get((t, p), []), begin + at) for p, (at, _) in enumerate(template.phrases)):
                    found.append((template.wording, template.label, start, self._likeness(template, words, begin)))
        return sorted(found, key=lambda f: (f[2], f[0]))

    def _near(self, places: list[int], wanted: int) -> bool:
        """Whether one of the ascending places is close enough to the wanted one."""
        next_place = bisect_left(places, wanted - self.slack)
        return next_place < len(places) and places[next_place] <= wanted + self.slack

    def _likeness(self, template: Template, words: list[bytes], begin: int) -> float:
        """Share of the template's words that stand in the text in the same order."""
        wanted = words_of(template.wording)
        there = words[max(begin, 0):begin + len(wanted) + self.slack]
        if there[:len(wanted)] == wanted:
            return 1.0
        return sum(m.size for m in SequenceMatcher(None, wanted, there, False).get_matching_blocks()) / len(wanted)


def licence_index(documents: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] | None = None) -> LicenceIndex:
    """The index of all templates, with the number of documents that hold each licence word counted over all rows."""
    ship_package(documents.sparkSession)
    read = [read_template(*t) for t in templates or TEMPLATES]
    licence_words = frozenset(w for t in read for _, phrase in t.phrases for w in phrase)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(licence_words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()),
                                          pa.array(seen.values(), pa.int64())], ["word", "docs"])

    counts = documents.select(text_col).mapInArrow(count, "word string, docs long").groupBy("word").agg(F.sum("docs"))
    return LicenceIndex(read, dict(map(tuple, counts.collect())))  # at most one row per word of the templates


def find_licences(documents: DataFrame, index: LicenceIndex, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licences``: every place of a template with its label, first word and likeness.

    Places come in the order of the text.  Null texts count as empty; texts without a notice get an empty array.
    Each row is judged by itself, repeated or not, and other columns pass through, but for those with one of the
    two names, which are replaced.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(index)  # the size of the templates

    def scan(texts):
        import pandas as pd

        rows = []
        for text in texts:
            words = words_of(text if isinstance(text, str) else None)
            rows.append((len(words), [dict(zip(("template", "label", "start", "score"), p, strict=True))
                                      for p in shared.value.find(words)]))
        return pd.DataFrame(rows, columns=["n_words", "licences"])

    new = ["n_words", "licences"]
    kept = [c for c in documents.columns if c.lower() not in new]
    found = F.pandas_udf(scan, f"n_words long, licences {PLACES}")(documents[text_col])
    return documents.select(*[documents[c] for c in kept], found.alias("_found")).select(*[F.col(f"`{c}`") for c in kept], "_found.*")
