"""Personal data in whole texts: fixed patterns plus a semi-Markov conditional random field.

Patterns find the standard forms of e-mail addresses, IP addresses, card and phone
numbers.  The field then looks for further spans near digits and ``@``: it scores
whole candidate segments (their digits, grouping, checksums, separators and
neighbours), and a dynamic program over segments of at most ``MAX_TOKENS`` tokens
chooses boundaries and types together.  It is fitted on pattern matches of a bounded
sample and on variants of them, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.sampling import sample_per_label, sample_pieces
from basketflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 14
_FEATURES = 1 << 14
_AROUND = 40  # characters of context on each side of a region with digits or @

_ANCHOR = re.compile(r"[0-9@](?:[^\n]{0,12}[0-9@]){0,300}")  # bounded, for long lines full of numbers
_TOKEN = re.compile(r"[^\W_]+|[^\s\w]|_")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = 0
    for place, d in enumerate(reversed(digits)):
        n = int(d) * (1 + place % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:  # from each @ back to where its local part can start
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _EMAIL.match(text, start)):
            end = found.end()
            yield start, end
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that pass its test, in order of start and kind."""
    out = [(a, b, "email") for a, b in _emails(text)]
    if re.search("[0-9]", text):
        out += [(*m.span(), "ip") for m in _IP.finditer(text)
                if all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in m[0].split("."))]
        out += [(*m.span(), "card") for m in _CARD.finditer(text)
                if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


class Region:
    """Tokens around digits and ``@``, and the candidate segments between them."""

    def __init__(self, text: str, start: int, end: int):
        self.tokens = [m.span() for m in _TOKEN.finditer(text, max(0, start - _AROUND), min(len(text), end + _AROUND))]
        self.segments: list[tuple[int, int]] = []
        features = []
        for i, (a, _) in enumerate(self.tokens):
            if not (text[a].isalnum() or text[a] in "+("):
                continue
            for j in range(i, min(len(self.tokens), i + MAX_TOKENS)):
                b = self.tokens[j][1]
                if j > i and (self.tokens[j][0] - self.tokens[j - 1][1] > 1 or "\n" in text[a:b]):
                    break
                if text[b - 1].isalnum() and re.search("[0-9@]", text[a:b]):
                    self.segments.append((i, j + 1))
                    features.append(self.describe(text, i, j))
        self.features = np.array(features, np.int64).reshape(len(features), -1)

    def describe(self, text: str, i: int, j: int) -> list[int]:
        """Hashed whole-segment features of tokens ``i`` to ``j``."""
        a, b = self.tokens[i][0], self.tokens[j][1]
        span = text[a:b]
        digits = _digits(span)
        groups = "-".join(str(len(g)) for g in re.findall("[0-9]+", span)[:8])
        signs = "".join(sorted(set(re.sub(r"[^\W_]", "", span))))
        letters = any(c.isalpha() for c in span)
        joined = (a > 0 and not text[a - 1].isspace(), b < len(text) and not text[b].isspace())
        before = text[self.tokens[i - 1][0]:self.tokens[i - 1][1]].lower() if i else ""
        parts = span.split(".")
        facts = (
            f"g{groups}:{letters}", f"s{signs}:{letters}", f"n{len(digits)}:{letters}", f"@{span.count('@')}",
            f"i{len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)}",
            f"l{13 <= len(digits) <= 19 and not letters and luhn(digits)}:{len(digits)}",
            f"d{'@' in span and '.' in span[span.find('@'):]}:{span[0].isalnum()}", f"j{joined}", f"j{joined}:{signs}",
            f"b{before if not before.isdigit() else '0'}", f"t{j - i}", f"+{span[0]  if not span[0].isalnum() else 'a'}")
        return [zlib.crc32(f.encode()) % _FEATURES for f in facts]


def regions(text: str) -> list[Region]:
    """Regions of a text; those whose contexts touch are one, up to about 4,000 characters."""
    merged: list[list[int]] = []
    for m in _ANCHOR.finditer(text):
        if merged and m.start() - merged[-1][1] <= 2 * _AROUND and m.end() - merged[-1][0] < 4000:
            merged[-1][1] = m.end()
        else:
            merged.append([*m.span()])
    return [Region(text, a, b) for a, b in merged]


class SpanModel:
    """Segment weights (feature, kind) and scores for kinds in direct sequence; kind 0 is ordinary text."""

    def __init__(self):
        self.weights = np.zeros((_FEATURES, len(KINDS)))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, region: Region) -> np.ndarray:
        return self.weights[region.features].sum(axis=1)

    def best(self, region: Region) -> list[Span]:
        """Highest-scoring segmentation, as character spans; ordinary text wins ties."""
        n, scores = len(region.tokens), self.scores(region)
        total = np.full((n + 1, len(KINDS) + 1), -np.inf)
        total[0, 0] = 0
        came: dict[tuple[int, int], tuple[int, int]] = {}
        starts: dict[int, list[int]] = {}
        for s, (i, _) in enumerate(region.segments):
            if scores[s].max() > 0:
                starts.setdefault(i, []).append(s)
        for i in range(n):
            ways = total[i][:, None] + self.moves
            before, value = ways.argmax(axis=0), ways.max(axis=0)
            if value[0] >= total[i + 1, 0]:
                total[i + 1, 0], came[i + 1, 0] = value[0], (i, before[0])
            for s in starts.get(i, ()):
                j = region.segments[s][1]
                for kind in range(1, len(KINDS) + 1):
                    if (v := value[kind] + scores[s, kind - 1]) > total[j, kind]:
                        total[j, kind], came[j, kind] = v, (i, before[kind])
        at, out = (n, int(total[n].argmax())), []
        while at[0]:
            back = came[at]
            if at[1]:
                out.append((region.tokens[back[0]][0], region.tokens[at[0] - 1][1], KINDS[at[1] - 1]))
            at = (int(back[0]), int(back[1]))
        return out[::-1]

    def slopes(self, region: Region, gold: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood for the region's segment scores and the moves."""
        n, scores, kinds = len(region.tokens), self.scores(region), len(KINDS) + 1
        ahead, back = np.full((n + 1, kinds), -np.inf), np.full((n + 1, kinds), -np.inf)
        ahead[0, 0], back[n] = 0, 0
        edges = [(i, i + 1, None) for i in range(n)] + [(i, j, s) for s, (i, j) in enumerate(region.segments)]
        own = {s: np.concatenate([[-np.inf], scores[s]]) for s in range(len(scores))}
        own[None] = np.array([0.0] + [-np.inf] * (kinds - 1))
        edges.sort(key=lambda e: e[0])
        for i, j, s in edges:
            ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.moves, axis=0) + own[s])
        for i, j, s in reversed(edges):
            back[i] = np.logaddexp(back[i], np.logaddexp.reduce(self.moves + own[s] + back[j], axis=1))
        slope, moves, path = np.zeros_like(scores), np.zeros_like(self.moves), {}
        for i, j, s in edges:
            share = np.exp(ahead[i][:, None] + self.moves + own[s] + back[j] - back[0, 0])
            moves -= share
            if s is not None:
                slope[s] -= share.sum(axis=0)[1:]
                if (i, j) in gold:
                    slope[s, gold[i, j] - 1] += 1
                    path[i] = (j, gold[i, j])
        at, last = 0, 0
        while at < n:
            at, kind = path.get(at, (at + 1, 0))
            moves[last, kind] += 1
            last = kind
        return slope, moves


def _variants(text: str, rng: np.random.Generator) -> list[tuple[str, list[Span]]]:
    """The text with its pattern spans, and one rewritten copy.

    In the copy, made up for training, phone numbers lose their country code and
    stay personal data; card numbers and addresses get a wrong digit or part and
    become ordinary numbers.
    """
    spans = pattern_spans(text)
    copy, found, at = "", [], 0
    for a, b, kind in spans:
        if a < at:
            continue
        copy += text[at:a]
        span, keep = text[a:b], True
        if kind == "phone":
            span = re.sub(r"^\+[0-9]+[\x20.-]+", "", span)
            keep = len(_digits(span)) >= 7 and not span.isdigit()
        elif kind == "card":
            span, keep = span[:-1] + str((int(span[-1]) + int(rng.integers(1, 9))) % 10), False
        elif kind == "ip":
            span, keep = span + str(rng.integers(100, 999)), False
        if keep:
            found.append((len(copy), len(copy) + len(span), kind))
        copy, at = copy + span, b
    return [(text, spans), (copy + text[at:], found)]


def fit_spans(texts: list[str], rounds: int = 6, seed: int = 5) -> SpanModel:
    """Fit the field on pattern matches in ``texts`` and their variants."""
    rng, examples = np.random.default_rng(seed), []
    for text in sorted(texts):
        for version, spans in _variants(text, rng):
            for region in regions(version):
                first = {a: i for i, (a, _) in enumerate(region.tokens)}
                last = {b: i + 1 for i, (_, b) in enumerate(region.tokens)}
                gold = {(first[a], last[b]): KINDS.index(k) + 1 for a, b, k in spans if a in first and b in last}
                gold = {s: k for s, k in gold.items() if s in region.segments}
                if len(region.segments):
                    examples.append((region, gold))
    model = SpanModel()
    seen, seen_moves = np.full_like(model.weights, 1e-3), np.full_like(model.moves, 1e-3)
    for _ in range(rounds):
        for e in rng.permutation(len(examples)):
            region, gold = examples[e]
            slope, moves = model.slopes(region, gold)
            step = np.zeros_like(model.weights)
            np.add.at(step, region.features, slope[:, None, :])
            used = np.unique(region.features)
            seen[used] += step[used] ** 2
            model.weights[used] += 0.3 * step[used] / np.sqrt(seen[used])
            seen_moves += moves ** 2
            model.moves += 0.05 * moves / np.sqrt(seen_moves)
    return model


def fit_span_model(documents: DataFrame, sample: int = 2000, sample_chars: int = 4000, id_col: str = "doc_id",
                   text_col: str = "text") -> SpanModel:
    """Fit on about ``sample`` documents, ``sample_chars`` characters from all over each; the tables are never labelled by hand."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit("all").alias("label"))
    texts = sample_per_label(rows, "label", ["id", "text"], sample).select(
        sample_pieces(F.col("text"), sample_chars).alias("text"))
    return fit_spans([r.text for r in texts.where(F.col("text").rlike("[0-9@]")).collect()])


def find_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans): the model adds spans that touch no pattern span."""
    if not text or not re.search("[0-9@]", text):
        return [], []
    base = pattern_spans(text)
    found = [(*s[:2], 1, s[2]) for region in regions(text) for s in model.best(region)]
    more, end, last = [], 0, None  # end: of all that is taken so far; last: the model's span there, if a pattern may undo it
    for a, b, new, kind in sorted([*((a, b, 0, k) for a, b, k in base), *found]):
        if not new and last and a < last[1]:
            more.pop()
        last = None
        if new and a >= end:
            last = (a, b, kind)
            more.append(last)
        end = max(end, b)
    return base, sorted([*base, *more], key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


_SPANS = "array<struct<start:int,end:int,kind:string>>"


def personal_data(text: Column, model: SpanModel) -> Column:
    """Struct of ``base`` and ``spans``: personal data in code points, ends exclusive (null text: none)."""
    def per_batch(texts):
        import pandas as pd

        found = [find_spans(t if isinstance(t, str) else None, model) for t in texts]
        keys = ("start", "end", "kind")
        return pd.DataFrame({name: [[dict(zip(keys, s, strict=True)) for s in f[i]] for f in found]
                             for i, name in enumerate(("base", "spans"))})

    return F.pandas_udf(per_batch, f"base {_SPANS}, spans {_SPANS}")(text)


def mark_personal_data(documents: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add ``personal``: the struct of :func:`personal_data` for each whole text."""
    ship_package(documents.sparkSession)
    return documents.withColumn("personal", personal_data(F.col(text_col), model))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans give one mark each."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    cut = F.aggregate(spans, start, lambda s, x: F.struct(
        F.concat(s["done"], F.substring(text, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0))),
                 F.lit("<"), x["kind"], F.lit(">")).alias("done"), F.greatest(s["at"], x["end"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(cut["done"], F.substring(text, cut["at"] + 1, F.char_length(text)))
                  ).otherwise(text)
