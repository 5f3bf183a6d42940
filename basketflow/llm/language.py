"""Language of every word in mixed-language text, by a linear-chain conditional random field.

Each word scores every language from its affixes, character trigrams and a lexicon
entry; learned transitions say how readily neighbouring words change language.
Forward-backward gives each word's probabilities, and a document's language is the
one with the greatest mean probability over all its words.

Words stand between white space; longer ones, as in scripts without spaces, are cut
into consecutive parts that count as words of their own.  A chain holds up to
``CHAIN`` words, and longer texts are consecutive chains, so no part of a text is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.sampling import sample_per_label, sample_pieces
from basketflow.session import ship_package

CHAIN = 64
BUCKETS = 1 << 17
UNKNOWN = "und"
_CHARS = 20                # longer words are cut into parts of at most this many characters
_GROUP_WORDS = 100_000     # words handled at once in a task
_KEEP_BYTES = 48 << 20     # what a worker remembers of words and their scores, about
_WORD_BYTES = 200          # what a word takes beside its own characters


def letters(token: str) -> str:
    """The token in lower case without its leading and trailing characters that are no letters."""
    word = token.lower()
    if word.isalpha():
        return word
    places = [i for i, c in enumerate(word) if c.isalpha()]
    return word[places[0]:places[-1] + 1] if places else ""


def word_parts(token: str) -> list[str]:
    """The token's :func:`letters` in parts of about equal length, at most ``_CHARS``; parts without a letter are left out."""
    word = letters(token)
    if len(word) <= _CHARS:
        return [word] if word else []
    count = -(-len(word) // _CHARS)
    parts = [word[len(word) * i // count:len(word) * (i + 1) // count] for i in range(count)]
    return [p for p in parts if any(map(str.isalpha, p))]


def word_features(words: list[str]) -> np.ndarray:
    """Hashed feature numbers of each word of at most ``_CHARS`` characters, one row per word; 0 stands for no feature."""
    chars = np.array(words, dtype=f"U{_CHARS}").view("<u4").reshape(len(words), _CHARS).astype(np.uint64)
    ends = np.array([w[-3:].rjust(3, "\0") for w in words], dtype="U3")
    # numpy drops trailing NULs only, so the right-aligned endings keep their places
    tail = ends.view("<u4").reshape(len(words), 3).astype(np.uint64)
    p1, p2, p3 = np.uint64(1000003), np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    found = []

    def add(kind: int, value: np.ndarray, has: np.ndarray) -> None:
        mixed = (value + np.uint64(kind)) * p2
        found.append(np.where(has, (mixed >> np.uint64(40)) % np.uint64(BUCKETS - 1) + np.uint64(1), 0))

    add(1, chars[:, 0], chars[:, 0] > 0)
    add(2, chars[:, 0] * p1 + chars[:, 1], chars[:, 1] > 0)
    add(3, tail[:, 2], tail[:, 2] > 0)
    add(4, tail[:, 1] * p1 + tail[:, 2], tail[:, 1] > 0)
    add(5, (tail[:, 0] * p1 + tail[:, 1]) * p1 + tail[:, 2], tail[:, 0] > 0)
    for i in range(_CHARS - 2):
        add(6, (chars[:, i] * p1 + chars[:, i + 1]) * p3 + chars[:, i + 2], chars[:, i + 2] > 0)
    whole = np.zeros(len(words), np.uint64)
    for i in range(_CHARS):
        whole = (whole + chars[:, i]) * p3
    add(7, whole, chars[:, 0] > 0)
    return np.stack(found, axis=1).astype(np.int64)


def forward_backward(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities (chain, word, label) and the expected moves between labels, summed over all chains."""
    chains, steps, labels = scores.shape
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(moves)
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (ahead[:, t - 1] @ move) * own[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    inside = np.arange(steps) < lengths[:, None]
    for t in range(steps - 2, -1, -1):
        now = (own[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where(inside[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    words = ahead * back
    words /= words.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * move * (own[:, 1:] * back[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return words * inside[:, :, None], (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))


class LanguageModel:
    """Labels, feature weights (feature, label) and transition scores (label, next label)."""

    def __init__(self, labels: list[str], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.moves = labels, weights, moves
        self.size = 0  # bytes taken by the following, about
        self.known: dict[str, int] = {}  # first row of ``scores`` of each token; 0 for tokens without a letter
        self.scores = np.zeros((1, len(labels)), np.float32)
        self.parts = np.zeros(1, np.int64)  # rows of the token that starts at a row

    def __getstate__(self):
        return self.labels, self.weights, self.moves

    def __setstate__(self, state):
        self.__init__(*state)

    def rows(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``self.scores`` for the parts of all tokens in turn, and the number of parts of each token."""
        if self.size > _KEEP_BYTES:
            self.size, self.known, self.scores, self.parts = 0, {}, self.scores[:1].copy(), self.parts[:1].copy()
        new = [t for t in set(tokens) if t not in self.known]
        if new:
            cut = [word_parts(t) for t in new]
            self.size += sum(len(t) + _WORD_BYTES for t in new)
            words = [p for parts in cut for p in parts]
            counts = np.fromiter(map(len, cut), np.int64, len(cut))
            starts = len(self.scores) + np.cumsum(counts) - counts
            self.known.update(zip(new, np.where(counts > 0, starts, 0).tolist(), strict=True))
            scores = [self.weights[word_features(words[a:a + 20_000])].sum(axis=1) for a in range(0, len(words), 20_000)]
            self.scores = np.concatenate([self.scores, *scores])
            self.parts = np.concatenate([self.parts, np.zeros(len(words), np.int64)])
            self.parts[starts[counts > 0]] = counts[counts > 0]
        first = np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))
        counts = self.parts[first]
        return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()), counts

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, int]]:
        """(language, mean probability, changes of language) of each text."""
        found, group, size = [], [], 0
        for text in texts:
            group.append((text or "").split())
            size += max(len(group[-1]), len(text or "") // _CHARS)
            if size >= _GROUP_WORDS:
                found += self._predict(group)
                group, size = [], 0
        return found + self._predict(group)

    def _predict(self, docs: list[list[str]]) -> list[tuple[str, float, int]]:
        rows, parts = self.rows([t for d in docs for t in d]) if self.labels else np.zeros((2, 0), np.int64)
        if not len(rows):
            return [(UNKNOWN, 0.0, 0)] * len(docs)
        doc = np.repeat(np.repeat(np.arange(len(docs)), [len(d) for d in docs]), parts)
        counts = np.bincount(doc, minlength=len(docs))
        inner = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.flatnonzero(inner % CHAIN == 0)
        lengths = np.diff(np.append(starts, len(rows)))
        sums, changes = np.zeros((len(docs), len(self.labels))), np.zeros(len(docs), np.int64)
        for a in range(0, len(starts), 2048):
            first, n = starts[a:a + 2048], lengths[a:a + 2048]
            inside = np.arange(n.max()) < n[:, None]
            at = np.where(inside, first[:, None] + np.arange(n.max()), 0)
            words, _ = forward_backward(np.where(inside[:, :, None], self.scores[rows[at]], 0).astype(np.float64),
                                        self.moves, n)
            np.add.at(sums, doc[first], words.sum(axis=1))
            best = words.argmax(axis=2)
            np.add.at(changes, doc[first], ((best[:, 1:] != best[:, :-1]) & inside[:, 1:]).sum(axis=1))
        shares = sums / np.maximum(counts, 1)[:, None]
        best = shares.argmax(axis=1)
        return [(self.labels[b], min(1.0, float(s[b])), int(c)) if n else (UNKNOWN, 0.0, 0)
                for b, s, c, n in zip(best, shares, changes, counts, strict=True)]


def fit_chains(texts: list[tuple[str, str]], rounds: int = 12, seed: int = 7) -> LanguageModel:
    """Learn weights and transitions from (text, language) pairs.

    Half of the chains join words of two texts, so that the transitions are learned
    on text that changes language.
    """
    labels = sorted({lang for _, lang in texts})
    if not labels:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    chains = []
    for text, lang in sorted(texts):
        words = [w for token in text.split() for w in word_parts(token)]
        chains += [[(w, labels.index(lang)) for w in words[i:i + CHAIN]] for i in range(0, len(words), CHAIN)]
    order = rng.permutation(len(chains))
    cuts = rng.integers(1, CHAIN, len(chains))
    chains = [chains[i][:cuts[i]] + chains[j][cuts[i]:] if k % 2 else chains[i]
              for k, (i, j) in enumerate(zip(order, np.roll(order, 1), strict=True))]
    vocabulary = {w: i for i, w in enumerate(sorted({w for c in chains for w, _ in c}))}
    features = word_features(list(vocabulary)) if vocabulary else np.zeros((0, 1), np.int64)
    n_labels = len(labels)
    weights, moves = np.zeros((BUCKETS, n_labels)), np.zeros((n_labels, n_labels))
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        for a in range(0, len(chains), 256):
            part = chains[a:a + 256]
            lengths = np.array([len(c) for c in part])
            ids, gold = np.zeros((2, len(part), lengths.max()), np.int64)
            for i, c in enumerate(part):
                ids[i, :len(c)], gold[i, :len(c)] = zip(*[(vocabulary[w], y) for w, y in c], strict=True)
            inside = np.arange(lengths.max()) < lengths[:, None]
            words, pairs = forward_backward(weights[features[ids]].sum(axis=2), moves, lengths)
            slope = (np.eye(n_labels)[gold] - words)[inside]
            numbers = features[ids[inside]]
            step = np.stack([np.bincount(numbers.ravel(), np.repeat(slope[:, y], numbers.shape[1]), BUCKETS)
                             for y in range(n_labels)], axis=1) / len(slope) - 1e-6 * weights
            step[0] = 0
            seen += step ** 2
            weights += 0.3 * step / np.sqrt(seen)
            step = -pairs
            np.add.at(step, (gold[:, :-1][inside[:, 1:]], gold[:, 1:][inside[:, 1:]]), 1)
            step = step / len(slope) - 1e-4 * moves
            seen_moves += step ** 2
            moves += 0.1 * step / np.sqrt(seen_moves)
    return LanguageModel(labels, weights.astype(np.float32), moves)


def fit_language_model(documents: DataFrame, per_language: int = 400, sample_chars: int = 3000, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``per_language`` labelled texts of each language, ``sample_chars`` characters from all over each."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = sample_per_label(rows, "lang", ["id", "text"], per_language).where(F.col("text").isNotNull())
    return fit_chains([(r.text, r.lang) for r in
                       sample.select(sample_pieces(F.col("text"), sample_chars).alias("text"), "lang").collect()])


def label_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred, score, lang_changes``, predicted from the whole text alone.

    ``score`` is the mean probability of the predicted language over the words, and
    ``lang_changes`` counts neighbouring words of different languages; parts of long
    words count as words.  Null texts and
    texts without a letter get ``und`` and 0.  Other columns pass through, but for
    those with one of the three names, which are replaced.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size: BUCKETS x languages

    def predict(texts):
        import pandas as pd

        return pd.DataFrame(shared.value.predict([t if isinstance(t, str) else None for t in texts]),
                            columns=["lang_pred", "score", "lang_changes"])

    found = F.pandas_udf(predict, "lang_pred string, score double, lang_changes long")
    new = ["lang_pred", "score", "lang_changes"]
    kept = [c for c in documents.columns if c.lower() not in new]
    return documents.select(*[documents[c] for c in kept], found(documents[text_col]).alias("_found")).select(
        *[F.col(f"`{c}`") for c in kept], "_found.*")
