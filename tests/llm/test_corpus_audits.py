"""Licence notices, source differences and Merkle proofs against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import divergence, licences, merkle, term_counts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_words string, rank long, tree string"
UPPER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts, some with licence notices.
    rng = random.Random(9)
    words = ["River", "stone", "über", "niño", "日本語", "tree.", "x" * 30 + "a", "x" * 30 + "b", "x" * 8, "x" * 9, "42", "a-b", "\x00", "cc", "by"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "  \n", "Under the MIT\nLicense, under the mit-license", "CC BY-NC 4.0 cc by cc by nc", "word " * 30_000,
              "Apache License, Version 2.0. GNU General Public License, version 3", "the mit license", "nc", "by nc cc by"]
    rows = [(i, t, [None, "en", "es"][i % 3], [None, "web", "hot", "hot", "", "one" if i == 4 else "hot"][i % 6], "own", i, "t")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[7], (None, "no id", None, None, None, None, None)], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_notices_equal_a_plain_search(documents, empty):
    found = licences.find_licences(documents, licences.licence_index(documents))
    assert found.columns == ["doc_id", "text", "lang", "source", "rank", "tree", "n_words", "licences"]
    phrases = ["under the mit license", "apache license version 2", "cc by nc", "gnu general public license version 3"]
    seen = Counter()
    for row in found.collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (row.text or "").translate(UPPER))
        places = {(i, p) for p in phrases for i in range(len(words)) if words[i:i + len(p.split())] == p.split()}
        assert row.n_words == len(words) and {(f.start, f.template) for f in row.licences} == places
        assert all(f.score == 1 for f in row.licences)
        seen.update(p for _, p in places)
    assert set(seen) == set(phrases) and seen["cc by nc"] >= 2
    assert licences.find_licences(empty, licences.licence_index(empty)).count() == 0


def test_long_notices_may_differ_between_their_key_phrases():
    index = licences.LicenceIndex([licences.read_template(*t) for t in licences.TEMPLATES], {})
    notice = ("Redistribution and use in source and binary forms, {} are permitted provided that the following conditions are met:")
    exact, changed, far = (index.find(licences.words_of("Copyright. " + notice.format(w))) for w in (
        "with or without modification,", "with or without any small modification,", "word " * 30))
    assert [f[1:] for f in exact] == [("bsd", 1, 1.0)] and not far
    assert changed[0][1:3] == ("bsd", 1) and 0.8 < changed[0][3] <= 1
    assert len(index.find(licences.words_of(notice.format("with or without modification") * 3000))) == 3000


def test_term_numbers_follow_the_order_of_terms():
    rng = random.Random(4)
    terms = [("".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 40]))) if rng.random() < 0.5 else "b" * rng.randrange(1, 30)).encode()
             for _ in range(3000)]
    data = np.frombuffer(b"\0" + b"\0".join(terms) + bytes(9), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in terms])
    numbers = term_counts.term_numbers(data, ends - [len(t) for t in terms], ends)
    order = sorted(terms)
    assert numbers.tolist() == [order.index(t) for t in terms]


def plain_differences(rows, least: int, top: int) -> set[tuple]:
    counts, docs, groups = Counter(), Counter(), set()
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        groups.add((lang, source))
        found = Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (r.text or "").translate(UPPER)))
        counts.update({(lang, source, t): n for t, n in found.items()})
        docs.update((lang, t) for t in found)
    result = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (at, t), n in docs.items() if at == lang and n >= least]
        own = {s: [counts[lang, s, t] for t in kept] for at, s in groups if at == lang}

        def shares(n):
            return [1 + 10**9 * (c + 5) // (sum(n) + 5 * len(kept)) for c in n]

        overall = shares([sum(n) for n in zip(*own.values(), strict=True)])
        for source, n in own.items():
            mine = shares(n)
            pairs = [(-sum(abs(a - b) for a, b in zip(mine, shares(m), strict=True)), s.encode(), s) for s, m in own.items() if s != source]
            terms = [(q - p, t.encode(), t) for t, c, p, q in zip(kept, n, mine, overall, strict=True) if c and p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)}
    return result


@pytest.mark.parametrize("slice_bytes", [500, 8 << 20])
def test_source_differences_equal_a_plain_version(documents, empty, monkeypatch, slice_bytes):
    monkeypatch.setattr(term_counts, "_SLICE_BYTES", slice_bytes)
    for least in (10, 10_000):
        found = divergence.source_divergence(documents, least, 3).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_differences(documents.collect(), least, 3)
    assert divergence.source_divergence(empty).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The top of a tree and the joined siblings of every leaf."""
    members, paths = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        runs = [range(a, min(a + fanout, len(nodes))) for a in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf] += "".join(nodes[j] for j in run if j != i)
        nodes, members = [digest(*[nodes[i] for i in run]) for run in runs], [[m for i in run for m in members[i]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_a_plain_tree(documents, empty, fanout):
    columns = ["doc_id", "text", "lang"]
    copy = documents.withColumn("copied", F.when(F.col("doc_id") == 5, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    proven = merkle.row_proofs(copy, columns, "source", "doc_id", {"text": "copied"}, fanout)
    found = proven.withColumn("proof", merkle.path_digest(F.col("path"))).withColumn(
        "folded", merkle.fold(F.col("found_leaf"), F.col("path"))).collect()
    groups: dict = {}
    for r in documents.collect():
        leaf = digest(*["-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in columns])
        groups.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id, leaf))
    names = sorted(groups, key=lambda s: (s is not None, s))
    trees = [plain_tree([g[2] for g in sorted(groups[s])], fanout) for s in names]
    root, above = plain_tree([t[0] for t in trees], fanout)
    wanted = Counter((g[1], g[2], top, root, digest(path + up)) for s, (top, paths), up in zip(names, trees, above, strict=True)
                     for g, path in zip(sorted(groups[s]), paths, strict=True))
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found) == wanted
    assert [r.doc_id for r in found if r.folded != root] == [5]
    assert merkle.row_proofs(empty, columns, "source", "doc_id").count() == 0
    one = merkle.row_proofs(documents.where("doc_id = 1"), columns, "source", "doc_id").first()
    assert one.leaf == one.subroot == one.root and one.path == []
