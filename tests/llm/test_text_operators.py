"""Text operators against brute force, exact round trips and held-out accuracy, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import (components, language, near_vectors, packing, personal_data, piece_tokens, piecewise, queries, repeats,
                            section_tokens, simhash, token_files)

DOCUMENTS = "doc_id long, text string, lang string, spans string"  # spans: a column whose name operators also use


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    words = ["river", "stone", "über", "niño", "tree.", "light,", "a", "Sky", "don't", "42"]
    long = " ".join(rng.choices(words, k=4000))
    passage = " ".join(rng.choices(words, k=120))
    return [None, "", " ", "one", "one two", long, long, long[:9000] + " changed " + long[9000:], passage + " x", "y " + passage,
            "a  b\n\n c \t", "a" * 3000, "日本語 text　here", "<|endoftext|> plain", "x\ny.\nZ"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "kept") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def assert_repeats_equal_brute_force(found, length: int) -> None:
    texts = [(r.text or "").encode() for r in found]
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    for row, t in zip(found, texts, strict=True):
        starts = [i for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1]
        assert {j for r in row.repeats for j in range(r.start, r.end)} == {j for i in starts for j in range(i, i + length)}
        assert all(a.end < b.start for a, b in zip(row.repeats, row.repeats[1:]))


def test_repeats_equal_brute_force(documents, empty):
    found = repeats.find_repeats(documents, 60)
    assert set(found.columns) == {*documents.columns, "repeats"}
    assert_repeats_equal_brute_force(found.collect(), 60)
    assert repeats.find_repeats(empty, 60).count() == 0


@pytest.mark.parametrize("few", [2, 5000])
def test_first_copies_stay(spark, monkeypatch, few):
    monkeypatch.setattr(repeats, "_FEW", few)
    rng = random.Random(5)
    passage, line = ("".join(rng.choices("abcdefgh ", k=k)) for k in (150, 70))
    texts = [*made_up_texts(), line * 5, "end " + line * 3,
             *["".join(rng.choices("ijklmnop ", k=80)) + passage + "".join(rng.choices("qrstuv ", k=80)) for _ in range(8)]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.repeats for r in repeats.find_repeats(table, 60, keep_first=True).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data, later = (text or "").encode(), set()
        for at in range(len(data) - 59):
            if data[at:at + 60] in seen:
                later |= set(range(at, at + 60))
            seen.add(data[at:at + 60])
        assert {j for r in found[i] for j in range(r.start, r.end)} == later


def test_many_surroundings_are_compared_by_string(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_FEW", 3)
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    texts = ["".join(rng.choices("ijklmnop ", k=80)) + passage + "".join(rng.choices("qrstuv ", k=80)) for _ in range(12)]
    found = repeats.find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 60).collect()
    assert all(r.repeats for r in found)
    assert_repeats_equal_brute_force(found, 60)


def test_simhash_components_equal_brute_force(documents, empty):
    found = simhash.near_duplicates(documents).collect()
    bits = [int(r.fingerprint, 16) for r in found]
    group = list(range(len(found)))
    for _ in found:
        group = [min(group[j] for j in range(len(found)) if (bits[i] ^ bits[j]).bit_count() <= 2) for i in range(len(found))]
    for i, row in enumerate(found):
        ids = [r.doc_id for r, g in zip(found, group, strict=True) if g == group[i] and r.doc_id is not None]
        assert row.component_id == min(ids, default=None)
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))
    assert simhash.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("small_bucket", [0, 64])
def test_near_links_find_every_pair(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small_bucket)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(20)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(4)}
    signed = [v - (v >> 63 << 64) for v in values]
    for distance in (0, 1, 2):
        links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "bits long"), distance)
        got = {r.node: r.component for r in components.connected_components(links).collect()}
        group = {v: v for v in signed}
        for _ in range(12):
            group = {v: min(group[w] for w in signed if ((v ^ w) & (2**64 - 1)).bit_count() <= distance) for v in signed}
        assert {v: got.get(v, v) for v in signed} == group


def test_packing_places_every_token_once(spark, documents, empty):
    pieces = packing.pack_pieces(packing.token_pieces(documents, tokenizer("word_bpe_49k.json"), 1, 512), 512).toPandas()
    assert pieces[pieces.doc_id == 5].length.sum() == 2 * pieces[pieces.doc_id == 6].length.sum()  # a repeated row
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 512
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 512) + 1
    assert packing.pack_pieces(packing.token_pieces(empty, tokenizer("word_bpe_49k.json"), 1, 512), 512).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_hold_the_tokenizers_ids(spark, documents, empty, scratch, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    path = f"{scratch}/tokens-{name}"
    token_files.write_token_files(documents, path, tokenizer(name), 2)
    start = 0
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, got in zip(rows, token_files.read_token_files(spark, path).orderBy("start").collect(), strict=True):
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert tuple(got) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, path + "-empty", tokenizer(name), 2)
    assert token_files.read_token_files(spark, path + "-empty").count() == 0


def test_id_code_round_trip():
    ids = np.random.default_rng(4).zipf(1.2, 100_003).clip(0, 2**31).astype("<u4")
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_ids_of_a_vocabulary_are_ranked_without_sorting_them(monkeypatch):
    """Counting small ids in a table gives the bytes that sorting all ids gives."""
    ids = np.random.default_rng(5).zipf(1.2, 100_000).clip(max=70_000).astype("<u4")
    monkeypatch.setattr(token_files, "COUNTED_IDS", 0)
    by_sorting = token_files.encode_ids(ids)
    monkeypatch.undo()
    monkeypatch.setattr(np, "unique", None)
    assert token_files.encode_ids(ids) == by_sorting


def test_pieces_equal_sentencepiece(documents, empty):
    from sentencepiece import SentencePieceProcessor

    other = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for row in documents.join(piece_tokens.encode_pieces(documents, tokenizer("piece_bpe_32k.model")), "doc_id").collect():
        assert row.ids == other.encode(row.text or "") and row.same_ids and row.round_trip
    assert piece_tokens.encode_pieces(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_section_counts_add_up(documents, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    found = section_tokens.section_token_counts(documents.dropDuplicates(), tokenizer("byte_bpe_50k.json")).toPandas()
    for row in documents.where("doc_id is not null").dropDuplicates().collect():
        own, text = found[found.doc_id == row.doc_id].sort_values("section"), row.text or ""
        starts = [o[0] for o in plain.encode(text, add_special_tokens=False).offsets]
        assert own.n_tokens.tolist() == [sum(a <= s < b for s in starts) for a, b in zip(own.start, own.end, strict=True)]
    assert section_tokens.section_token_counts(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_languages_of_held_out_and_mixed_text(spark, sf001, documents, empty):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_language_model(table.where(~held_out), per_language=60)
    found = language.label_languages(table.where(held_out), model).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97 and found.score.between(0, 1).all()
    odd = {r.doc_id: r for r in language.label_languages(documents, model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[3].spans == "kept"
    parts = found.groupby("lang").text.first()
    mixed = model.predict([" ".join(parts["en"].split()[:40] + parts["es"].split()[:40])])[0]
    assert mixed[2] >= 1 and mixed[1] < 0.9
    assert language.label_languages(empty, language.fit_language_model(empty)).count() == 0


def test_every_part_of_text_without_spaces_counts():
    # Made-up sentences.
    english = "the house stands near the old river and nobody knows who built it there".split()
    spanish = "la casa vieja queda cerca del puente donde nadie sabe quien vive ahora".split()
    model = language.fit_chains([(" ".join(english), "en"), (" ".join(spanish), "es")] * 20)
    for sign in ",-":
        found = model.predict([sign.join(english[:5] + spanish * 20 + english[-3:]), sign.join(spanish[:5] + english * 20 + ["ahora"])])
        assert [f[0] for f in found] == ["es", "en"] and all(f[2] >= 1 for f in found)
    # Made-up texts of one long word each, with the same beginning and end.
    start, end = "今天天气很好我们一起去公园散步然后回家吃饭", "谢谢你"
    model = language.fit_chains([(start + inner * 20 + end, lang) for inner, lang in (("这是中文的句子", "zh"), ("これは日本語です", "ja"))] * 20)
    assert [f[0] for f in model.predict([start + "中文的句子" * 30 + end, start + "日本語です" * 30 + end])] == ["zh", "ja"]
    assert "".join(language.word_parts("A-b" * 33)) == "a-b" * 33 and language.word_parts("x" + "1" * 50 + "y")[1:-1] == []


@pytest.mark.parametrize("doc_id", ["null", "7", "id"])
def test_training_samples_are_bounded_for_any_ids(spark, monkeypatch, doc_id):
    # Made-up documents: 4,000 different ones, 6,000 copies of one, and a language with only 30.
    rows = spark.range(10_030).selectExpr(
        f"cast({doc_id} as long) doc_id", "concat('call 517 555 ', if(id < 6000, 0, id)) text", "if(id < 10000, 'en', 'es') lang")
    taken = []
    monkeypatch.setattr(language, "fit_chains", taken.extend)
    language.fit_language_model(rows, per_language=100)
    langs = [lang for _, lang in taken]
    assert 50 < langs.count("en") < 160 and langs.count("es") == 30
    taken.clear()
    monkeypatch.setattr(personal_data, "fit_spans", taken.extend)
    personal_data.fit_span_model(rows, sample=100)
    assert 50 < len(taken) < 160


def test_personal_data_keeps_patterns_and_adds_forms(spark, sf001, documents, empty):
    model = personal_data.fit_span_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    # Made-up personal data.
    text = "mail a.b@mail.example.com, ip 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111 call (517) 555-4141 now"
    base, spans = personal_data.find_spans(text, model)
    assert [text[a:b] for a, b, _ in base] == ["a.b@mail.example.com", "10.0.0.25", "4111 1111 1111 1111"]
    assert [text[a:b] for a, b, kind in spans if kind == "phone"] == ["(517) 555-4141"]
    assert [s[2] for s in personal_data.find_spans("1.2.3.4² " + "0" * 5000 + "1.2.3.4 " + "7" * 300_000, model)[0]] == ["ip", "ip"]
    personal_data.find_spans("12 345 " * 20_000, model)  # one long line of numbers
    marked = personal_data.mark_personal_data(spark.createDataFrame([(text,), (None,), ("clean",)], "text string"), model)
    redacted = [r[0] for r in marked.select(personal_data.redact(F.col("text"), F.col("personal.spans"))).collect()]
    assert redacted == ["mail <email>, ip 10.0.0.256 or <ip>, card <card> call <phone> now", None, "clean"]
    assert personal_data.mark_personal_data(documents, model).count() == documents.count()
    assert personal_data.mark_personal_data(empty, personal_data.fit_span_model(empty)).count() == 0


def test_piecewise_fingerprints(documents, empty):
    words = [hashlib.md5(str(i).encode()).hexdigest() for i in range(600)]
    text, other = " ".join(words[:300]), " ".join(words[300:])
    half = text[:len(text) // 2] + other[:len(text) // 2]
    marks = [piecewise.fingerprint(t) for t in (text, half, other, text)]
    near = piecewise.likeness([marks[0]] * 4 + [None], [*marks[1:], marks[0], None])
    assert 0.3 < near[0] < 0.8 and near[1] < 0.1 and near[2] == near[3] == 1 and near[4] == 0
    assert piecewise.edit_distances(["kitten", "", "abc"], ["sitting", "ab", "abc"]).tolist() == [3, 2, 0]
    found = piecewise.add_fingerprints(documents, {"text": "mark"}).where("doc_id = 0 or doc_id = 1").select("mark").distinct()
    assert [r[0] for r in found.collect()] == ["1::"] and piecewise.add_fingerprints(empty, {"text": "m"}).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 400)] + 0.25 * rng.normal(size=(400, 16))).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(400, vectors[0], 0), (401, None, 0), (402, [0.0] * 16, 0), (
        403, [float("nan")] * 16, 0), (404, vectors[0], None), (405, [], 1), (406, [None, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_vectors.near_vectors(table, shard_rows=120).collect()}
    assert len(found) == len(rows)
    exact = np.array([*vectors, vectors[0]], np.float32).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    label = np.arange(401) % 2
    near = (exact @ exact.T >= 0.93) & (label[:, None] == label)
    group = np.arange(401)
    for _ in range(40):
        group = np.array([group[n].min() for n in near])
    assert [found[i].n_links for i in range(401)] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(401)] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(401, 407))
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("guests", [False, True])
def test_links_out_of_the_graphs_reach_are_found(monkeypatch, guests):
    rng = np.random.default_rng(8)
    crowd = rng.normal(size=32) + 0.05 * rng.normal(size=(300, 32))
    single = rng.normal(size=(60, 32))
    near = single + 0.05 * rng.normal(size=(60, 32))
    vectors = np.concatenate([crowd, single] if guests else [crowd, single, near])
    search = near_vectors.SmallWorld.within

    def only_crowd_and_itself(graph, queries, least, beam):
        found = search(graph, queries, least, beam)
        unit = graph.vectors[np.argsort(graph.order)]
        return [f[(f < 300) | (unit[f] @ q > 0.99999)] for f, q in zip(found, queries, strict=True)]

    monkeypatch.setattr(near_vectors.SmallWorld, "within", only_crowd_and_itself)
    nodes = np.arange(len(vectors))
    shard = near_vectors.Shard(nodes, np.ones(len(vectors), int), vectors, 0.93, 0.99)
    own = shard.answer(nodes, vectors).column("links").to_pylist()
    assert own == [299] * 300 + [0 if guests else 1] * (len(vectors) - 300)
    if guests:
        assert shard.answer(1000 + np.arange(60), near).column("links").to_pylist() == [1] * 60


def test_pipeline_stages(spark, documents, empty):
    import corpus_pipeline

    for docs in (documents, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = spark.createDataFrame(
                stage(spark, docs, "").collect(), docs.schema)
            assert docs.columns == documents.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert packed.select("doc_id").distinct().count() == docs.count()


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(language, "_KEEP_BYTES", 30_000)
    model = language.fit_chains([("the house stands near the river", "en"), ("la casa queda cerca del puente", "es")] * 5)
    texts = [f"the house{'xy' * i} stands{i} near" for i in range(900)]  # made-up words of growing length
    plain = [model.__class__(*model.__getstate__()).predict([t])[0] for t in texts[::100]]
    found = [model.predict(texts[i:i + 10]) for i in range(0, 900, 10)]
    for (lang, score, changes), wanted in zip([f for group in found for f in group][::100], plain, strict=True):
        assert (lang, changes) == (wanted[0], wanted[2]) and abs(score - wanted[1]) < 1e-9
    assert sum(len(w) for w in model.known) < 60_000 and len(model.scores) < 2000


def test_training_pieces_come_from_the_whole_text(spark):
    from basketflow.llm.sampling import sample_pieces

    text = "".join(f"{i:05d}" for i in range(4000))
    found = [r[0] for r in spark.createDataFrame([(text,), ("short",), ("",), (None,)], "t string").select(sample_pieces(F.col("t"), 800)).collect()]
    pieces = found[0].split("\n")
    assert found[1:] == ["short", "", None] and all(p in text for p in pieces) and len(found[0]) <= 808
    assert max(map(text.index, pieces)) > 10_000


def test_pipeline_stages_keep_columns_of_any_name(spark):
    import corpus_pipeline

    # Made-up documents whose columns are named like results of the stages.
    rows = [(i, t, "en", 0.25, "x", [1], "mine") for i, t in enumerate(["the house stands near the river " * 30, "call +1 517 555 4141 now or write to a.b@mail.example.com"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, repeats array<int>, personal string")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(tuple(r)[2:] for r in kept.collect()) == sorted(r[2:] for r in rows)
    model_docs = corpus_pipeline.STAGES[0][1](spark, docs.unionByName(docs.withColumn("lang", F.lit("es"))), "")
    assert all(tuple(r)[3:] == rows[0][3:] for r in model_docs.collect())


def test_piece_query_returns_the_token_ids(spark, scratch):
    folder = f"{scratch}/pieces-{os.urandom(8).hex()}"
    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in queries.piece_token_ids(spark, folder).collect()}
    assert len(rows[1].ids) == rows[1].n_tokens > 0 and rows[2].ids == []
    assert zlib.crc32(np.array(rows[1].ids, "<u4").tobytes()) == rows[1].ids_crc32
