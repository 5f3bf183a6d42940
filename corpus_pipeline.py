"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; :func:`run`
writes every stage's result as Parquet and reads it back as the next one's input.
All stages but the last return the columns of ``documents``, whatever else these are called; null texts go with
the first stage, repeated rows count as copies, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import language, packing, personal_data, repeats, simhash
from basketflow.session import new_output_path, ship_package

SEQUENCE_TOKENS = 4096


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with only ``doc_id`` and ``text`` under their names, so that no result's name can clash."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in ("doc_id", "text") else f"_own_{i}") for i, c in enumerate(docs.columns)])


def _together(docs: DataFrame, found: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` under their names again, with a new text and its length if one is given."""
    new = {}
    if text is not None:
        found = found.withColumn("_new_text", text)
        new["text"] = F.col("_new_text")
        if "n_chars" in docs.columns:
            new["n_chars"] = F.char_length("_new_text").cast(docs.schema["n_chars"].dataType)
    own = {c: F.col(c if c in ("doc_id", "text") else f"_own_{i}") for i, c in enumerate(docs.columns)}
    return found.select(*[{**own, **new}[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those in which no language has half of the words."""
    labelled = language.label_languages(_apart(docs), language.fit_language_model(docs))
    return _together(docs, labelled.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in at most two bits."""
    return simhash.drop_near_duplicates(docs, words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later copies of passages of 400 bytes or more; the first copy stays."""
    found = repeats.find_repeats(_apart(docs), keep_first=True)
    kept = repeats.whole_characters(repeats.without_ranges(F.col("text"), F.col("repeats")))
    return _together(docs, found, kept)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as ``<email>``."""
    found = personal_data.mark_personal_data(_apart(docs), personal_data.fit_span_model(docs))
    return _together(docs, found, personal_data.redact(F.col("text"), F.col("personal.spans")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    ship_package(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer, 1, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_path(spark, f"corpus/{name}")
        stage(spark, docs, data_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
