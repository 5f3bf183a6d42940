"""Jobs over the ``documents`` and ``embeddings`` tables of a data folder.

Each takes ``(spark, data_dir)`` and returns one row per document, piece, section or
vector of the whole table.  Tokenizer files come from ``tokenizer_dir``, by default the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import (divergence, language, licences, near_vectors, packing, personal_data, piece_tokens, repeats,
                            section_tokens, simhash, token_files)
from basketflow.session import new_output_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches per kind, their digest, and all spans with the model's."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    found = personal_data.mark_personal_data(documents, personal_data.fit_span_model(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(span_list(F.col("personal.base")), 256).alias("base_sha256"),
                        span_list(F.col("personal.spans")).alias("spans"))


def piece_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document from a SentencePiece model, their checksum, and whether they decode to its text."""
    return piece_tokens.encode_pieces(read_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                     capacity: int = 4096) -> DataFrame:
    """All documents as token ids, packed into as few sequences of ``capacity`` tokens as best fit can."""
    pieces = packing.token_pieces(read_documents(spark, data_dir), _tokenizer("word_bpe_49k.json", tokenizer_dir),
                                  end_id=1, capacity=capacity)
    return packing.pack_pieces(pieces, capacity)


def repeated_bytes(spark: SparkSession, data_dir: str, length: int = 400) -> DataFrame:
    """How much of every document stands in passages that occur elsewhere, and a digest of the rest."""
    found = repeats.find_repeats(read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                                 length)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda s, r: s + r["end"] - r["start"])
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"),
                        F.sha2(repeats.without_ranges(F.col("text"), F.col("repeats")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that a third of the documents, held out, never trained."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language.fit_language_model(documents.where(~F.col("held_out")))
    return language.label_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of documents linked at two or fewer bits."""
    return simhash.near_duplicates(read_documents(spark, data_dir), words=3, distance=2)


def line_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return section_tokens.section_token_counts(read_documents(spark, data_dir),
                                               _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files in order of their ids, and read the files back."""
    path = new_output_path(spark, "token_ids")
    token_files.write_token_files(read_documents(spark, data_dir), path, _tokenizer("byte_bpe_50k.json", tokenizer_dir),
                                  end_id=2)
    return token_files.read_token_files(spark, path)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keeper of every embedding among those of its label with a cosine of 0.93 or more."""
    return near_vectors.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), least=0.93)


#: Wordings that name a licence on their own.
NAMING_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes: places of the naming phrases, their labels, and all labels."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    found = licences.find_licences(documents, licences.licence_index(documents))
    named = F.filter("licences", lambda p: p["template"].isin(NAMING_PHRASES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform("named", lambda p: p["start"].cast("long"))
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("named")).alias("base_labels"),
        labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def source_word_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source: its distance to every other source, and the words that set it apart."""
    return divergence.source_divergence(read_documents(spark, data_dir))
