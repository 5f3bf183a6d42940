"""Menu text jobs: labelled pairs, corpus, vocabulary, encodings and pair scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import evaluation, features, pairs, text
from basketflow.session import new_output_path
from basketflow.sources.files import read_pairs_csv, read_text_lines, write_csv_shards, write_text_lines
from basketflow.sources.tables import Tables

PAIR_SHARD_ROWS = 100_000


def write_pair_shards(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """Build labelled pairs and write them as ';'-separated shards; returns the folder."""
    path = new_output_path(spark, "pair_shards")
    write_csv_shards(pairs.labelled_pairs(Tables(spark, data_dir).menu_items, seed), path,
                     shard_rows=PAIR_SHARD_ROWS, sep=";")
    return path


def labelled_pairs(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Same-section pairs as similar and random partners as dissimilar, written as pair shards."""
    path = write_pair_shards(spark, data_dir, seed)
    return read_pairs_csv(spark, path).select(
        F.col("item_a").cast("bigint"), "product_name_a", "product_description_a", "section_name_a",
        F.col("item_b").cast("bigint"), "product_name_b", "product_description_b", "section_name_b", "target")


def read_pair_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair shards read back as text with a cast label, malformed records skipped."""
    return read_pairs_csv(spark, write_pair_shards(spark, data_dir))


def shard_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled pairs in 100,000-row shards, about nine tenths of the shards for training."""
    labelled = pairs.labelled_pairs(Tables(spark, data_dir).menu_items, seed).select("item_a", "item_b", "target")
    return features.shard_split(labelled, ["item_a", "item_b", "target"], PAIR_SHARD_ROWS, 0.9, seed)


def write_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    texts = pairs.item_texts(Tables(spark, data_dir).menu_items)
    path = new_output_path(spark, "item_text_corpus")
    write_text_lines(texts, "text", path)
    return texts, path


def item_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned text per menu item, also written as a headerless one-text-per-line corpus."""
    texts, _ = write_corpus(spark, data_dir)
    return texts


def vocabulary_from_corpus(spark: SparkSession, data_dir: str, max_tokens: int = 10_000) -> DataFrame:
    _, path = write_corpus(spark, data_dir)
    return text.text_vocabulary(read_text_lines(spark, path), max_tokens)


def text_vocabulary(spark: SparkSession, data_dir: str, max_tokens: int = 10_000) -> DataFrame:
    """The most frequent corpus tokens with padding (0) and unknown (1) slots."""
    return vocabulary_from_corpus(spark, data_dir, max_tokens)


def encode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item text as its sequence of vocabulary indexes."""
    texts = pairs.item_texts(Tables(spark, data_dir).menu_items)
    return text.encode_texts(texts, vocabulary_from_corpus(spark, data_dir))


def evaluate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and log loss of the shared-token count of the two names, as a stand-in pair score."""
    labelled = pairs.labelled_pairs(Tables(spark, data_dir).menu_items)
    scored = labelled.select(text.shared_token_count("product_name_a", "product_name_b").alias("logit"), "target")
    return evaluation.pair_scores(scored)


def pair_texts(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Both product names of every labelled pair stacked into one text column (vocabulary input)."""
    labelled = pairs.labelled_pairs(Tables(spark, data_dir).menu_items, seed)
    return pairs.stack_text_columns(labelled, ["product_name_a", "product_name_b"])
