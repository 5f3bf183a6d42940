"""Menu-item similarity: train the name encoder, and find every item's most similar items with the saved one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import features, name_matches, pair_matcher, text
from basketflow.plans import pairs as pair_jobs
from basketflow.session import latest_version, materialize, name_for, new_output_path, publish_table
from basketflow.sources.files import read_pairs_csv
from basketflow.sources.tables import Tables


def _encode_both(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``tokens_a`` and ``tokens_b``; every distinct name is encoded once."""
    names = pairs.select(F.explode(F.array("product_name_a", "product_name_b")).alias("name")).where("name is not null").distinct()
    encoded = materialize(text.encode_texts(names, vocabulary, key="name", column="name"))
    for side in "ab":
        pairs = pairs.join(encoded.select(F.col("name").alias(f"product_name_{side}"), F.col("tokens").alias(f"tokens_{side}")),
                           f"product_name_{side}", "left")
    return pairs


def fit_pair_matcher(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train the shared name encoder on nine tenths of the pair shards and save it; logits for all other pairs."""
    pairs = materialize(read_pairs_csv(spark, pair_jobs.write_pair_shards(spark, data_dir, seed)))
    shard_rows = max(1, min(pair_jobs.PAIR_SHARD_ROWS, pairs.count() // 10))
    split = features.shard_split(pairs, ["item_a", "item_b", "target", "product_name_a", "product_name_b"], shard_rows, 0.9, seed)
    vocabulary = materialize(pair_jobs.vocabulary_from_corpus(spark, data_dir))
    encoded = materialize(_encode_both(split, vocabulary))
    config = pair_matcher.MatcherConfig(seed=seed)
    weights, _ = pair_matcher.fit_matcher(encoded.where("split = 'train'"), vocabulary.count(), config)
    pair_matcher.save_matcher(weights, vocabulary, new_output_path(spark, name_for("pair_matcher", data_dir)))
    scored = pair_matcher.score_pairs(encoded.where("split = 'validation'"), weights, ["item_a", "item_b", "target"], config.pooling)
    return scored.select("item_a", "item_b", F.col("target").cast("int"), "logit")


def match_menu_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Replace the table of each menu item's most similar items; an encoder is trained only if none is saved."""
    name = name_for("pair_matcher", data_dir)
    if latest_version(spark, name, "vocabulary") is None:
        fit_pair_matcher(spark, data_dir)
    weights, vocabulary = pair_matcher.load_matcher(spark, latest_version(spark, name, "vocabulary"))
    return publish_table(name_matches.match_items(Tables(spark, data_dir).menu_items, weights, vocabulary, k), "menu_item_matches")
