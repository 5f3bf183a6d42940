"""Feature and hand-off jobs: vocabularies, encodings, batches and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import features
from basketflow.operators.profiling import profile_columns
from basketflow.plans.datasets import Datasets
from basketflow.session import materialize, new_output_path, publish_table
from basketflow.sources.files import INTERACTIONS_SCHEMA, read_csv, read_csv_inferred, write_csv_shards

SHARD_COLUMNS = ["user_id", "dow", "hod", "item_id", "category_id", "brand_id"]
SHARD_SCHEMA = "user_id bigint, dow int, hod int, item_id string, category_id bigint, brand_id bigint"


def context_vocabulary(context_train: DataFrame) -> DataFrame:
    return features.build_vocabulary(context_train, numeric=["user_id", "category_id", "brand_id"], text=["item_id"])


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of user, item, category and brand ids from the context training rows."""
    return context_vocabulary(Datasets(spark, data_dir).context_train())


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout queries with their user's vocabulary index (0 when unseen)."""
    ds = Datasets(spark, data_dir)
    # Each feature is numbered on its own, so the user entries need only the user feature.
    vocab = features.build_vocabulary(ds.context_train(), numeric=["user_id"], text=[])
    return features.index_ids(ds.context_queries(), vocab, "user_id", out="user_idx").select(
        "user_id", "dow", "hod", "user_idx")


def context_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot weekday and hour of every holdout query."""
    return features.context_one_hot(Datasets(spark, data_dir).context_queries())


def shuffle_into_batches(spark: SparkSession, data_dir: str, size: int = 8192, seed: int = 42) -> DataFrame:
    """Training pairs in a seeded shuffle, cut into batches of 8,192."""
    return features.shuffle_into_batches(Datasets(spark, data_dir).train(), ["user_id", "item_id"], size, seed)


def export_training_shards_to(ds: Datasets, path: str, shard_rows: int = 100_000) -> DataFrame:
    shards = ds.context_train().select(*SHARD_COLUMNS)
    write_csv_shards(shards, path, shard_rows=shard_rows)
    return read_csv(ds.spark, path, SHARD_SCHEMA)


def export_training_shards(spark: SparkSession, data_dir: str, shard_rows: int = 100_000) -> DataFrame:
    """Context training rows as CSV shards of at most 100,000 rows, read back with declared types."""
    return export_training_shards_to(Datasets(spark, data_dir), new_output_path(spark, "context_shards"), shard_rows)


def profile_csv(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ("item_id",)) -> tuple[DataFrame, DataFrame]:
    """(rows with inferred types, profile of the columns) of CSV files with a header."""
    names = spark.read.option("header", True).csv(path).columns
    raw = read_csv(spark, path, ", ".join(f"`{c}` string" for c in names))
    profile = materialize(profile_columns(raw, text_columns))
    text = [r.column_name for r in profile.where("type = 'text'").collect()]
    return read_csv_inferred(spark, path, text), profile


def profile_training_csv(spark: SparkSession, data_dir: str, text_columns: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """Export the training shards, read them without declared types, publish the rows and profile their columns."""
    path = new_output_path(spark, "context_shards")
    export_training_shards_to(Datasets(spark, data_dir), path)
    rows, profile = profile_csv(spark, path, text_columns)
    publish_table(rows, "typed_training_rows")
    return profile


def export_splits_to(ds: Datasets, root: str) -> DataFrame:
    """Write train and holdout as CSV folders under ``root`` and read both back labelled."""
    parts = []
    for name, df in (("train", ds.train()), ("holdout", ds.holdout())):
        path = f"{root}/{name}"
        df.select("user_id", "item_id").write.mode("errorifexists").option("header", True).csv(path)
        parts.append(read_csv(ds.spark, path, INTERACTIONS_SCHEMA).select(F.lit(name).alias("split"), "*"))
    return parts[0].unionByName(parts[1])


def export_split_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and holdout splits as CSV folders with a header, read back with declared types."""
    return export_splits_to(Datasets(spark, data_dir), new_output_path(spark, "split_csv"))


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct query and candidate rows of the context training data (the towers' vocabulary inputs)."""
    return features.distinct_entities(Datasets(spark, data_dir).context_train())
