"""Model jobs: fit two-tower retrieval models and rank items with them.

Every job reads its examples from the tables (through the dataset jobs), so
its work grows with the data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from basketflow.operators import evaluation, features, retrieval, serving, training
from basketflow.operators.optimizers import Optimizer
from basketflow.plans.datasets import Datasets
from basketflow.plans.features import export_training_shards_to
from basketflow.session import latest_version, materialize, name_for, new_output_path, publish_table
from basketflow.sources.files import INTERACTIONS_SCHEMA
from basketflow.sources.tables import Tables

ID_FEATURES = {"user": "user_id", "item": "item_id"}

# Settings of the model families (dimension, optimizer, batch, epochs, patience).
ID_MODEL = training.TowerConfig(kind="ids", dim=32, optimizer=Optimizer("adagrad", 0.1), batch_size=8192, epochs=5)
QUERY_CONTEXT_MODEL = training.TowerConfig(kind="query_context", dim=32,
                                           optimizer=Optimizer("adam", 0.01, decay_rate=0.9, decay_steps=1000),
                                           batch_size=8192, epochs=50, patience=5)
FULL_CONTEXT_MODEL = training.TowerConfig(kind="full_context", dim=32, optimizer=Optimizer("adagrad", 0.1),
                                          batch_size=8192, epochs=2, patience=1, popularity=True, least_steps=16)


def id_vocabulary(pairs: DataFrame) -> DataFrame:
    """Vocabularies of user ids and item ids of ``user_id, item_id`` rows."""
    return features.build_vocabulary(pairs, numeric=["user_id"], text=["item_id"])


def vocab_size(vocab: DataFrame, feature: str) -> int:
    return vocab.where(F.col("feature") == feature).count()


def index_pairs(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``u, i`` (and any other columns) for ``user_id, item_id`` rows; unknown ids are 0."""
    out = features.index_ids(pairs, vocab, "user_id", out="u")
    return features.index_ids(out, vocab, "item_id", out="i")


def fit_id_model(pairs: DataFrame, cfg: training.TowerConfig = ID_MODEL, logp: str | None = None):
    """Fit the id-only model on ``user_id, item_id`` rows; returns (fitted, vocabulary).

    The input is checkpointed once, so the vocabulary, the indexed examples and
    the training rounds read it instead of recomputing its lineage.
    """
    pairs = materialize(pairs)
    vocab = id_vocabulary(pairs)
    examples = index_pairs(pairs, vocab)
    if logp:
        examples = examples.withColumn("logp", F.log(F.col(logp)))
    sizes = {"user": vocab_size(vocab, "user_id"), "item": vocab_size(vocab, "item_id")}
    return training.fit_towers(examples, sizes, cfg), vocab


def _tower_table(fitted, vocab) -> DataFrame:
    return training.tower_rows(fitted, vocab, ID_FEATURES)


def id_only_towers(ds: Datasets) -> DataFrame:
    """Fit the id-only model on the training split and save its towers."""
    return publish_table(_tower_table(*fit_id_model(ds.train())), "two_tower_towers")


def bias_corrected_towers(ds: Datasets) -> DataFrame:
    """Fit the id-only model with the popularity correction of in-batch negatives and save its towers."""
    train = features.sampling_probability(materialize(ds.train()))
    return publish_table(_tower_table(*fit_id_model(train, logp="candidate_sampling_probability")), "bias_corrected_towers")


def fit_two_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn id-only user and item embeddings from the training split; save the towers."""
    return id_only_towers(Datasets(spark, data_dir))


def fit_bias_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-only embeddings with the popularity correction of in-batch negatives; save the towers."""
    return bias_corrected_towers(Datasets(spark, data_dir))


# --- Context models ---------------------------------------------------------------------

CONTEXT_FEATURES = {"user": "user_id", "item": "item_id"}


def context_examples(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``u, i, dow, hod, cat, brand`` indexes from context training rows (weekday made 0-based)."""
    out = features.index_ids(rows, vocab, "user_id", out="u")
    out = features.index_ids(out, vocab, "item_id", out="i")
    out = features.index_ids(out, vocab, "category_id", out="cat")
    out = features.index_ids(out, vocab, "brand_id", out="brand")
    return out.select("u", "i", (F.col("dow") - 1).cast("int").alias("dow"), F.col("hod").cast("int"), "cat", "brand")


def fit_context_model(ds: Datasets, cfg: training.TowerConfig):
    """Fit a context model on the exported training shards; returns (fitted, vocabulary, rows)."""
    rows = export_training_shards_to(ds, new_output_path(ds.spark, "context_shards"))
    vocab = features.build_vocabulary(rows, numeric=["user_id", "category_id", "brand_id"], text=["item_id"])
    examples = context_examples(rows, vocab)
    sizes = {"user": vocab_size(vocab, "user_id"), "item": vocab_size(vocab, "item_id")}
    fitted = training.fit_towers(examples, sizes, cfg, n_categories=vocab_size(vocab, "category_id") + 1,
                                 n_brands=vocab_size(vocab, "brand_id") + 1)
    return fitted, vocab, rows


def context_items(vocab: DataFrame, rows: DataFrame) -> DataFrame:
    """``item_id, i, cat, brand``: the item tower's input for every item of the vocabulary."""
    items = vocab.where(F.col("feature") == "item_id").select(F.col("token").alias("item_id"), F.col("idx").alias("i"))
    feats = (features.index_ids(features.index_ids(rows.select("item_id", "category_id", "brand_id"), vocab,
                                                   "category_id", out="cat"), vocab, "brand_id", out="brand")
             .groupBy("item_id").agg(F.min("cat").alias("cat"), F.min("brand").alias("brand")))
    return items.join(feats, "item_id", "left").fillna(0, ["cat", "brand"])


def save_context_model(fitted, vocab: DataFrame, rows: DataFrame, path: str) -> None:
    """Save both towers with all that is needed to apply them: vocabularies, weights and item features."""
    training.save_towers(fitted, vocab, CONTEXT_FEATURES, path)
    context_items(vocab, rows).write.mode("errorifexists").parquet(f"{path}/items")


def load_context_model(spark: SparkSession, path: str):
    """(fitted, vocabulary, items) of a saved context model, as :func:`context_recommendations` takes them."""
    return *training.load_fitted(spark, CONTEXT_FEATURES, path), spark.read.parquet(f"{path}/items")


def context_recommendations(fitted, vocab: DataFrame, items: DataFrame, queries: DataFrame, k: int = 10,
                            key_cols: list[str] | None = None) -> DataFrame:
    """Top-k of ``items`` for query rows ``user_id, dow, hod`` (weekday 1..7) from a fitted context model."""
    key_cols = key_cols or ["user_id", "dow", "hod"]
    asked = features.index_ids(queries, vocab, "user_id", out="u").select(
        *key_cols, "u", *[F.coalesce(c.cast("int"), F.lit(-1)).alias(name)
                          for c, name in ((F.col("dow") - 1, "_qdow"), (F.col("hod"), "_qhod"))])
    # Equal contexts, such as those of all unknown customers at one hour, share one list.
    context = ["u", "_qdow", "_qhod"]
    ranked = retrieval.exact_top_k(_query_vectors(fitted, asked.select(*context).distinct()),
                                   training.apply_item_tower(fitted, items), k, context)
    return serving.explode_ranked(asked.join(serving.lists_per_key(ranked, context), context), key_cols)


def _query_vectors(fitted, contexts: DataFrame) -> DataFrame:
    """Query tower outputs of the contexts ``u``, ``_qdow`` (0-based) and ``_qhod``."""
    named = contexts.select("u", F.col("_qdow").alias("dow"), F.col("_qhod").alias("hod"))
    return training.apply_query_tower(fitted, named, ["u", "dow", "hod"]).select(
        "u", F.col("dow").alias("_qdow"), F.col("hod").alias("_qhod"), "vector")


def train_context_model(ds: Datasets, cfg: training.TowerConfig, name: str) -> str:
    """Fit a context model, save it and return its folder."""
    path = new_output_path(ds.spark, name_for(name + "_model", ds.t.data_dir))
    save_context_model(*fit_context_model(ds, cfg), path)
    return path


def context_lists(ds: Datasets, cfg: training.TowerConfig, name: str) -> DataFrame:
    """Fit and save a context model, and publish its ten best items for every last-order query."""
    model = load_context_model(ds.spark, train_context_model(ds, cfg, name))
    recs = context_recommendations(*model, ds.context_queries(), 10)
    return publish_table(recs.select("user_id", "dow", "hod", "rank", "item_id", "score"), name + "_recommendations")


def fit_query_context(spark: SparkSession, data_dir: str, popularity: bool = False) -> DataFrame:
    """Weekday and hour in the query tower, item id alone; top-10 for each last-order query.

    With ``popularity`` frequent items are no longer punished for standing in many batches, and lists get much better.
    """
    return context_lists(Datasets(spark, data_dir), replace(QUERY_CONTEXT_MODEL, popularity=popularity), "query_context")


def fit_full_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context in the query tower, category and brand in the item tower; top-10 per last-order query."""
    return context_lists(Datasets(spark, data_dir), FULL_CONTEXT_MODEL, "full_context")


def evaluate_context_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-context lists scored at k 5 and 10 and per order-count band (weekday and hour ignored)."""
    ds = Datasets(spark, data_dir)
    recs = fit_full_context(spark, data_dir).select("user_id", "rank", "item_id")
    return evaluation.evaluate_grid(ds.holdout_with_orders(), recs, evaluation.grid_rows(evaluation.MODEL_KS),
                                    global_list=False)


def retrieval_loss(spark: SparkSession, data_dir: str, batch_size: int = 1024) -> DataFrame:
    """In-batch softmax loss of the exported vectors on holdout pairs, per fixed batch of 1,024."""
    from basketflow.operators.numbering import number_rows

    t = Tables(spark, data_dir)
    pairs = (Datasets(spark, data_dir).holdout()
             .join(t.user_vectors.select("user_id", F.col("vector").cast("array<double>").alias("q")), "user_id")
             .join(t.item_vectors.select(F.col("gtin").alias("item_id"),
                                         F.col("vector").cast("array<double>").alias("c")), "item_id"))
    numbered = number_rows(pairs, order_cols=["user_id", "item_id"])
    batches = numbered.withColumn("batch_id", (F.col("_pos") / batch_size).cast("bigint"))
    return training.batch_losses(batches)


def user_entries(towers: DataFrame) -> DataFrame:
    """``user_id, vector`` of saved tower rows; the unknown entry has the out-of-vocabulary id."""
    users = towers.where(F.col("entity") == "user")
    known = users.where(F.col("id") != training.UNKNOWN_TOKEN).select(
        F.col("id").try_cast("bigint").alias("user_id"), "vector")
    return known.unionByName(users.where(F.col("id") == training.UNKNOWN_TOKEN).select(
        F.lit(retrieval.OOV_USER).cast("bigint").alias("user_id"), "vector"))


def lists_from_towers(users: DataFrame, towers: DataFrame, k: int = 10) -> DataFrame:
    """Top-k for every ``user_id`` of ``users`` from saved tower rows ``entity, id, vector``."""
    items = towers.where((F.col("entity") == "item") & (F.col("id") != training.UNKNOWN_TOKEN)).select(
        F.col("id").alias("gtin"), "vector")
    recs = retrieval.recommend_cold_start(users, user_entries(towers), items, k)
    return recs.select("user_id", "rank", "item_id", "score")


# --- Packaged trainer: CSV shards in, towers, indexes and history out --------------------

TRAINER_MODEL = training.TowerConfig(kind="ids", dim=128, optimizer=Optimizer("adam", 0.001), batch_size=1024,
                                     epochs=1, patience=5)


def describe_csv(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """Column names (from the header) and types inferred from all lines; whole numbers of any size are one type.

    Item codes are text whatever they look like: those of one file may all be digits by chance.
    """
    types = {"int": "whole number", "bigint": "whole number"}
    text = {f.name for f in StructType.fromDDL(INTERACTIONS_SCHEMA) if f.dataType == StringType()}
    fields = spark.read.option("header", True).option("inferSchema", True).csv(pattern).schema.fields
    return [(f.name, "text" if f.name in text else types.get(f.dataType.simpleString(), f.dataType.simpleString()))
            for f in fields]


def check_same_columns(spark: SparkSession, train_pattern: str, validation_pattern: str) -> None:
    """Fail when the two CSV inputs differ in column names or inferred types."""
    a, b = describe_csv(spark, train_pattern), describe_csv(spark, validation_pattern)
    if a != b:
        raise ValueError(f"training and validation columns differ: {a} != {b}")


def validation_loss(fitted, vocab: DataFrame, pairs: DataFrame, batch_size: int) -> float:
    """Mean in-batch loss over fixed batches of validation pairs (ordered by user and item)."""
    from basketflow.operators.numbering import number_rows

    ex = index_pairs(pairs, vocab)
    users = fitted.vectors("user").select(F.col("idx").alias("u"), F.col("vector").alias("q"))
    items = fitted.vectors("item").select(F.col("idx").alias("i"), F.col("vector").alias("c"))
    rows = number_rows(ex.join(users, "u").join(items, "i"), order_cols=["user_id", "item_id"])
    losses = training.batch_losses(rows.withColumn("batch_id", (F.col("_pos") / batch_size).cast("bigint")),
                                   fitted.cfg.temperature)
    got = losses.agg(F.avg("loss")).first()[0]
    return float(got) if got is not None else float("nan")


def train_from_csv(spark: SparkSession, train_pattern: str, validation_pattern: str, model_dir: str,
                   cfg: training.TowerConfig = TRAINER_MODEL) -> DataFrame:
    """Fit the id-only model from CSV shards and write towers, indexes and history under ``model_dir``.

    Returns the history rows ``epoch, metric, value`` (training ``loss`` and ``val_loss``).
    """
    from basketflow.operators import ann
    from basketflow.sources.files import read_interactions_csv, write_json

    check_same_columns(spark, train_pattern, validation_pattern)
    train = read_interactions_csv(spark, train_pattern)
    validation = read_interactions_csv(spark, validation_pattern)
    history_rows: list[tuple[int, str, float]] = []
    vocab = materialize(id_vocabulary(train))
    examples = index_pairs(train, vocab)
    sizes = {"user": vocab_size(vocab, "user_id"), "item": vocab_size(vocab, "item_id")}

    def on_epoch(epoch, loss, fitted):
        history_rows.append((epoch, "loss", float(loss)))
        history_rows.append((epoch, "val_loss", validation_loss(fitted, vocab, validation, cfg.batch_size)))

    fitted = training.fit_towers(examples, sizes, cfg, on_epoch=on_epoch)
    towers = training.tower_rows(fitted, vocab, ID_FEATURES)
    towers.write.mode("errorifexists").parquet(f"{model_dir}/towers")
    items = (spark.read.parquet(f"{model_dir}/towers")
             .where((F.col("entity") == "item") & (F.col("id") != training.UNKNOWN_TOKEN))
             .select(F.col("id").alias("item_id"), "vector"))
    items.write.mode("errorifexists").parquet(f"{model_dir}/index_exact")
    (ann.build_ann_index(items).repartition("cell")  # one file for each cell
     .write.mode("errorifexists").partitionBy("cell").parquet(f"{model_dir}/index_approx"))
    history = spark.createDataFrame(history_rows, "epoch int, metric string, value double")
    return write_json(history, f"{model_dir}/history")


def _trained_model_dir(spark: SparkSession, data_dir: str, cfg: training.TowerConfig = TRAINER_MODEL):
    from basketflow.plans.features import export_splits_to

    ds = Datasets(spark, data_dir)
    csv_root = new_output_path(spark, "split_csv")
    export_splits_to(ds, csv_root)
    model_dir = new_output_path(spark, name_for("two_tower_model", data_dir))
    history = train_from_csv(spark, f"{csv_root}/train/*.csv", f"{csv_root}/holdout/*.csv", model_dir, cfg)
    return model_dir, history


def fit_two_tower_trainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packaged trainer on the exported split CSVs: per-epoch training and validation loss."""
    _, history = _trained_model_dir(spark, data_dir)
    return history


def load_towers(spark: SparkSession, model_dir: str) -> DataFrame:
    """Saved tower rows ``entity, id, vector`` of a trained model."""
    return spark.read.parquet(f"{model_dir}/towers")


def saved_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the newest model trained on ``data_dir``; one is trained first if there is none."""
    return latest_version(spark, name_for("two_tower_model", data_dir), "history") or _trained_model_dir(spark, data_dir)[0]


def reload_model_predictions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank items for every known customer with the towers saved last; a model is trained only if none is saved."""
    model_dir = saved_model_dir(spark, data_dir)
    return lists_from_towers(Tables(spark, data_dir).dim_user, load_towers(spark, model_dir), k)


def recommend_from_saved_index(spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None,
                               probes: int = 10, least_overlap: float = 0.9) -> DataFrame:
    """Lists for every known customer from the exact and the approximate index that the trainer saved.

    ``model_dir`` names a saved model, by default the newest of ``data_dir``; without any, one is trained
    first.  ``probes`` cells are searched, and twice as many for as long as the
    approximate lists hold less than ``least_overlap`` of the exact ones.
    """
    from basketflow.operators import ann

    model_dir = model_dir or saved_model_dir(spark, data_dir)
    # Each search reads both several times; the saved index has a file for each cell.
    items, index = (materialize(spark.read.parquet(f"{model_dir}/{part}").coalesce(spark.sparkContext.defaultParallelism))
                    for part in ("index_exact", "index_approx"))
    vectors, users = user_entries(load_towers(spark, model_dir)), Tables(spark, data_dir).dim_user
    catalogue = items.select(F.col("item_id").alias("gtin"), "vector")
    exact = materialize(retrieval.recommend_cold_start(users, vectors, catalogue, k))
    wanted = least_overlap * exact.count()
    cells = (index.agg(F.max("cell")).first()[0] or 0) + 1
    while True:
        approx = materialize(retrieval.recommend_cold_start(
            users, vectors, catalogue, k, search=lambda queries: ann.approx_top_k(queries, index, items, k, probes)))
        if probes >= cells or approx.join(exact, ["user_id", "item_id"], "left_semi").count() >= wanted:
            break
        probes *= 2
    lists = exact.withColumn("index_kind", F.lit("exact")).unionByName(approx.withColumn("index_kind", F.lit("approximate")))
    return publish_table(lists.select("index_kind", "user_id", "rank", "item_id", "score"), "saved_index_recommendations")


# --- Context requests and context evaluation ----------------------------------------------

def answer_context_requests(requests: DataFrame, model_dir: str, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """``(answers, rejected)`` for context-model requests, from the model saved in ``model_dir``."""
    good, rejected = serving.parse_bodies(serving.distinct_requests(requests, "context"), serving.CONTEXT_BODY_SCHEMA)
    inst = good.select("request_id", F.posexplode("instances").alias("instance", "x")).select(
        "request_id", F.col("instance").cast("int"), F.col("x.user_id").alias("user_id"),
        F.col("x.dow").alias("dow"), F.col("x.hod").alias("hod"))
    keys = ["request_id", "instance", "user_id", "dow", "hod"]
    recs = context_recommendations(*load_context_model(requests.sparkSession, model_dir), inst, k, key_cols=keys)
    return serving.lists_per_key(recs, keys), rejected


def score_context_requests(spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None) -> DataFrame:
    """Answer context-model requests: items and scores per instance; malformed bodies are written aside.

    ``model_dir`` names a saved context model; without it, one is trained and saved first.
    """
    model_dir = model_dir or train_context_model(Datasets(spark, data_dir), FULL_CONTEXT_MODEL, "full_context")
    answers, rejected = answer_context_requests(Tables(spark, data_dir).predict_requests, model_dir, k)
    root = new_output_path(spark, "context_request_answers")
    rejected.write.mode("errorifexists").parquet(f"{root}/rejected")
    answers.write.mode("errorifexists").parquet(f"{root}/answers")
    return spark.read.parquet(f"{root}/answers")


def serve_saved_context_model(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Answer context-model requests from the newest model saved for this folder; one is trained only if none is saved."""
    return score_context_requests(spark, data_dir, k, latest_version(spark, name_for("full_context_model", data_dir), "items"))
