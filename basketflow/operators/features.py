"""Feature encoding for the two-tower models, as table transforms.

Vocabularies number distinct ids from 1 (0 is the unknown id) with a
distributed numbering, so a feature with billions of ids never passes
through one task or the driver.  Batching and shard splits are keyed by
seeded hashes of row content, so they do not depend on input partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.vectors import one_hot
from basketflow.operators.baselines import seeded_hash
from basketflow.operators.numbering import number_rows
from basketflow.operators.skew import salted_join


def sampling_probability(train: DataFrame) -> DataFrame:
    """Each row with its item's share of all rows (``candidate_sampling_probability``)."""
    counts = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.join(F.broadcast(counts.agg(F.sum("_n").alias("_total"))))  # one row
    return train.join(counts, "item_id").select(
        "user_id", "item_id", (F.col("_n") / F.col("_total")).alias("candidate_sampling_probability"))


def build_vocabulary(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """``feature, token, idx``: distinct non-null ids of each feature numbered 1..n in value order.

    Negative numbers (the -1 sentinel) are left out.  Numbers order
    numerically, text in binary order; ``token`` is the id as text.
    """
    parts = []
    for c in numeric:
        parts.append(df.select(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("_num"),
                               F.lit(None).cast("string").alias("_txt"))
                     .where(F.col("_num").isNotNull() & (F.col("_num") >= 0)))
    for c in text:
        parts.append(df.select(F.lit(c).alias("feature"), F.lit(None).cast("bigint").alias("_num"),
                               F.col(c).cast("string").alias("_txt")).where(F.col("_txt").isNotNull()))
    tokens = parts[0]
    for p in parts[1:]:
        tokens = tokens.unionByName(p)
    tokens = tokens.distinct()
    numbered = number_rows(tokens, order_cols=["_num", "_txt"], group_cols=["feature"])
    return numbered.select("feature", F.coalesce(F.col("_num").cast("string"), F.col("_txt")).alias("token"),
                           (F.col("_pos") + 1).cast("bigint").alias("idx"))


def index_ids(df: DataFrame, vocab: DataFrame, feature: str, column: str | None = None,
              out: str | None = None) -> DataFrame:
    """Add ``out`` (default ``<feature>_idx``): the vocabulary index of ``column``, 0 when unseen."""
    column = column or feature
    out = out or f"{feature}_idx"
    v = vocab.where(F.col("feature") == feature).select(F.col("token").alias("_tok"), F.col("idx").alias(out))
    keyed = df.withColumn("_tok", F.col(column).cast("string"))
    joined = salted_join(keyed, v, ["_tok"], "left").drop("_tok")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def context_one_hot(queries: DataFrame) -> DataFrame:
    """Weekday in 7 slots (Sunday first, ``dow - 1``) and hour in 24 slots; out of range is all zeros."""
    return queries.select("user_id", one_hot(F.col("dow") - 1, 7).alias("dow_onehot"),
                          one_hot(F.col("hod"), 24).alias("hod_onehot"))


def shuffle_into_batches(df: DataFrame, key_cols: list[str], size: int = 8192, seed: int = 42) -> DataFrame:
    """Seeded shuffle cut into batches: adds ``batch_id`` and ``position`` 0..size-1.

    The order is a seeded hash of ``key_cols`` (ties by the keys), numbered
    without a single-partition window; every batch is full except the last.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, *[F.col(c) for c in key_cols]))
    numbered = number_rows(hashed, order_cols=["_h", *key_cols])
    return numbered.select(*df.columns, (F.col("_pos") / size).cast("bigint").alias("batch_id"),
                           F.pmod(F.col("_pos"), F.lit(size)).cast("int").alias("position"))


def validation_shards(n_shards: int, train_fraction: float = 0.9, seed: int = 42) -> list[int]:
    """The shard numbers held out for validation: ``max(1, round((1 - f) * S))`` of them when S > 1."""
    import hashlib

    if n_shards <= 1:
        return []
    m = max(1, round((1 - train_fraction) * n_shards))
    ranked = sorted(range(n_shards), key=lambda s: hashlib.sha256(f"{seed}:{s}".encode()).hexdigest())
    return sorted(ranked[:m])


def shard_split(df: DataFrame, key_cols: list[str], shard_rows: int = 100_000, train_fraction: float = 0.9,
                seed: int = 42) -> DataFrame:
    """Rows in seeded order cut into shards of ``shard_rows``; whole shards go to train or validation."""
    numbered = number_rows(df.withColumn("_h", seeded_hash(seed, *[F.col(c) for c in key_cols])),
                           order_cols=["_h", *key_cols])
    n = numbered.count()
    n_shards = max(1, -(-n // shard_rows))
    held = validation_shards(n_shards, train_fraction, seed)
    shard = (F.col("_pos") / shard_rows).cast("int")
    return numbered.select(*df.columns, shard.alias("shard"),
                           F.when(shard.isin(*held), F.lit("validation")).otherwise(F.lit("train")).alias("split")
                           if held else F.lit("train").alias("split"))


def _train_sql() -> str:
    from basketflow.operators.splits import TRAIN_SPLIT_SQL
    return TRAIN_SPLIT_SQL


# Reference SQL (DuckDB): training rows with their item's share of all rows.
SAMPLING_PROBABILITY_SQL = f"""
    WITH t AS ({_train_sql()})
    SELECT user_id, item_id,
           count(*) OVER (PARTITION BY item_id) / count(*) OVER () AS candidate_sampling_probability
    FROM t
"""


def _context_sql():
    from basketflow.operators.splits import CONTEXT_HOLDOUT_QUERIES_SQL, CONTEXT_TRAIN_SPLIT_SQL
    return CONTEXT_TRAIN_SPLIT_SQL, CONTEXT_HOLDOUT_QUERIES_SQL


# Reference SQL (DuckDB) for the context encodings with default datasets.
CONTEXT_ONE_HOT_SQL = """
    WITH q AS ({1})
    SELECT user_id,
           CAST(list_transform(range(7), lambda i: CASE WHEN i = dow - 1 THEN 1 ELSE 0 END) AS INTEGER[]) AS dow_onehot,
           CAST(list_transform(range(24), lambda i: CASE WHEN i = hod THEN 1 ELSE 0 END) AS INTEGER[]) AS hod_onehot
    FROM q
""".format(*_context_sql())

BUILD_VOCABULARY_SQL = """
    WITH c AS ({0}),
    t AS (SELECT 'user_id' AS feature, user_id AS num, CAST(NULL AS VARCHAR) AS txt FROM c WHERE user_id >= 0
          UNION SELECT 'category_id', category_id, NULL FROM c WHERE category_id >= 0
          UNION SELECT 'brand_id', brand_id, NULL FROM c WHERE brand_id >= 0
          UNION SELECT 'item_id', NULL, item_id FROM c WHERE item_id IS NOT NULL)
    SELECT feature, coalesce(CAST(num AS VARCHAR), txt) AS token,
           row_number() OVER (PARTITION BY feature ORDER BY num, txt) AS idx
    FROM t
""".format(*_context_sql())

INDEX_IDS_SQL = f"""
    WITH q AS ({_context_sql()[1]}), v AS (SELECT * FROM ({BUILD_VOCABULARY_SQL}) WHERE feature = 'user_id')
    SELECT q.user_id, q.dow, q.hod, coalesce(v.idx, 0) AS user_idx
    FROM q LEFT JOIN v ON v.token = CAST(q.user_id AS VARCHAR)
"""

EXPORT_TRAINING_SHARDS_SQL = """
    WITH c AS ({0}) SELECT user_id, dow, hod, item_id, category_id, brand_id FROM c
""".format(*_context_sql())


def _split_sql():
    from basketflow.operators.splits import HOLDOUT_SPLIT_SQL, TRAIN_SPLIT_SQL
    return TRAIN_SPLIT_SQL, HOLDOUT_SPLIT_SQL


EXPORT_SPLIT_CSV_SQL = """
    SELECT 'train' AS split, user_id, item_id FROM ({0})
    UNION ALL SELECT 'holdout' AS split, user_id, item_id FROM ({1})
""".format(*_split_sql())


def distinct_entities(rows: DataFrame) -> DataFrame:
    """Distinct query rows (user, weekday, hour) and candidate rows (item, category, brand) of training rows.

    One table with ``entity`` 'query' or 'candidate'; the other side's columns are null.
    """
    q = rows.select(F.lit("query").alias("entity"), "user_id", "dow", "hod",
                    F.lit(None).cast("string").alias("item_id"), F.lit(None).cast("bigint").alias("category_id"),
                    F.lit(None).cast("bigint").alias("brand_id")).distinct()
    c = rows.select(F.lit("candidate").alias("entity"), F.lit(None).cast("bigint").alias("user_id"),
                    F.lit(None).cast("int").alias("dow"), F.lit(None).cast("int").alias("hod"),
                    "item_id", "category_id", "brand_id").distinct()
    return q.unionByName(c)


DISTINCT_ENTITIES_SQL = """
    WITH c AS ({0})
    SELECT DISTINCT 'query' AS entity, user_id, dow, hod, CAST(NULL AS VARCHAR) AS item_id,
           CAST(NULL AS BIGINT) AS category_id, CAST(NULL AS BIGINT) AS brand_id FROM c
    UNION ALL
    SELECT DISTINCT 'candidate', CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER),
           item_id, category_id, brand_id FROM c
""".format(_context_sql()[0])
