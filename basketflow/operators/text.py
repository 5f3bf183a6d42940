"""Unigram vocabularies and token-id encoding of texts.

Standardisation lower-cases (Unicode), deletes ASCII punctuation and splits
on white space.  Index 0 is padding and 1 the unknown token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.text import tokens

PAD, UNK = "", "[UNK]"


def text_vocabulary(texts: DataFrame, max_tokens: int = 10_000, column: str = "text") -> DataFrame:
    """``idx, token, count``: padding, unknown, then the most frequent tokens (ties by token)."""
    counts = (texts.select(F.explode(tokens(F.col(column))).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    keep = max(0, max_tokens - 2)
    top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(keep)
    w = Window.orderBy(F.col("count").desc(), F.col("token").asc())
    ranked = top.select((F.row_number().over(w) + 1).cast("bigint").alias("idx"), "token",
                        F.col("count").cast("bigint").alias("count"))
    spark = texts.sparkSession
    reserved = spark.createDataFrame([(0, PAD, None), (1, UNK, None)], "idx bigint, token string, count bigint")
    return reserved.unionByName(ranked)


def encode_texts(texts: DataFrame, vocab: DataFrame, key: str = "item_id", column: str = "text") -> DataFrame:
    """``key, tokens``: each text's token indexes in order (1 when unknown), no padding or truncation."""
    v = vocab.where(F.col("idx") >= 2).select("token", "idx")
    exploded = texts.select(key, F.posexplode(tokens(F.col(column))).alias("pos", "token"))
    coded = exploded.join(v, "token", "left").select(key, "pos", F.coalesce(F.col("idx"), F.lit(1)).alias("idx"))
    lists = coded.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "idx"))).alias("_p"))
    return (texts.select(key).join(lists, key, "left")
            .select(key, F.coalesce(F.transform("_p", lambda s: s["idx"]),
                                    F.array().cast("array<bigint>")).cast("array<bigint>").alias("tokens")))


def shared_token_count(a: str, b: str) -> F.Column:
    """Number of distinct standardised tokens two texts share."""
    return F.size(F.array_intersect(F.array_distinct(tokens(F.col(a))), F.array_distinct(tokens(F.col(b)))))


# Reference SQL (DuckDB): item texts and their unigram vocabulary (10,000 slots).
ITEM_TEXT_CORPUS_SQL = """
    WITH m AS (SELECT DISTINCT ON (item_id) * FROM menu_items)
    SELECT item_id,
           replace(coalesce(section_name, ''), chr(10), ' ') || ' ' || replace(coalesce(product_name, ''), chr(10), ' ')
             || ' ' || replace(coalesce(product_description, ''), chr(10), ' ') AS text
    FROM m
"""

TEXT_VOCABULARY_SQL = f"""
    WITH c AS ({ITEM_TEXT_CORPUS_SQL}),
    tok AS (SELECT unnest(regexp_split_to_array(
                regexp_replace(lower(text), '[!"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{{|}}~]', '', 'g'), '\\s+')) AS token
            FROM c),
    cnt AS (SELECT token, count(*) AS count FROM tok WHERE token <> '' GROUP BY token),
    top AS (SELECT token, count FROM cnt ORDER BY count DESC, token LIMIT 9998)
    SELECT CAST(0 AS BIGINT) AS idx, '' AS token, CAST(NULL AS BIGINT) AS count
    UNION ALL SELECT 1, '[UNK]', NULL
    UNION ALL SELECT row_number() OVER (ORDER BY count DESC, token) + 1, token, count FROM top
"""
