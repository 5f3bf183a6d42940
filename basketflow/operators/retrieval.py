"""Top-k retrieval by raw inner product, exact and approximate.

Scores are ``dot(query, item)`` on double vectors; ties break by item id
ascending.  Vector length matters: this is not cosine similarity.

Plan.  Queries stay partitioned as they are and are scored in Arrow batches
with NumPy (one matrix product per batch of queries, then a partial sort that
keeps k per query), so no pair of query and item is ever a row.  The item
catalogue is broadcast when its row count and size are within
``max_broadcast_items`` and ``max_broadcast_bytes`` (checked with a count
first); query rows are scored in chunks sized so one score matrix stays near
64 MB whatever the catalogue size.  Beyond that, queries and items are cut into
blocks that meet in ``cogroup().applyInPandas`` with both sides of a group bounded.
Items are cut by vector length: every query meets the longest first, and a further
block only if its lengths can still beat the query's k-th score.  A per-query window
merges the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.vectors import as_double_vector
from basketflow.session import materialize, ship_package, spread

DEFAULT_MAX_BROADCAST_ITEMS = 250_000
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20
_QUERY_CHUNK = 256
_SCORE_CELLS = 8_000_000  # scores held at once per task (doubles), about 64 MB


def query_chunk(n_items: int) -> int:
    """Query rows scored together so one score matrix stays near ``_SCORE_CELLS`` entries."""
    return max(1, min(_QUERY_CHUNK, _SCORE_CELLS // max(1, n_items)))


def _matrix(values) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.asarray(np.stack([np.asarray(v, dtype=np.float64) for v in values]), dtype=np.float64)


def top_k_rows(scores: np.ndarray, k: int, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the column indexes of the k largest scores (ties: smaller index first).

    With ``places``, a number for each score, ties go to the smaller number instead.
    ``-inf`` marks excluded columns; they are never returned.  Returns index
    and a validity mask (rows with fewer than k allowed columns are padded).
    """
    n_rows, n_cols = scores.shape
    kk = min(k, n_cols)
    if kk == 0 or n_rows == 0:
        return np.zeros((n_rows, 0), dtype=np.int64), np.zeros((n_rows, 0), dtype=bool)
    bound = _lower_bounds(scores, kk)
    rows, cols = np.nonzero(scores >= bound[:, None])
    counts = np.bincount(rows, minlength=n_rows)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    vals = np.full((n_rows, max(kk, counts.max())), -np.inf)
    found = np.zeros(vals.shape, dtype=np.int64)
    vals[rows, place], found[rows, place] = scores[rows, cols], cols
    if places is None:
        order = np.argsort(-vals, axis=1, kind="stable")[:, :kk]  # columns ascend, so ties keep the smaller first
    else:
        tied = np.zeros(vals.shape, dtype=places.dtype)
        tied[rows, place] = places[rows, cols]
        order = np.lexsort((tied, -vals))[:, :kk]
    return np.take_along_axis(found, order, axis=1), np.isfinite(np.take_along_axis(vals, order, axis=1))


def _lower_bounds(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row, a finite value that at least k scores reach, if so many are finite, and few more do.

    Columns are dealt to groups; k groups reach the k-th largest of their greatest scores, so as many columns do.
    """
    least = np.finfo(scores.dtype).min
    n_cols = scores.shape[1]
    groups = n_cols // max(2, min(64, n_cols // (4 * k)))
    if groups < k:
        return np.full(len(scores), least)
    greatest = scores[:, :groups].copy()
    for start in range(groups, n_cols, groups):
        part = scores[:, start:start + groups]
        np.fmax(greatest[:, :part.shape[1]], part, out=greatest[:, :part.shape[1]])
    greatest[np.isnan(greatest)] = -np.inf
    return np.maximum(np.partition(greatest, groups - k, axis=1)[:, groups - k], least)


def _emit(keys: pd.DataFrame, scores: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    idx, valid = top_k_rows(scores, k)
    kk = idx.shape[1]
    rows = np.repeat(np.arange(len(keys)), kk)
    ranks = np.tile(np.arange(kk), len(keys))
    flat_valid = valid.reshape(-1)
    out = keys.iloc[rows[flat_valid]].reset_index(drop=True)
    out["rank"] = ranks[flat_valid].astype(np.int32)
    out["item_id"] = ids[idx.reshape(-1)[flat_valid]]
    out["score"] = np.take_along_axis(scores, idx, axis=1).reshape(-1)[flat_valid]
    return out


def _result_schema(queries: DataFrame, key_cols: list[str]) -> T.StructType:
    fields = [queries.schema[c] for c in key_cols]
    return T.StructType(fields + [T.StructField("rank", T.IntegerType()), T.StructField("item_id", T.StringType()),
                                  T.StructField("score", T.DoubleType())])


def _attach_exclusions(queries: DataFrame, exclusions: DataFrame | None, key_cols: list[str]) -> DataFrame:
    """Each query's excluded item ids as an array (bounded by the catalogue size)."""
    if exclusions is None:
        return queries.withColumn("_excl", F.lit(None).cast("array<string>"))
    per_key = exclusions.groupBy(*key_cols).agg(F.collect_set("item_id").alias("_excl"))
    return queries.join(per_key, key_cols, "left")


def exact_top_k(queries: DataFrame, items: DataFrame, k: int, key_cols: list[str],
                exclusions: DataFrame | None = None, vector_col: str = "vector",
                max_broadcast_items: int = DEFAULT_MAX_BROADCAST_ITEMS,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                item_block_rows: int = 100_000, query_block_rows: int = 50_000) -> DataFrame:
    """The k best items per query row: ``key_cols, rank, item_id, score``.

    ``queries`` has ``key_cols`` and a vector; ``items`` has ``item_id`` and a
    vector.  ``exclusions`` (``key_cols, item_id``) removes items per query
    before the cut, so every list still fills k slots when enough items remain.
    """
    ship_package(queries.sparkSession)
    q = spread(_attach_exclusions(queries.select(*key_cols, as_double_vector(F.col(vector_col)).alias("_v")),
                                  exclusions, key_cols))
    it = items.select("item_id", as_double_vector(F.col(vector_col)).alias("_v"))
    schema = _result_schema(queries, key_cols)
    n_items = it.count()
    first = it.select(F.size("_v")).first()
    dim = first[0] if first else 0
    if n_items <= max_broadcast_items and n_items * max(dim, 1) * 8 <= max_broadcast_bytes:
        return _broadcast_top_k(q, it, k, key_cols, schema)
    return _blocked_top_k(q, it, k, key_cols, schema, n_items, item_block_rows, query_block_rows)


def _vectors_of(batch, column: str, dim: int) -> np.ndarray:
    """A list<double> Arrow column of equal-length vectors as an (n, dim) matrix."""
    col = batch.column(column)
    flat = col.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(col), dim) if len(col) else np.zeros((0, dim))


def ranked_batch(queries: pa.RecordBatch, key_cols: list[str], item_ids: pa.Array, items: np.ndarray, scores: np.ndarray,
                 valid: np.ndarray) -> pa.RecordBatch:
    """``key_cols, rank, item_id, score`` from each query's best ``items`` (places in ``item_ids``), best first."""
    n, k = items.shape
    valid = valid.reshape(-1)
    rows = pa.array(np.repeat(np.arange(n), k)[valid])
    return pa.RecordBatch.from_arrays(
        [*[queries.column(c).take(rows) for c in key_cols],
         pa.array(np.tile(np.arange(k, dtype=np.int32), n)[valid], type=pa.int32()),
         item_ids.take(pa.array(items.reshape(-1)[valid])), pa.array(scores.reshape(-1)[valid], type=pa.float64())],
        names=[*key_cols, "rank", "item_id", "score"])


def _broadcast_top_k(q: DataFrame, it: DataFrame, k: int, key_cols: list[str], schema: T.StructType) -> DataFrame:
    """Score query batches against the broadcast catalogue with ``mapInArrow``.

    Vectors arrive as flat Arrow buffers and item ids are taken by index from
    an Arrow array, so no per-row Python objects are built.
    """
    spark = q.sparkSession
    local = it.orderBy("item_id").toPandas()
    ids = local["item_id"].to_numpy(dtype=object)
    mat = _matrix(local["_v"].tolist())
    shared = spark.sparkContext.broadcast((ids, mat))

    def score(batches):
        item_ids, item_mat = shared.value
        dim = item_mat.shape[1] if item_mat.size else 0
        arrow_ids = pa.array(item_ids, type=pa.string())
        position = None
        step = query_chunk(len(item_ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                chunk = batch.slice(start, step)
                n = chunk.num_rows
                if n == 0:
                    continue
                qm = _vectors_of(chunk, "_v", dim)
                s = qm @ item_mat.T if len(item_ids) else np.zeros((n, 0))
                excl = chunk.column("_excl")
                if excl.null_count < n:
                    if position is None:
                        position = {v: i for i, v in enumerate(item_ids)}
                    for r, row in enumerate(excl.to_pylist()):
                        if row:
                            s[r, [position[x] for x in row if x in position]] = -np.inf
                idx, valid = top_k_rows(s, k)
                yield ranked_batch(chunk, key_cols, arrow_ids, idx, np.take_along_axis(s, idx, axis=1), valid)

    return q.mapInArrow(score, schema)


def length_cuts(items: DataFrame, blocks: int) -> list[float]:
    """Greatest vector length of each block when items are cut into about equal blocks, the longest vectors first."""
    if blocks == 1:
        return [math.inf]
    shares = [1 - b / blocks for b in range(1, blocks)]
    return [math.inf, *items.select(_length("_v").alias("_l")).approxQuantile("_l", shares, 0.1 / blocks)]


def _length(vector: str) -> F.Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))


def reachable_blocks(queries: DataFrame, cuts: list[float], k: int) -> DataFrame:
    """Add ``_ib``: one row for each further block that may hold an item better than the query's k-th so far.

    No inner product exceeds the product of both lengths.  ``_found`` and ``_least`` are the number of items that
    the first block gave the query and the least of their scores.
    """
    limits = F.array(*[F.lit(c) for c in cuts])
    reach = F.filter(F.sequence(F.lit(1), F.lit(len(cuts) - 1)), lambda b: (F.coalesce("_found", F.lit(0)) < k) | (
        _length("_v") * F.get(limits, b) * (1 + 1e-9) + 1e-12 >= F.col("_least")))
    return queries.withColumn("_ib", F.explode(reach)).drop("_found", "_least")


def score_block(queries: pd.DataFrame, items: pd.DataFrame, key_cols: list[str], k: int) -> pd.DataFrame:
    """The k best of ``items`` for each of ``queries``, both small enough for one task; vectors are in ``_v``.

    A query's ``_excl`` lists item ids it must not get, or is null.
    """
    if len(queries) == 0 or len(items) == 0:
        return pd.DataFrame({c: pd.Series(dtype=object) for c in (*key_cols, "rank", "item_id", "score")})
    items = items.sort_values("item_id", kind="stable").reset_index(drop=True)
    ids = items["item_id"].to_numpy(dtype=object)
    mat = _matrix(items["_v"].tolist())
    out = []
    step = query_chunk(len(ids))
    for start in range(0, len(queries), step):
        chunk = queries.iloc[start:start + step]
        s = _matrix(chunk["_v"].tolist()) @ mat.T
        for r, excl in enumerate(chunk["_excl"].tolist()):
            if excl is not None and len(excl):
                s[r, np.isin(ids, np.asarray(list(excl), dtype=object))] = -np.inf
        out.append(_emit(chunk[key_cols].reset_index(drop=True), s, ids, k))
    return pd.concat(out, ignore_index=True)


def _blocked_top_k(q: DataFrame, it: DataFrame, k: int, key_cols: list[str], schema: T.StructType,
                   n_items: int, item_block_rows: int, query_block_rows: int) -> DataFrame:
    """Score every query with the longest vectors first, and with further blocks only while they can change its list."""
    n_queries = q.count()
    nq = max(1, math.ceil(n_queries / query_block_rows))
    cuts = length_cuts(it, max(1, math.ceil(n_items / item_block_rows)))
    queries = q.withColumn("_qb", F.pmod(F.xxhash64(*key_cols), F.lit(nq)))
    longer = F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c >= F.col("_l"))
    items = it.withColumn("_l", _length("_v")).withColumn("_ib", F.greatest(F.size(longer) - 1, F.lit(0))).drop("_l")

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return score_block(left, right, key_cols, k)

    def best(asked: DataFrame) -> DataFrame:
        wanted = asked.select(F.col("_qb").alias("_for"), "_ib").distinct()  # items go only where a query asks for them
        return asked.groupBy("_qb", "_ib").cogroup(items.join(wanted, "_ib").groupBy("_for", "_ib")).applyInPandas(score, schema)

    partial = materialize(best(queries.withColumn("_ib", F.lit(0))))
    if len(cuts) > 1:
        so_far = partial.groupBy(*key_cols).agg(F.count("*").alias("_found"), F.min("score").alias("_least"))
        partial = partial.unionByName(best(reachable_blocks(queries.join(so_far, key_cols, "left"), cuts, k)))
    w = Window.partitionBy(*key_cols).orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = partial.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return ranked.select(*key_cols, (F.col("_r") - 1).cast("int").alias("rank"), "item_id", "score")


# --- Tables of the exported id-only model -----------------------------------------

OOV_USER = 0


def user_queries(user_vectors: DataFrame) -> DataFrame:
    """Query vectors of known users (the out-of-vocabulary row 0 left out)."""
    return user_vectors.where(F.col("user_id") != OOV_USER).select("user_id", "vector")


def item_table(item_vectors: DataFrame) -> DataFrame:
    """Candidate vectors keyed by ``item_id`` (the GTIN)."""
    return item_vectors.select(F.col("gtin").alias("item_id"), "vector")


def recommend_for_users(user_vectors: DataFrame, item_vectors: DataFrame, k: int = 1000, **kw) -> DataFrame:
    """Exact top-k of the whole catalogue for every user with a vector."""
    return exact_top_k(user_queries(user_vectors), item_table(item_vectors), k, ["user_id"], **kw)


def recommend_excluding(user_vectors: DataFrame, item_vectors: DataFrame, exclusions: DataFrame,
                        k: int = 10, **kw) -> DataFrame:
    """Top-k per user without the items listed for that user in ``exclusions`` (``user_id, item_id``)."""
    return exact_top_k(user_queries(user_vectors), item_table(item_vectors), k, ["user_id"],
                       exclusions=exclusions.select("user_id", "item_id"), **kw)


def recommend_cold_start(users: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, k: int = 10,
                         popular: DataFrame | None = None,
                         search: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Lists for every user of ``users``: own vector, else the shared out-of-vocabulary list.

    ``search`` answers ``user_id, vector`` rows with ``user_id, rank, item_id, score``; by
    default it ranks all of ``item_vectors``.

    With ``popular`` (``rank, item_id``), users without a vector get that list
    instead (score null).  The shared list is k rows, computed once and
    broadcast to the users that need it.
    """
    ids = users.select("user_id").distinct()
    known = user_vectors.select("user_id", "vector").join(ids, "user_id", "left_semi")
    search = search or (lambda queries: exact_top_k(queries, item_table(item_vectors), k, ["user_id"]))
    own = search(known).withColumn("source", F.lit("model"))
    unknown = ids.join(user_vectors.select("user_id"), "user_id", "left_anti")
    if popular is not None:
        shared = popular.where(F.col("rank") < k).select("rank", "item_id", F.lit(None).cast("double").alias("score"),
                                                         F.lit("popular").alias("source"))
    else:
        oov = user_vectors.where(F.col("user_id") == OOV_USER).select("user_id", "vector")
        shared = search(oov).select("rank", "item_id", "score", F.lit("oov").alias("source"))
    slots = (unknown.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("rank"))
             .withColumn("rank", F.col("rank").cast("int")))
    fallback = slots.join(F.broadcast(shared), "rank")
    return own.unionByName(fallback.select("user_id", "rank", "item_id", "score", "source"))


# Reference SQL (DuckDB): every user's top 1,000 items by inner product, ties by item id.
RECOMMEND_FOR_USERS_SQL = """
    WITH s AS (
      SELECT u.user_id, i.gtin AS item_id,
             list_dot_product(CAST(u.vector AS DOUBLE[]), CAST(i.vector AS DOUBLE[])) AS score
      FROM user_vectors u, item_vectors i WHERE u.user_id != 0)
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) - 1 AS INTEGER) AS rank,
           item_id, score
    FROM s QUALIFY rank < 1000
"""


def _train_sql() -> str:
    from basketflow.operators.splits import TRAIN_SPLIT_SQL
    return TRAIN_SPLIT_SQL


# Reference SQL (DuckDB): top 10 per user without the user's training items.
RECOMMEND_EXCLUDING_PURCHASED_SQL = f"""
    WITH t AS ({_train_sql()}),
    s AS (
      SELECT u.user_id, i.gtin AS item_id,
             list_dot_product(CAST(u.vector AS DOUBLE[]), CAST(i.vector AS DOUBLE[])) AS score
      FROM user_vectors u, item_vectors i WHERE u.user_id != 0
        AND NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = u.user_id AND t.item_id = i.gtin))
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) - 1 AS INTEGER) AS rank,
           item_id, score
    FROM s QUALIFY rank < 10
"""

# Reference SQL (DuckDB): top 10 for every dim_user customer, unknown ones on the shared vector of user 0.
RECOMMEND_COLD_START_SQL = """
    WITH users AS (SELECT DISTINCT user_id FROM dim_user),
    uv AS (SELECT u.user_id, coalesce(v.vector, (SELECT vector FROM user_vectors WHERE user_id = 0)) AS vector,
                  CASE WHEN v.user_id IS NULL THEN 'oov' ELSE 'model' END AS source
           FROM users u LEFT JOIN user_vectors v USING (user_id)),
    s AS (SELECT uv.user_id, uv.source, i.gtin AS item_id,
                 list_dot_product(CAST(uv.vector AS DOUBLE[]), CAST(i.vector AS DOUBLE[])) AS score
          FROM uv, item_vectors i)
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) - 1 AS INTEGER) AS rank,
           item_id, score, source
    FROM s QUALIFY rank < 10
"""
