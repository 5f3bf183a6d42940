"""Text-pair matcher: one shared encoder scores two menu item names by a dot product.

Encoder: token embeddings (64 values), pooled over the name's tokens by a sum
(or a masked mean; either way word order is ignored), then a 64-unit layer
with ReLU.  ``logit = h_a . h_b +
bias`` is trained with binary cross-entropy.

All weights are bounded by the vocabulary size, so they are broadcast.  Each
epoch the pairs are hashed into shards; every shard runs its mini-batches in
``applyInArrow`` from the same starting weights, and Spark averages the shards'
weights (parameter mixing).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.operators.optimizers import Optimizer
from basketflow.session import materialize, ship_package, spread

PARAM_NAMES = ("E", "W", "b", "bias")


@dataclass(frozen=True)
class MatcherConfig:
    dim: int = 64
    optimizer: Optimizer = field(default_factory=lambda: Optimizer("adagrad", 0.01))
    batch_size: int = 1024
    epochs: int = 2
    steps_per_epoch: int = 100
    seed: int = 42
    shard_rows: int = 1_000_000
    shards: int | None = None  # by default one per shard_rows pairs
    pooling: str = "sum"


def init_params(vocab_size: int, cfg: MatcherConfig) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(cfg.seed)
    limit = math.sqrt(6.0 / (2 * cfg.dim))
    return {"E": rng.uniform(-0.05, 0.05, size=(vocab_size, cfg.dim)),
            "W": rng.uniform(-limit, limit, size=(cfg.dim, cfg.dim)),
            "b": np.zeros(cfg.dim), "bias": np.zeros(1)}


def _pool(params, token_lists, pooling: str = "mean"):
    """Masked mean (or sum) of token embeddings per row (padding 0 ignored); also the flat index."""
    rows, toks = [], []
    for r, t in enumerate(token_lists):
        t = np.asarray(t if t is not None else [], dtype=np.int64)
        t = t[t > 0]
        rows.append(np.full(len(t), r))
        toks.append(t)
    rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    toks = np.concatenate(toks) if toks else np.zeros(0, np.int64)
    counts = np.bincount(rows, minlength=len(token_lists)).astype(np.float64)
    e = np.zeros((len(token_lists), params["E"].shape[1]))
    np.add.at(e, rows, params["E"][toks])
    if pooling == "sum":
        counts = np.ones_like(counts)
    e /= np.maximum(counts, 1.0)[:, None]
    return e, rows, toks, counts


def encode(params, token_lists, pooling: str = "mean"):
    e, rows, toks, counts = _pool(params, token_lists, pooling)
    z = e @ params["W"] + params["b"]
    return np.maximum(z, 0.0), (e, z, rows, toks, counts)


def logits(params, tokens_a, tokens_b, pooling: str = "mean") -> np.ndarray:
    ha, _ = encode(params, tokens_a, pooling)
    hb, _ = encode(params, tokens_b, pooling)
    return (ha * hb).sum(axis=1) + params["bias"][0]


def step_grads(params, tokens_a, tokens_b, y, pooling: str = "mean"):
    """Mean binary cross-entropy of a batch and the gradients of every weight."""
    ha, ca = encode(params, tokens_a, pooling)
    hb, cb = encode(params, tokens_b, pooling)
    s = (ha * hb).sum(axis=1) + params["bias"][0]
    loss = float(np.mean(np.maximum(s, 0) - y * s + np.log1p(np.exp(-np.abs(s)))))
    ds = (1.0 / (1.0 + np.exp(-s)) - y) / len(y)
    grads = {"E": np.zeros_like(params["E"]), "W": np.zeros_like(params["W"]), "b": np.zeros_like(params["b"]),
             "bias": np.array([ds.sum()])}
    for h_self, h_other, cache in ((ha, hb, ca), (hb, ha, cb)):
        e, z, rows, toks, counts = cache
        dz = (ds[:, None] * h_other) * (z > 0)
        grads["W"] += e.T @ dz
        grads["b"] += dz.sum(axis=0)
        de = (dz @ params["W"].T) / np.maximum(counts, 1.0)[:, None]
        np.add.at(grads["E"], toks, de[rows])
    return loss, grads


def train_rows(params, state, cfg: MatcherConfig, pdf: pd.DataFrame, step0: int):
    """Run ``steps_per_epoch`` batches over the rows (cycling through them in the given order)."""
    params = {k: v.copy() for k, v in params.items()}
    state = {k: v.copy() for k, v in state.items()}
    n = len(pdf)
    total, step = 0.0, step0
    if n == 0:
        return params, state, 0.0, 0
    a, b, y = pdf["tokens_a"].tolist(), pdf["tokens_b"].tolist(), pdf["target"].to_numpy(dtype=np.float64)
    for k in range(cfg.steps_per_epoch):
        idx = (np.arange(cfg.batch_size) + k * cfg.batch_size) % n
        idx = idx[: min(cfg.batch_size, n)]
        loss, grads = step_grads(params, [a[i] for i in idx], [b[i] for i in idx], y[idx], cfg.pooling)
        total += loss
        step += 1
        touched = np.flatnonzero(np.any(grads["E"] != 0, axis=1))
        w, s = cfg.optimizer.apply(params["E"][touched], grads["E"][touched], state["E"][:, touched], step)
        params["E"][touched], state["E"][:, touched] = w, s
        for name in ("W", "b", "bias"):
            params[name], state[name] = cfg.optimizer.apply(params[name], grads[name], state[name], step)
    return params, state, total, cfg.steps_per_epoch


def _shard_runner(ctx):
    """The per-shard training function of one epoch; ``values`` are a table's weights and then its optimizer state."""
    def run(pairs: pa.Table) -> pa.Table:
        p, s, c, s0 = ctx.value
        # The steps of an epoch reach no further pairs, so the others need not become Python objects.
        reached = np.argsort(pairs.column("ord").to_numpy(), kind="stable")[:c.steps_per_epoch * c.batch_size]
        pdf = pairs.select(["tokens_a", "tokens_b", "target"]).take(pa.array(reached)).to_pandas()
        p2, st2, loss, steps = train_rows(p, s, c, pdf, s0)
        values = [np.concatenate([p2[n].reshape(-1), st2[n].reshape(-1)]) for n in PARAM_NAMES]
        return pa.table({"name": [*PARAM_NAMES, "loss"], "values": [*values, np.array([loss / max(1, steps)])]})
    return run


def fit_matcher(pairs: DataFrame, vocab_size: int, cfg: MatcherConfig = MatcherConfig()):
    """Fit on rows ``tokens_a, tokens_b, target``; returns (weights, per-epoch mean loss)."""
    spark = pairs.sparkSession
    ship_package(spark)
    ex = materialize(pairs.select("tokens_a", "tokens_b", "target").withColumn("_rid", F.monotonically_increasing_id()))
    shards = cfg.shards or max(1, math.ceil(ex.count() / cfg.shard_rows))
    params = init_params(vocab_size, cfg)
    state = {k: cfg.optimizer.init_state(v.shape) for k, v in params.items()}
    history, step0 = [], 0
    for epoch in range(cfg.epochs):
        ctx = spark.sparkContext.broadcast((params, state, cfg, step0))
        sharded = ex.select("tokens_a", "tokens_b", "target",
                            F.pmod(F.xxhash64(F.lit(cfg.seed), F.lit(epoch), "_rid"), F.lit(shards)).alias("shard"),
                            F.xxhash64(F.lit(cfg.seed + 1), F.lit(epoch), "_rid").alias("ord"))
        out = sharded.groupBy("shard").applyInArrow(_shard_runner(ctx), "name string, values array<double>")
        merged = {r["name"]: r["mean"].toArray() for r in  # one row per weight table
                  out.groupBy("name").agg(Summarizer.mean(array_to_vector("values")).alias("mean")).collect()}
        for n in PARAM_NAMES if merged else ():
            size = params[n].size
            params[n], state[n] = (part.reshape(old[n].shape) for part, old in (
                (merged[n][:size], params), (merged[n][size:], state)))
        history.append((epoch, float(merged["loss"][0]) if merged else math.nan))
        step0 += cfg.steps_per_epoch
    return params, history


def score_pairs(pairs: DataFrame, params: dict, key_cols: list[str], pooling: str = "mean") -> DataFrame:
    """Add ``logit`` to rows with ``tokens_a, tokens_b`` using broadcast weights."""
    spark = pairs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(params)
    schema = pairs.select(*key_cols).schema.add("logit", T.DoubleType())

    def score(batches):
        p = shared.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            out = pdf[key_cols].copy()
            out["logit"] = logits(p, pdf["tokens_a"].tolist(), pdf["tokens_b"].tolist(), pooling)
            yield out

    return spread(pairs.select(*key_cols, "tokens_a", "tokens_b")).mapInPandas(score, schema)


def encode_names(names: DataFrame, params: dict, key_cols: list[str], pooling: str = "sum") -> DataFrame:
    """``key_cols, vector`` for rows with ``tokens``; the inner product of two vectors plus the bias is their logit."""
    spark = names.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(params)

    def run(batches):
        for pdf in batches:
            out = pdf[key_cols].copy()
            out["vector"] = list(encode(shared.value, pdf["tokens"].tolist(), pooling)[0])
            yield out

    return names.select(*key_cols, "tokens").mapInPandas(
        run, names.select(*key_cols).schema.add("vector", T.ArrayType(T.DoubleType())))


def save_matcher(weights: dict, vocab: DataFrame, path: str) -> None:
    """Write the encoder weights and its vocabulary under ``path``."""
    spark = vocab.sparkSession
    rows = [(name, list(weights[name].shape), weights[name].reshape(-1).tolist()) for name in PARAM_NAMES]
    spark.createDataFrame(rows, "name string, shape array<int>, values array<double>") \
        .write.mode("errorifexists").parquet(f"{path}/weights")
    vocab.write.mode("errorifexists").parquet(f"{path}/vocabulary")


def load_matcher(spark, path: str) -> tuple[dict, DataFrame]:
    """Encoder weights (small, on the driver) and vocabulary saved by :func:`save_matcher`."""
    weights = {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(r["shape"])
               for r in spark.read.parquet(f"{path}/weights").collect()}
    return weights, spark.read.parquet(f"{path}/vocabulary")
