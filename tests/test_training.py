"""Retrieval loss, gradients of the towers and the pair matcher, and a planted fit."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from basketflow.operators import pair_matcher


def _numeric_grad(f, x, eps=1e-5):
    g = np.zeros_like(x)
    it = np.nditer(x, flags=["multi_index"])
    for _ in it:
        i = it.multi_index
        old = x[i]
        x[i] = old + eps
        up = f()
        x[i] = old - eps
        down = f()
        x[i] = old
        g[i] = (up - down) / (2 * eps)
    return g


@pytest.mark.parametrize("pooling", ["sum", "mean"])
def test_matcher_gradients(pooling):
    cfg = pair_matcher.MatcherConfig(dim=4)
    params = pair_matcher.init_params(6, cfg)
    params["b"] = np.full(4, 0.3)
    a = [[2, 3], [4], [], [5, 2, 2]]
    b = [[3], [4, 5], [2], [1]]
    y = np.array([1.0, 0.0, 1.0, 0.0])
    _, grads = pair_matcher.step_grads(params, a, b, y, pooling)

    def loss():
        s = pair_matcher.logits(params, a, b, pooling)
        return float(np.mean(np.maximum(s, 0) - y * s + np.log1p(np.exp(-np.abs(s)))))

    for name in pair_matcher.PARAM_NAMES:
        assert np.allclose(grads[name], _numeric_grad(loss, params[name]), atol=1e-6), name


def test_matcher_keeps_only_the_pairs_of_its_steps(monkeypatch):
    """An epoch turns only those pairs into Python objects that its batches reach, in their drawn order."""
    import pyarrow as pa

    cfg = pair_matcher.MatcherConfig(dim=4, batch_size=2, steps_per_epoch=3)
    params = pair_matcher.init_params(50, cfg)
    state = {k: cfg.optimizer.init_state(v.shape) for k, v in params.items()}
    pairs = pd.DataFrame({"tokens_a": [[j] for j in range(2, 42)], "tokens_b": [[2]] * 40, "target": [0, 1] * 20,
                          "ord": [*range(40, 0, -1)]})
    held, train = [], pair_matcher.train_rows
    monkeypatch.setattr(pair_matcher, "train_rows", lambda p, s, c, pdf, step: held.append(len(pdf)) or train(p, s, c, pdf, step))
    shared = type("Shared", (), {"value": (params, state, cfg, 0)})
    out = {r["name"]: r["values"] for r in pair_matcher._shard_runner(shared)(pa.Table.from_pandas(pairs)).to_pylist()}
    assert held == [6]
    whole = train(params, state, cfg, pairs.sort_values("ord"), 0)
    assert np.allclose(out["E"][:200], whole[0]["E"].reshape(-1)) and np.isclose(out["loss"][0], whole[2] / 3)


def test_trainer_rejects_mismatched_inputs(spark, scratch):
    import os
    import uuid

    from basketflow.plans.training import check_same_columns

    root = os.path.join(scratch, "csv-" + uuid.uuid4().hex)
    spark.createDataFrame([(1, "0001")], "user_id bigint, item_id string").write.option("header", True).csv(root + "/a")
    spark.createDataFrame([(1, "0001")], "user bigint, item_id string").write.option("header", True).csv(root + "/b")
    check_same_columns(spark, root + "/a/*.csv", root + "/a/*.csv")
    with pytest.raises(ValueError):
        check_same_columns(spark, root + "/a/*.csv", root + "/b/*.csv")


def test_matcher_save_and_load(spark, scratch):
    import os
    import uuid

    cfg = pair_matcher.MatcherConfig(dim=4)
    weights = pair_matcher.init_params(5, cfg)
    vocab = spark.createDataFrame([(0, "", None), (1, "[UNK]", None), (2, "pizza", 3)],
                                  "idx bigint, token string, count bigint")
    path = os.path.join(scratch, "matcher-" + uuid.uuid4().hex)
    pair_matcher.save_matcher(weights, vocab, path)
    back, v = pair_matcher.load_matcher(spark, path)
    assert all(np.array_equal(back[n], weights[n]) for n in pair_matcher.PARAM_NAMES) and v.count() == 3


def test_command_line_trainer(spark, scratch, capsys):
    """The packaged trainer reads CSV shards by pattern and writes towers, both indexes and history."""
    import os
    import uuid

    from basketflow import cli

    root = os.path.join(scratch, "cli-" + uuid.uuid4().hex)
    # Made-up interactions for the test; item codes keep their leading zeros.
    rows = [(u, f"{(u * 7 + j) % 40:014d}") for u in range(60) for j in range(4)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id string")
    df.where("user_id < 50").write.option("header", True).option("maxRecordsPerFile", 50).csv(root + "/train")
    df.where("user_id >= 50").write.option("header", True).csv(root + "/validation")
    model = root + "/model"
    cli.main(["train", "--train", root + "/train/*.csv", "--validation", root + "/validation/*.csv",
              "--model-dir", model, "--dimension", "8", "--optimizer", "adagrad", "--learning-rate", "0.1",
              "--batch-size", "32", "--epochs", "2"])
    out = capsys.readouterr().out
    assert "epoch 0 loss" in out and "epoch 1 val_loss" in out
    for part in ("towers", "index_exact", "index_approx", "history"):
        assert os.path.isdir(os.path.join(model, part))
    items = spark.read.parquet(model + "/index_exact")
    assert items.count() == 40 and all(len(r["item_id"]) == 14 for r in items.collect())
