"""Command line: ``python -m basketflow.cli train --train GLOB --validation GLOB --model-dir DIR``.

Fits the id-only two-tower model from CSV shards (``user_id,item_id`` with a
header) and writes towers, an exact and an approximate index, and the
per-epoch history under the model folder.
"""

from __future__ import annotations

import argparse

from basketflow.operators.optimizers import STATE_SLOTS, Optimizer
from basketflow.operators.training import TowerConfig
from basketflow.session import build_session


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="basketflow.cli")
    sub = p.add_subparsers(dest="command", required=True)
    t = sub.add_parser("train", help="fit the id-only two-tower model from CSV shards")
    t.add_argument("--train", required=True, help="file pattern of training CSV shards")
    t.add_argument("--validation", required=True, help="file pattern of validation CSV shards")
    t.add_argument("--model-dir", required=True)
    t.add_argument("--dimension", type=int, default=128)
    t.add_argument("--optimizer", default="adam", choices=sorted(STATE_SLOTS))
    t.add_argument("--learning-rate", type=float, default=0.001)
    t.add_argument("--batch-size", type=int, default=1024)
    t.add_argument("--epochs", type=int, default=1)
    t.add_argument("--max-steps", type=int, default=None, help="cap on batches per epoch (off by default)")
    t.add_argument("--patience", type=int, default=5)
    t.add_argument("--master", default=None)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    from basketflow.plans.training import train_from_csv

    spark = build_session(args.master)
    cfg = TowerConfig(kind="ids", dim=args.dimension, optimizer=Optimizer(args.optimizer, args.learning_rate),
                      batch_size=args.batch_size, epochs=args.epochs, max_steps=args.max_steps,
                      patience=args.patience)
    history = train_from_csv(spark, args.train, args.validation, args.model_dir, cfg)
    for row in history.orderBy("epoch", "metric").collect():
        print(f"epoch {row['epoch']} {row['metric']} {row['value']:.6f}")


if __name__ == "__main__":
    main()
