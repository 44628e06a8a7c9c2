"""Run one job and store its result.

    python -m cartpulse cartpulse.plans.dashboard:top_hot_products DATA_DIR OUTPUT [--format parquet]

DATA_DIR holds the input tables as ``<name>.parquet``; the result is written to OUTPUT.
"""

from __future__ import annotations

import argparse
import importlib

from cartpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, e.g. cartpulse.plans.metrics:hot_items_batch")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)
    spark = build_session(f"cartpulse-{name}")
    job(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
