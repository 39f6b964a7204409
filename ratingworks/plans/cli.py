"""Command-line entry for the standard tuning experiments.

Examples::

    spark-submit --py-files ratingworks.zip ratingworks/plans/cli.py grid \\
        --input hdfs:///exports/ratings/ --out hdfs:///experiments/grid-1

    python -m ratingworks.plans.cli convergence \\
        --input /data/rating_lines.parquet --input-format lines-parquet --out /tmp/conv

``--input`` is either a folder of raw CSV export files (``csv``, the default)
or a stored lines table ``(file, line_no, value)`` (``lines-parquet``). The
sweep table is written to ``OUT/sweep``. Rerunning the same command resumes
and skips cells already written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ratingworks.operators.sweeps import (
    CONVERGENCE_ITERS,
    CONVERGENCE_RANK,
    CONVERGENCE_REG_PARAM,
    GRID_MAX_ITER,
    GRID_RANKS,
    GRID_REG_PARAMS,
)
from ratingworks.plans.experiments import hyperparameter_grid_search_job, iteration_convergence_job
from ratingworks.sources.exports import write_metrics
from ratingworks.sources.files import read_text_lines
from ratingworks.sources.tables import LINES_SCHEMA, conform


def _ints(text: str) -> list[int]:
    return [int(x) for x in text.split(",") if x.strip()]


def _floats(text: str) -> list[float]:
    return [float(x) for x in text.split(",") if x.strip()]


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ratingworks", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("grid", "convergence"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, nargs="+", help="export files or folders")
        s.add_argument("--input-format", choices=["csv", "lines-parquet"], default="csv")
        s.add_argument("--out", required=True, help="output folder (shared storage)")
        s.add_argument("--metrics-csv", help="new folder for the sweep table as CSV")
        s.add_argument("--seed", type=int, default=5)
        s.add_argument("--num-blocks", type=int, default=None, help="ALS blocks (default: one per million training ratings)")
        s.add_argument("--parallelism", type=int, default=8, help="fits in flight at once")
    g = sub.choices["grid"]
    g.add_argument("--ranks", type=_ints, default=list(GRID_RANKS))
    g.add_argument("--reg-params", type=_floats, default=list(GRID_REG_PARAMS))
    g.add_argument("--max-iter", type=int, default=GRID_MAX_ITER)
    c = sub.choices["convergence"]
    c.add_argument("--iterations", type=_ints, default=list(CONVERGENCE_ITERS))
    c.add_argument("--rank", type=int, default=CONVERGENCE_RANK)
    c.add_argument("--reg-param", type=float, default=CONVERGENCE_REG_PARAM)
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"ratingworks-{args.job}").getOrCreate()
    if args.input_format == "csv":
        lines = read_text_lines(spark, args.input)
    else:
        lines = conform(spark.read.parquet(*args.input), LINES_SCHEMA)
    common = dict(seed=args.seed, num_blocks=args.num_blocks, parallelism=args.parallelism)
    if args.job == "grid":
        sweep = hyperparameter_grid_search_job(
            spark, lines, args.out, args.ranks, args.reg_params, args.max_iter, **common
        )
    else:
        sweep = iteration_convergence_job(
            spark, lines, args.out, args.iterations, args.rank, args.reg_param, **common
        )
    if args.metrics_csv:
        write_metrics(sweep, args.metrics_csv)
    sweep.orderBy("rank", "reg_param", "max_iter").show(200, truncate=False)


if __name__ == "__main__":
    main()
