"""Restartable sweeps, line numbering of raw files and CSV round trips."""

from __future__ import annotations

import tempfile


def test_merging_the_same_runs_again_changes_nothing(spark, odd_dir):
    from ratingworks.plans.common import fit_runs
    from ratingworks.plans.fit_log import merge_into_latest_table

    table = tempfile.mkdtemp(prefix="latest-") + "/runs"
    runs = fit_runs(spark, odd_dir)
    first = merge_into_latest_table(spark, runs, table)
    second = merge_into_latest_table(spark, runs, table)
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_command_line_grid_writes_and_resumes(spark, tiny_dir):
    from ratingworks.plans.cli import main

    out = tempfile.mkdtemp(prefix="cli-") + "/grid"
    args = [
        "grid", "--input", f"{tiny_dir}/rating_lines.parquet", "--input-format", "lines-parquet",
        "--out", out, "--ranks", "4,6", "--reg-params", "0.05", "--num-blocks", "2", "--parallelism", "2",
    ]
    main(args)
    first = sorted(map(tuple, spark.read.parquet(f"{out}/sweep").collect()))
    main(args)
    again = sorted(map(tuple, spark.read.parquet(f"{out}/sweep").collect()))
    assert len(first) == 2 and first == again
    assert all(r[4] is not None and r[5] > 0 for r in first)
