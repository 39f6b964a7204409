"""Jobs that were stopped half way recover when they are started again."""

from __future__ import annotations

import threading
import time

from ratingworks.operators.factorization import AlsParams, als_estimator, default_blocks
from ratingworks.plans import fit_log
from ratingworks.session import new_run_folder


def leave_unfinished(spark, folder, with_files=False):
    """A folder as a stopped write leaves it: only ``_temporary``, or files without ``_SUCCESS``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if with_files:
        spark.range(3).write.parquet(folder)
        fs.delete(fs_path(f"{folder}/_SUCCESS"), False)
    else:
        fs.mkdirs(fs_path(f"{folder}/_temporary/0"))


def test_the_run_table_passes_over_an_unfinished_version(spark, tiny_dir):
    out = new_run_folder(spark, "runs")
    first = fit_log.sweep_latest_per_cell(spark, tiny_dir, out).count()
    leave_unfinished(spark, f"{out}/version=1", with_files=True)
    assert fit_log.sweep_latest_per_cell(spark, tiny_dir, out).count() == first
    assert fit_log.sweep_latest_per_cell(spark, tiny_dir, out).count() == first


def test_block_pairs_stay_below_a_million():
    for power in range(6, 13):
        assert default_blocks(10**power) ** 2 <= 10**6


def test_item_blocks_do_not_follow_the_ratings(spark):
    """Each item block gets its own copy of the vectors of its users, in every iteration."""
    fits = [als_estimator(AlsParams(), default_blocks(n)) for n in (10**5, 3 * 10**6, 3 * 10**7)]
    assert [f.getNumItemBlocks() for f in fits] == [2, 2, 2]
    assert [f.getNumUserBlocks() for f in fits] == [2, 8, 8]
    # Shuffle files of a large fit don't pile up over its iterations.
    assert [f.getCheckpointInterval() for f in fits] == [10, 3, 3]
