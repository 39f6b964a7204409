"""Scratch folders come from the session's checkpoint directory, one fresh folder per run."""

from __future__ import annotations

from ratingworks.session import checkpoint_root, new_run_folder


def test_run_folders_live_under_the_checkpoint_directory(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert configured.rstrip("/").split(":")[-1] in root
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
