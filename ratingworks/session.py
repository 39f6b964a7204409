"""Shared-storage helpers for jobs that write intermediate or output tables.

Jobs that must write (sweep tables, round trips, stream checkpoints) place their
folders under the session's checkpoint directory, which on a cluster is a shared
file system named by ``spark.checkpoint.dir``. Only a local-mode session without
one gets a private temporary folder, so nothing on a cluster ever lands on one
machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating a local one if needed.

    The directory comes from ``SparkContext.getCheckpointDir()`` (set from
    ``spark.checkpoint.dir`` at start-up or by ``setCheckpointDir``). A
    local-mode session that has none gets a fresh temporary directory; a cluster
    session without one is an error, since a machine-local folder would be
    invisible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingworks-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks that no live result needs.

    Spark does so once the driver's garbage collector has seen that they are unused, which on a
    roomy driver can take longer than a whole series of fits.
    """
    spark._jvm.System.gc()


def matching_files(spark: SparkSession, pattern: str) -> list:
    """What a path or glob pattern matches, in any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Whether a path or glob pattern matches anything."""
    return bool(matching_files(spark, pattern))


def is_file(spark: SparkSession, path: str) -> bool:
    found = matching_files(spark, path)
    return len(found) == 1 and found[0].isFile()


def finished_or_free(spark: SparkSession, path: str) -> tuple[str, bool]:
    """The finished table at ``path`` or one of its later attempts, else a free path.

    A write that was stopped leaves a folder without ``_SUCCESS``. Such a folder is neither
    read nor removed: the table is written again beside it as ``path-2``, ``path-3`` and so on.
    """
    attempt, candidate = 1, path
    while has_files(spark, candidate):
        if has_files(spark, f"{candidate}/_SUCCESS"):
            return candidate, True
        attempt += 1
        candidate = f"{path}-{attempt}"
    return candidate, False
