"""Plans over the log of model fits: the tables behind every tuning chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingworks.operators import sweeps
from ratingworks.plans import common
from ratingworks.session import has_files, new_run_folder


def sweep_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sweep cell: runs, failures and the best valid rmse with its scored counts."""
    return sweeps.sweep_cells(common.fit_runs(spark, data_dir))


def merge_into_latest_table(spark: SparkSession, runs: DataFrame, table_dir: str) -> DataFrame:
    """Upsert runs into the per-cell table under ``table_dir``; returns the new version.

    Each merge writes a new numbered version and never rewrites the one it
    reads. Merging runs that are already in the table gives an identical version.
    """
    latest, nxt = None, 0
    while has_files(spark, f"{table_dir}/version={nxt}"):
        # A stopped write leaves a version without _SUCCESS, which is passed over.
        if has_files(spark, f"{table_dir}/version={nxt}/_SUCCESS"):
            latest = nxt
        nxt += 1
    if latest is None:
        merged = sweeps.latest_per_cell(runs)
    else:
        merged = sweeps.merge_runs(spark.read.parquet(f"{table_dir}/version={latest}"), runs)
    merged.write.mode("errorifexists").parquet(f"{table_dir}/version={nxt}")
    return spark.read.parquet(f"{table_dir}/version={nxt}").select(*sweeps.LATEST_COLUMNS)


def sweep_latest_per_cell(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_folder(spark, "latest_runs")
    return merge_into_latest_table(spark, common.fit_runs(spark, data_dir), out)


def error_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and rank: the minimum valid rmse at each reg_param of the standard grid."""
    return sweeps.error_surface(common.fit_runs(spark, data_dir))


def validation_curve_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: rmse against rank at reg_param 0.05 and 10 iterations."""
    return sweeps.validation_curve_by_rank(common.fit_runs(spark, data_dir))


def validation_curve_by_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: rmse against reg_param at rank 14 and 10 iterations."""
    return sweeps.validation_curve_by_reg(common.fit_runs(spark, data_dir))


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: the best valid cell and whether it lies on the swept grid's edge."""
    return sweeps.best_params(common.fit_runs(spark, data_dir))


def convergence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """rmse against iteration count, with the change from the previous count."""
    return sweeps.convergence_curve(common.fit_runs(spark, data_dir))


def rerun_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much rmse varies between valid re-runs of the same cell."""
    return sweeps.rerun_spread(common.fit_runs(spark, data_dir))


def incomplete_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-grid cells still lacking a valid run, per experiment that touched the grid."""
    return sweeps.incomplete_experiments(common.fit_runs(spark, data_dir))


def fit_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: runs, failures, distinct cells, fitting seconds and time span."""
    return sweeps.fit_duration_stats(common.fit_runs(spark, data_dir))


def rank_monotonicity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: whether rmse falls steadily with rank at reg_param 0.05."""
    return sweeps.rank_monotonicity_check(common.fit_runs(spark, data_dir))


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per experiment: best cell, grid-edge flag, completeness and cost."""
    return sweeps.tuning_report(common.fit_runs(spark, data_dir))
