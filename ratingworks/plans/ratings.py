"""Plans over the ratings log: cleaning, quarantine, split and the mean baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingworks.operators import cleaning, evaluation, splitting
from ratingworks.plans import common
from ratingworks.session import new_run_folder


def clean_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned ratings and the quarantine of invalid rows; return the cleaned table.

    The cleaned table is the input of every model job. Writing it once and
    reading it back means later stages restart from storage rather than
    recomputing the de-duplication.
    """
    out = out_dir or new_run_folder(spark, "clean_ratings")
    raw = common.ratings(spark, data_dir)
    cleaning.clean_ratings(raw).write.mode("errorifexists").parquet(f"{out}/ratings_clean")
    cleaning.ratings_quarantine(raw).write.mode("errorifexists").parquet(f"{out}/ratings_quarantine")
    return spark.read.parquet(f"{out}/ratings_clean")


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cannot train a model, unchanged, with its first failing reason."""
    return cleaning.ratings_quarantine(common.ratings(spark, data_dir))


def rerating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once (distinct valid rows), with first and last rating."""
    return cleaning.rerating_history(common.ratings(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the split as a table partitioned by ``split`` and return it.

    Readers of one split then prune to its partition folder.
    """
    out = out_dir or new_run_folder(spark, "split_ratings")
    common.split(spark, data_dir).write.mode("errorifexists").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("user_id", "movie_id", "rating", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, users, movies, mean rating and held-out rows cold in train."""
    return splitting.split_summary(common.split_stored(spark, data_dir))


def user_cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first rating: new users, their held-out rows, and those a model can score."""
    return splitting.user_cold_start_report(common.ratings(spark, data_dir), common.split_stored(spark, data_dir))


def prediction_pairs(spark: SparkSession, data_dir: str, which: str = "validation") -> DataFrame:
    """The (user, movie) pairs of one held-out split, label removed."""
    return splitting.prediction_pairs(common.split(spark, data_dir), which)


def join_actuals_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows joined with their movie's training-mean prediction."""
    return evaluation.join_actuals_item_mean(common.split_stored(spark, data_dir))


def item_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of predicting each movie's training mean."""
    return evaluation.item_mean_baseline_rmse(common.split(spark, data_dir))


def global_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test RMSE of predicting the single training mean."""
    return evaluation.global_mean_baseline_rmse(common.split_stored(spark, data_dir))
