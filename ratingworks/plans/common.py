"""Loaders shared by the plans: stored tables and the cleaned, split ratings.

A plan reads the tables of one data folder (``{data_dir}/{table}.parquet``)
and derives everything else with Spark, so its work grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingworks.operators.cleaning import clean_ratings
from ratingworks.operators.splitting import split_ratings
from ratingworks.session import new_run_folder
from ratingworks.sources.tables import read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def fit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fit_runs")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical rating triples (with rated_at) of the folder's ratings log."""
    return clean_ratings(ratings(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings with their 6:2:2 split label (seed 0)."""
    return split_ratings(cleaned(spark, data_dir))


def cleaned_stored(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned ratings written once to shared storage and read back.

    Plans that use the cleaned ratings in several branches read this table, so
    the de-duplicating aggregation runs once and later stages restart from
    storage rather than from the raw log.
    """
    out = out_dir or new_run_folder(spark, "ratings_clean")
    cleaned(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def split_stored(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The split ratings written once, partitioned by ``split``, and read back.

    Readers of one split prune to its partition folder.
    """
    out = out_dir or new_run_folder(spark, "ratings_split")
    split(spark, data_dir).write.mode("errorifexists").partitionBy("split").parquet(out)
    return spark.read.parquet(out)
