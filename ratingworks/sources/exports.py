"""Readers for the raw CSV exports stored as files.

``scan_ratings`` and ``scan_items`` read folders of export files (any Hadoop
URI), number their lines, drop header lines wherever they occur and parse the
rest with the same rules as the stored line tables. Lines that cannot be
parsed are returned by the matching ``*_rejects`` readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingworks.operators import ingest
from ratingworks.sources.files import read_text_lines, write_csv


def scan_ratings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` from ``userId,movieId,rating,timestamp`` files."""
    return ingest.parse_rating_lines(read_text_lines(spark, path)).select(
        "user_id", "movie_id", "rating", "rated_at"
    )


def scan_rating_rejects(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return ingest.rating_line_rejects(read_text_lines(spark, path))


def scan_items(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``movie_id, title, genres`` from ``movieId,title,genres`` files with CSV quoting."""
    return ingest.parse_movie_lines(read_text_lines(spark, path)).select("movie_id", "title", "genres")


def scan_item_rejects(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return ingest.movie_line_rejects(read_text_lines(spark, path))


def write_metrics(sweep: DataFrame, path: str) -> None:
    """Save a sweep table as CSV with a header; every parameter is a column."""
    write_csv(sweep, path)
