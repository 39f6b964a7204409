"""Declared schemas of the stored tables and a typed reader.

Every table lives as ``{data_dir}/{name}.parquet``. Reading through
:func:`read_table` projects and casts to the declared schema, so later
operators can rely on column types while Catalyst still prunes unused columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

MOVIES_SCHEMA = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

LINES_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

FIT_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("experiment_id", LongType()),
        StructField("rank", IntegerType()),
        StructField("reg_param", DoubleType()),
        StructField("max_iter", IntegerType()),
        StructField("seed", LongType()),
        StructField("rmse", DoubleType()),
        StructField("n_scored", LongType()),
        StructField("n_dropped", LongType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
    ]
)

SCORE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("requested_at", TimestampType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "fit_runs": FIT_RUNS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``, casting each column to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared column types."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])
