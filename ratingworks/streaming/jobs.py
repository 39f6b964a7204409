"""Structured Streaming jobs over arriving ratings and scoring requests.

Every job reads a folder of Parquet files with a declared schema, keeps its
progress and state in ``{out_dir}/checkpoint``, and can be stopped and
restarted at any point.

Sinks are idempotent:

- appends of final rows use the file sink. Its metadata log gives
  exactly-once output, and readers see only committed files;
- keyed tables that change over time (current ratings, hourly counts) are
  written by ``foreachBatch`` as a change log, one folder per batch id. A batch
  that replays after a failure rewrites only its own folder, which the job
  itself created. The current table is the latest row per key. It is merged
  every few batches, so reading it never goes through the whole log.

State lives in Spark's state store, partitioned by key across executors and
checkpointed with each batch. Use the RocksDB provider for large state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingworks.functions.columns import currency, is_valid_rating, rating_reason, utc_date, utc_hour_start
from ratingworks.operators.cleaning import CLEAN_RATINGS_SQL, DISTINCT_RATINGS_SQL, VALID_RATINGS_SQL
from ratingworks.operators.factorization import score_pairs
from ratingworks.session import has_files, is_file, matching_files
from ratingworks.sources.tables import RATINGS_SCHEMA, SCORE_REQUESTS_SCHEMA

RATING_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]

#: Batches of changed rows after which a keyed table is merged.
MERGE_EVERY = 20

#: State partitions of counts per hour. Each is read and written in every batch, however few
#: hours it holds, and rows are counted up before they get there.
HOURLY_STATE_PARTITIONS = 8


def read_stream(
    spark: SparkSession, source_dir: str, schema=RATINGS_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over ``source_dir`` with a declared schema, oldest files first.

    ``source_dir`` may also be a single stored file.
    """
    reader = spark.readStream.schema(schema)
    if is_file(spark, source_dir):
        source_dir, _, name = source_dir.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _await(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _merged_tables(spark: SparkSession, out_dir: str) -> list[int]:
    """Batches after which the table was merged; writes that were stopped don't count."""
    done = matching_files(spark, f"{out_dir}/merged/until=*/_SUCCESS")
    return [int(f.getPath().getParent().getName().partition("=")[2]) for f in done]


def _logged_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Batches in the change log. A stopped one replays before anything reads the log."""
    folders = matching_files(spark, f"{out_dir}/log/batch_id=*")
    return [int(f.getPath().getName().partition("=")[2]) for f in folders]


def _latest_per_key(
    spark: SparkSession, out_dir: str, keys: Sequence[str], schema: StructType, until: int | None = None
) -> DataFrame:
    """The table after batch ``until`` (default: the last one): for each key, its latest row.

    Reads the newest merged table that is no later, and only the batches after it.
    """
    merged = [n for n in _merged_tables(spark, out_dir) if until is None or n < until]
    start = max(merged, default=-1)
    batches = [n for n in _logged_batches(spark, out_dir) if n > start and (until is None or n <= until)]
    rows = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(start))
    if merged:
        rows = spark.read.schema(schema).parquet(f"{out_dir}/merged/until={start}").withColumn("batch_id", F.lit(start))
    if batches:
        log = spark.read.schema(schema).option("basePath", f"{out_dir}/log")
        rows = rows.unionByName(log.parquet(*[f"{out_dir}/log/batch_id={n}" for n in batches]))
    values = F.struct(*[c for c in schema.names if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("_v")).select(*keys, "_v.*")


def _keyed_table(df: DataFrame, out_dir: str, keys: Sequence[str], merge_every: int = MERGE_EVERY) -> DataFrame:
    """Run ``df`` to the end of its input and return the latest row of each key.

    Each batch's changed rows go to ``out_dir/log``. After every ``merge_every`` batches the
    table is written as a whole to ``out_dir/merged``, so reading it never goes through more
    batches than that. A replayed batch writes the same rows again, and a merged table that
    was stopped half-way isn't read until its batch has replayed.
    """
    spark = df.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/log/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0 and batch_id not in _merged_tables(spark, out_dir):
            table = _latest_per_key(spark, out_dir, keys, df.schema, until=batch_id)
            table.write.mode("overwrite").parquet(f"{out_dir}/merged/until={batch_id}")

    query = (
        df.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return _latest_per_key(spark, out_dir, keys, df.schema)


def _dedupe_key(df: DataFrame) -> DataFrame:
    """Rows with a rating key in which every NaN and both zeros compare equal."""
    rating = F.col("rating")
    norm = F.when(F.isnan(rating), F.lit(float("nan"))).otherwise(rating + F.lit(0.0))
    return df.withColumn("_rating_key", norm)


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Drop rows equal in all rating columns to an earlier row of the stream.

    State holds one key per distinct row; the job stays exact whatever the
    arrival order, at the price of keeping that state for the life of the stream.
    """
    keyed = _dedupe_key(stream)
    return keyed.dropDuplicates(["user_id", "movie_id", "_rating_key", "rated_at", "loaded_at"]).drop(
        "_rating_key"
    )


# ---------------------------------------------------------------------------
# Raw history
# ---------------------------------------------------------------------------


def stream_ingest_ratings(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct arriving row to ``out_dir/history``; invalid rows also go to
    ``out_dir/quarantine`` with their first reason. Returns the history table."""
    arriving = read_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/history/batch_id={batch_id}")

    # Repeated invalid rows all belong in the quarantine, so it reads the rows as they arrive.
    bad = arriving.withColumn("reason", rating_reason()).where(F.col("reason").isNotNull())
    quarantine = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/checkpoint-quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _await(quarantine)
    query = (
        distinct_rows(arriving).writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    if not has_files(spark, f"{out_dir}/history/*/part-*"):
        return spark.createDataFrame([], RATINGS_SCHEMA)
    return spark.read.parquet(f"{out_dir}/history").select(*RATING_COLUMNS)


# ---------------------------------------------------------------------------
# Keyed current ratings
# ---------------------------------------------------------------------------


def stream_current_ratings_upsert(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Current rating per (user, movie): a newer valid row replaces the stored one;
    an older late row or an invalid row changes nothing."""
    valid = read_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger).where(is_valid_rating())
    current = valid.groupBy("user_id", "movie_id").agg(F.max(currency()).alias("cur")).select(
        "user_id", "movie_id", F.col("cur.rating").alias("rating"), F.col("cur.rated_at").alias("rated_at")
    )
    return _keyed_table(current, out_dir, ["user_id", "movie_id"], merge_every).select(
        F.col("user_id").cast("int"), F.col("movie_id").cast("int"), "rating", "rated_at"
    )


# ---------------------------------------------------------------------------
# Counts over time
# ---------------------------------------------------------------------------


def stream_hourly_rating_counts(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Valid, dated, distinct rows per UTC hour of rating time; late rows update old hours."""
    rows = distinct_rows(read_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    counts = (
        rows.where(is_valid_rating() & F.col("rated_at").isNotNull())
        .groupBy(utc_hour_start("rated_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
    )
    return _keyed_table(counts, out_dir, ["hour_start"])


def stream_windowed_counts_watermark(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    delay: str = "1 day",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly counts finalised once the rating-time watermark (max seen - ``delay``)
    passes the hour; rows behind the watermark are discarded. Append-only output."""
    rows = read_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    counts = (
        rows.where(is_valid_rating() & F.col("rated_at").isNotNull())
        .withWatermark("rated_at", delay)
        .groupBy(F.window("rated_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        .select(F.col("window.start").alias("hour_start"), "n_ratings", "sum_rating")
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/table")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    # A stream keeps the number that holds when it first starts.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), HOURLY_STATE_PARTITIONS)))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    _await(query)
    return spark.read.schema("hour_start timestamp, n_ratings bigint, sum_rating double").parquet(
        f"{out_dir}/table"
    )


def stream_late_arrivals(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per UTC load date: rows, rows over a day late, rows without rating time, max delay."""
    rows = read_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    per_day = rows.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay_us > F.lit(86_400_000_000), F.lit(1))).alias("n_late"),
        F.count(F.when(F.col("rated_at").isNull(), F.lit(1))).alias("n_no_time"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )
    return _keyed_table(per_day, out_dir, ["load_date"])


# ---------------------------------------------------------------------------
# Per-movie running stats with re-ratings replacing old values
# ---------------------------------------------------------------------------

def stream_movie_running_stats(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-movie count and mean of current ratings.

    The stream keeps the current rating of each (user, movie) pair, never of a movie, so
    the hot movie is spread over all its raters. Reading sums the pairs up by movie.
    """
    current = stream_current_ratings_upsert(spark, source_dir, out_dir, max_files_per_trigger)
    return current.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))


# ---------------------------------------------------------------------------
# Scoring requests with a fixed model
# ---------------------------------------------------------------------------


def stream_score_requests(
    spark: SparkSession, model: ALSModel, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Score arriving requests with a fixed model, each request_id written once.

    Requests without a movie or with a cold user or movie give no row.
    """
    reqs = read_stream(spark, source_dir, SCORE_REQUESTS_SCHEMA, max_files_per_trigger)
    pairs = reqs.dropDuplicates(["request_id"]).where(F.col("movie_id").isNotNull())
    scored = score_pairs(model, pairs).select("request_id", "user_id", "movie_id", "prediction")
    query = (
        scored.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/predictions")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return spark.read.schema(
        "request_id bigint, user_id bigint, movie_id bigint, prediction float"
    ).parquet(f"{out_dir}/predictions")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests: the final tables after all input.
# ---------------------------------------------------------------------------

STREAM_INGEST_RATINGS_SQL = DISTINCT_RATINGS_SQL

STREAM_CURRENT_RATINGS_UPSERT_SQL = CLEAN_RATINGS_SQL

STREAM_HOURLY_RATING_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({VALID_RATINGS_SQL}) x WHERE rated_at IS NOT NULL)
SELECT make_timestamptz(CAST(floor(epoch_us(rated_at) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       count(*) AS n_ratings, sum(rating) AS sum_rating
FROM v GROUP BY 1
"""

STREAM_MOVIE_RUNNING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({CLEAN_RATINGS_SQL}) c GROUP BY movie_id
"""

STREAM_LATE_ARRIVALS_SQL = """
WITH d AS (SELECT *, epoch_us(loaded_at) - epoch_us(rated_at) AS delay_us FROM ratings)
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_us > 86400000000) AS n_late,
       count(*) FILTER (WHERE rated_at IS NULL) AS n_no_time,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
"""
