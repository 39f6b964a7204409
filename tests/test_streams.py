"""Streams give the batch answer whatever the batch boundaries, and survive restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratingworks.operators.cleaning import clean_ratings
from ratingworks.sources.tables import read_table
from ratingworks.streaming import jobs


def _land(table, folder, order_col, n_files):
    """Write ``table`` into ``folder`` as ``n_files`` files in order of ``order_col``."""
    keyed = table.withColumn("_o", F.unix_micros(order_col))
    cuts = keyed.approxQuantile("_o", [i / n_files for i in range(1, n_files)], 0.0)
    edges = [None, *cuts, None]
    parts = []
    for i in range(n_files):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_o") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_o") <= edges[i + 1])
        parts.append(keyed.where(cond).drop("_o"))
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)
    return parts


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="landing-") + "/ratings"
    raw = read_table(spark, odd_dir, "ratings")
    _land(raw, folder, "loaded_at", 3)
    return raw, folder


def test_ingest_keeps_each_distinct_row_once(spark, landing):
    raw, folder = landing
    out = tempfile.mkdtemp(prefix="stream-")
    history = jobs.stream_ingest_ratings(spark, folder, out, max_files_per_trigger=1)
    assert history.count() == raw.distinct().count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.where(F.col("reason").isNull()).count() == 0


def test_upsert_equals_clean_ratings(spark, landing):
    raw, folder = landing
    out = tempfile.mkdtemp(prefix="stream-")
    table = jobs.stream_current_ratings_upsert(spark, folder, out, max_files_per_trigger=1)
    assert _same(table, clean_ratings(raw))


def test_merged_tables_change_nothing_and_spare_old_batches(spark, landing):
    raw, folder = landing
    out = tempfile.mkdtemp(prefix="stream-")
    table = jobs.stream_current_ratings_upsert(spark, folder, out, max_files_per_trigger=1, merge_every=2)
    assert _same(table, clean_ratings(raw))
    read = {f.rsplit("/", 2)[1] for f in table.inputFiles()}
    assert read == {"until=1", "batch_id=2"}


def test_only_merged_tables_need_a_finished_mark(spark, landing):
    raw, folder = landing
    out = tempfile.mkdtemp(prefix="stream-")
    jobs.stream_current_ratings_upsert(spark, folder, out, max_files_per_trigger=1, merge_every=2)
    for marker in ("merged/until=1", "log/batch_id=0"):
        os.remove(f"{out}/{marker}/_SUCCESS")
    again = jobs.stream_current_ratings_upsert(spark, folder, out, max_files_per_trigger=1, merge_every=2)
    assert not any("until=" in f for f in again.inputFiles())
    assert _same(again, clean_ratings(raw))


def test_rows_behind_the_watermark_are_discarded(spark):
    folder = tempfile.mkdtemp(prefix="landing-") + "/ratings"
    arrivals = [
        ["2020-01-10 10:05:00", "2020-01-10 10:40:00"],
        ["2020-01-10 11:00:00"],
        ["2020-01-01 08:00:00", "2020-01-09 23:00:00"],
        ["2020-02-01 00:00:00"],
    ]
    for times in arrivals:
        rows = spark.createDataFrame([(1, 2, 4.0, t) for t in times], "user_id bigint, movie_id bigint, rating double, t string")
        at = F.to_timestamp("t")
        rows.select("user_id", "movie_id", "rating", at.alias("rated_at"), at.alias("loaded_at")).coalesce(1).write.mode(
            "append"
        ).parquet(folder)
    out = tempfile.mkdtemp(prefix="stream-")
    hours = jobs.stream_windowed_counts_watermark(spark, folder, out, max_files_per_trigger=1)
    got = {(str(r.hour), r.n_ratings) for r in hours.select(F.col("hour_start").cast("string").alias("hour"), "n_ratings").collect()}
    # The third file's first row is over a day behind the first file; its second row is not.
    assert got == {("2020-01-10 10:00:00", 2), ("2020-01-10 11:00:00", 1), ("2020-01-09 23:00:00", 1)}


def test_hourly_counts_keep_few_state_partitions(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="stream-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        jobs.stream_windowed_counts_watermark(spark, f"{tiny_dir}/ratings.parquet", out)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(f"{out}/checkpoint/state/0") if name.isdigit()]
    assert len(partitions) == jobs.HOURLY_STATE_PARTITIONS


def test_hourly_counts_and_late_arrivals(spark, landing):
    raw, folder = landing
    out = tempfile.mkdtemp(prefix="stream-")
    hourly = jobs.stream_hourly_rating_counts(spark, folder, out, max_files_per_trigger=1)
    valid = raw.distinct().where("rated_at IS NOT NULL")
    from ratingworks.functions.columns import is_valid_rating, utc_hour_start

    batch = valid.where(is_valid_rating()).groupBy(utc_hour_start("rated_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )
    assert _same(hourly, batch)
    late = jobs.stream_late_arrivals(spark, folder, tempfile.mkdtemp(prefix="stream-"), max_files_per_trigger=1)
    assert late.agg(F.sum("n_rows")).first()[0] == raw.count()


def test_ingest_restart_loses_and_duplicates_nothing(spark, odd_dir):
    raw = read_table(spark, odd_dir, "ratings")
    staging = tempfile.mkdtemp(prefix="landing-") + "/all"
    folder = tempfile.mkdtemp(prefix="landing-") + "/ratings"
    out = tempfile.mkdtemp(prefix="stream-")
    parts = _land(raw, staging, "loaded_at", 4)
    parts[0].coalesce(1).write.mode("append").parquet(folder)
    jobs.stream_ingest_ratings(spark, folder, out, max_files_per_trigger=1)
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(folder)
    history = jobs.stream_ingest_ratings(spark, folder, out, max_files_per_trigger=1)
    assert history.count() == raw.distinct().count()
    assert history.distinct().count() == history.count()


def test_streamed_scores_equal_batch_scores(spark, tiny_dir):
    from ratingworks.operators.factorization import AlsParams, score_pairs, train_als
    from ratingworks.plans.common import split

    s = split(spark, tiny_dir)
    model = train_als(s.where("split = 'train'"), AlsParams(num_blocks=2))
    reqs = read_table(spark, tiny_dir, "score_requests")
    folder = tempfile.mkdtemp(prefix="landing-") + "/requests"
    _land(reqs, folder, "requested_at", 3)
    # Deliver the first file again, as a serving system might.
    reqs.limit(20).coalesce(1).write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="stream-")
    streamed = jobs.stream_score_requests(spark, model, folder, out, max_files_per_trigger=1)
    batch = score_pairs(model, reqs.dropDuplicates(["request_id"]).where("movie_id IS NOT NULL")).select(
        "request_id", "user_id", "movie_id", "prediction"
    )
    got = sorted(map(tuple, streamed.collect()))
    assert len(got) == len({r[0] for r in got})
    assert got == sorted(map(tuple, batch.collect()))
