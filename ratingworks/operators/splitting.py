"""Reproducible train / validation / test split and held-out pair tables.

The split is a pure projection: each row's split comes from an MD5 hash of the
seed and its (user, movie) key, so it needs no shuffle, is identical under any
partitioning or row order, and a pair always lands in one split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.functions.columns import hash_bucket, split_label, utc_date
from ratingworks.operators.cleaning import CLEAN_RATINGS_SQL, VALID_RATINGS_SQL, valid_ratings
from ratingworks.operators.joins import join_by_movie

SPLIT_NAMES = ("train", "validation", "test")
SPLIT_WEIGHTS = (6, 2, 2)
SPLIT_SEED = 0


def with_split(
    ratings: DataFrame,
    weights: Sequence[int] = SPLIT_WEIGHTS,
    seed: int = SPLIT_SEED,
    names: Sequence[str] = SPLIT_NAMES,
    user_col: str = "user_id",
    item_col: str = "movie_id",
) -> DataFrame:
    """Add a ``split`` column: bucket md5('seed:user:item') mod sum(weights)."""
    if len(weights) != len(names) or any(int(w) != w or w <= 0 for w in weights):
        raise ValueError("weights must be positive integers, one per split name")
    bucket = hash_bucket(seed, int(sum(weights)), user_col, item_col)
    return ratings.withColumn("split", split_label(bucket, names, [int(w) for w in weights]))


def split_ratings(clean: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> DataFrame:
    """``user_id, movie_id, rating, split`` for every cleaned rating."""
    return with_split(clean, weights, seed).select("user_id", "movie_id", "rating", "split")


def prediction_pairs(split: DataFrame, which: str = "validation") -> DataFrame:
    """The (user, movie) pairs of one held-out split, label removed, duplicates kept."""
    return split.where(F.col("split") == which).select("user_id", "movie_id")


def split_summary(split: DataFrame) -> DataFrame:
    """Per split: size, distinct users and movies, mean rating and cold rows.

    A held-out row is cold when its user or movie never occurs in train. Rows
    are first reduced to one row per (split, user), carrying counts, the rating
    sum and the rows whose movie is unseen in train; the train movies are
    attached by a join that adaptive execution broadcasts when the movie set is
    small. The known users come from the same per-user table, so the full
    rating table is shuffled only in pre-aggregated form, and no distinct
    aggregate multiplies rows.
    """
    movies_known = (
        split.where(F.col("split") == "train").select("movie_id").distinct().withColumn("_m", F.lit(True))
    )
    per_user = (
        join_by_movie(split, movies_known, "left")
        .groupBy("split", "user_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("rating").alias("_sum"),
            F.count(F.when(F.col("_m").isNull(), F.lit(1))).alias("_n_cold_movie"),
        )
    )
    users_known = per_user.where(F.col("split") == "train").select("user_id").withColumn("_u", F.lit(True))
    user_stats = (
        per_user.join(users_known, "user_id", "left")
        .withColumn("_cold_user", F.col("_u").isNull())
        .groupBy("split")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_users"),
            (F.sum("_sum") / F.sum("_n")).alias("mean_rating"),
            F.sum(F.when(F.col("_cold_user"), F.col("_n")).otherwise(F.col("_n_cold_movie"))).alias("cold_rows"),
            F.count(F.when(F.col("_cold_user"), F.lit(1))).alias("cold_users"),
        )
    )
    movie_stats = (
        split.select("split", "movie_id").distinct().groupBy("split").agg(F.count(F.lit(1)).alias("n_movies"))
    )
    spark = split.sparkSession
    names = spark.createDataFrame([(n,) for n in SPLIT_NAMES], "split string")
    return (
        names.join(user_stats, "split", "left")
        .join(movie_stats, "split", "left")
        .select(
            "split",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
            F.coalesce("n_movies", F.lit(0)).cast("long").alias("n_movies"),
            F.col("mean_rating"),
            F.coalesce("cold_rows", F.lit(0)).cast("long").alias("cold_rows"),
            F.coalesce("cold_users", F.lit(0)).cast("long").alias("cold_users"),
        )
    )


def user_cold_start_report(ratings: DataFrame, split: DataFrame) -> DataFrame:
    """Users by the UTC day of their first valid rating, with their held-out and scorable rows.

    Users whose valid ratings all lack a time form a day of their own, null.
    """
    first = valid_ratings(ratings).groupBy("user_id").agg(utc_date(F.min("rated_at")).alias("first_day"))
    train = split.where(F.col("split") == "train")
    users = train.select("user_id").distinct().withColumn("known_user", F.lit(1))
    movies = train.select("movie_id").distinct().withColumn("known_movie", F.lit(1))
    held = (
        join_by_movie(split.where(F.col("split") != "train"), movies, "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("held_out_rows"), F.count("known_movie").alias("known_rows"))
        .join(users, "user_id", "left")
    )
    scorable = F.when(F.col("known_user").isNotNull(), F.col("known_rows"))
    return (
        first.join(held, "user_id", "left")
        .groupBy("first_day")
        .agg(
            F.count("*").alias("new_users"),
            F.coalesce(F.sum("held_out_rows"), F.lit(0)).alias("held_out_rows"),
            F.coalesce(F.sum(scorable), F.lit(0)).alias("scorable_rows"),
        )
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.
# ---------------------------------------------------------------------------

SPLIT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating,
       CASE WHEN b < 6 THEN 'train' WHEN b < 8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, CAST('0x' || substr(md5(concat_ws(':', '0', user_id, movie_id)), 1, 8) AS BIGINT) % 10 AS b
      FROM ({CLEAN_RATINGS_SQL}) c) s
"""

PREDICTION_PAIRS_SQL = f"SELECT user_id, movie_id FROM ({SPLIT_RATINGS_SQL}) s WHERE split = 'validation'"

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL}),
tu AS (SELECT DISTINCT user_id AS uid FROM s WHERE split = 'train'),
tm AS (SELECT DISTINCT movie_id AS mid FROM s WHERE split = 'train'),
f AS (SELECT s.*, tu.uid IS NULL AS cold_user, (tu.uid IS NULL OR tm.mid IS NULL) AS cold
      FROM s LEFT JOIN tu ON s.user_id = tu.uid LEFT JOIN tm ON s.movie_id = tm.mid),
agg AS (SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
               count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
               CAST(sum(CASE WHEN cold THEN 1 ELSE 0 END) AS BIGINT) AS cold_rows,
               count(DISTINCT CASE WHEN cold_user THEN user_id END) AS cold_users
        FROM f GROUP BY split),
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) t(split))
SELECT names.split, coalesce(n_rows, 0) AS n_rows, coalesce(n_users, 0) AS n_users,
       coalesce(n_movies, 0) AS n_movies, mean_rating, coalesce(cold_rows, 0) AS cold_rows,
       coalesce(cold_users, 0) AS cold_users
FROM names LEFT JOIN agg ON names.split = agg.split
"""

USER_COLD_START_REPORT_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL}),
f AS (SELECT user_id, CAST(min(rated_at) AT TIME ZONE 'UTC' AS DATE) AS first_day FROM ({VALID_RATINGS_SQL}) v GROUP BY user_id),
h AS (SELECT user_id, count(*) AS held,
             count(*) FILTER (WHERE user_id IN (SELECT user_id FROM s WHERE split = 'train')
                                AND movie_id IN (SELECT movie_id FROM s WHERE split = 'train')) AS scorable
      FROM s WHERE split <> 'train' GROUP BY user_id)
SELECT first_day, count(*) AS new_users, CAST(coalesce(sum(held), 0) AS BIGINT) AS held_out_rows,
       CAST(coalesce(sum(scorable), 0) AS BIGINT) AS scorable_rows
FROM f LEFT JOIN h USING (user_id) GROUP BY first_day
"""
