"""From the raw ratings log to the canonical rating triples.

``clean_ratings`` keeps valid rows only and one current rating per
(user, movie). It is a single hash-partitioned aggregation on the pair key: the
pair key spreads the hot movie over all its raters, and the partial aggregate
collapses exact repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.functions.columns import currency, rating_reason


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows of the raw log that can train a model, all columns kept."""
    return ratings.where(rating_reason().isNull())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One current valid rating per (user_id, movie_id).

    Output: ``user_id INT, movie_id INT, rating DOUBLE, rated_at TIMESTAMP``.
    """
    # Few pairs repeat, so rows are dealt out first: an aggregation before that would only sort.
    best = (
        valid_ratings(ratings)
        .repartition("user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(F.max(currency()).alias("cur"))
    )
    return best.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("cur.rating").alias("rating"),
        F.col("cur.rated_at").alias("rated_at"),
    )


def typed_ratings(
    df: DataFrame, user_col: str = "user_id", item_col: str = "movie_id", rating_col: str = "rating"
) -> DataFrame:
    """Project any table to ``user_id INT, movie_id INT, rating DOUBLE``, failing loudly.

    A row that cannot train a model (null or out-of-range id, null, NaN or
    out-of-scale rating) stops the job with its reason instead of being
    silently dropped; use :func:`clean_ratings` to filter instead.
    """
    u = F.col(user_col).try_cast("bigint")
    m = F.col(item_col).try_cast("bigint")
    r = F.col(rating_col).try_cast("double")
    reason = rating_reason(u, m, r)
    # A filter predicate is evaluated for every row, so the check cannot be pruned.
    check = F.when(
        reason.isNotNull(), F.raise_error(F.concat(F.lit("invalid rating row: "), reason))
    ).otherwise(F.lit(True))
    return df.where(check).select(
        u.cast("int").alias("user_id"),
        m.cast("int").alias("movie_id"),
        r.alias("rating"),
    )


def ratings_quarantine(ratings: DataFrame) -> DataFrame:
    """Every raw row that cannot train a model, unchanged, with its first reason."""
    return ratings.withColumn("reason", rating_reason()).where(F.col("reason").isNotNull())


def rerating_history(ratings: DataFrame) -> DataFrame:
    """Pairs rated more than once (distinct valid rows), with first and last rating."""
    key = F.struct(
        F.col("rated_at").isNotNull().alias("has_time"),
        F.col("rated_at").alias("rated_at"),
        F.col("loaded_at").alias("loaded_at"),
        F.col("rating").alias("rating"),
    )
    # Partition once by the pair: both the de-duplication and the per-pair
    # aggregate are then satisfied without a second shuffle.
    events = (
        valid_ratings(ratings)
        .select("user_id", "movie_id", "rating", "rated_at", "loaded_at")
        .repartition("user_id", "movie_id")
        .distinct()
    )
    per_pair = events.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(key).alias("first"),
        F.max(key).alias("last"),
    )
    return per_pair.where(F.col("n_events") >= 2).select(
        "user_id",
        "movie_id",
        "n_events",
        F.col("first.rating").alias("first_rating"),
        F.col("first.rated_at").alias("first_rated_at"),
        F.col("last.rating").alias("last_rating"),
        F.col("last.rated_at").alias("last_rated_at"),
        (F.col("first.rating") != F.col("last.rating")).alias("changed"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, tables registered as views under their names) used by
# the tests to check the DataFrame operators above.
# ---------------------------------------------------------------------------

VALID_RATINGS_SQL = """
SELECT * FROM ratings
WHERE movie_id IS NOT NULL
  AND user_id BETWEEN 1 AND 2147483647
  AND movie_id BETWEEN 1 AND 2147483647
  AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating BETWEEN 0.5 AND 5.0
"""

CLEAN_RATINGS_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating, rated_at
FROM ({VALID_RATINGS_SQL}) v
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) = 1
"""

RATINGS_QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, rated_at, loaded_at, reason FROM (
  SELECT *, CASE
    WHEN movie_id IS NULL THEN 'null_movie'
    WHEN user_id IS NULL OR user_id NOT BETWEEN 1 AND 2147483647
         OR movie_id NOT BETWEEN 1 AND 2147483647 THEN 'id_range'
    WHEN rating IS NULL THEN 'null_rating'
    WHEN isnan(rating) THEN 'nan_rating'
    WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_range'
  END AS reason
  FROM ratings) q
WHERE reason IS NOT NULL
"""

RERATING_HISTORY_SQL = f"""
WITH ev AS (SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM ({VALID_RATINGS_SQL}) v),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, movie_id
                       ORDER BY rated_at ASC NULLS FIRST, loaded_at ASC, rating ASC) AS rn_first,
    row_number() OVER (PARTITION BY user_id, movie_id
                       ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) AS rn_last,
    count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
  FROM ev)
SELECT f.user_id, f.movie_id, f.n_events,
       f.rating AS first_rating, f.rated_at AS first_rated_at,
       l.rating AS last_rating, l.rated_at AS last_rated_at,
       f.rating <> l.rating AS changed
FROM o f JOIN o l ON f.user_id = l.user_id AND f.movie_id = l.movie_id
WHERE f.rn_first = 1 AND l.rn_last = 1 AND f.n_events >= 2
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM ratings"
