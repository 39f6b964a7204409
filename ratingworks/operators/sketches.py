"""Bounded-memory summaries of the rating log.

- distinct raters per movie: HyperLogLog++ (``approx_count_distinct``), a
  fixed-size register array per movie whose partial sketches merge across
  partitions;
- median rating per movie: Greenwald-Khanna quantile summaries
  (``percentile_approx``), one pass with rank error ``n / accuracy``;
- heavy-hitter movies: Spark's frequent-items sketch (Karp, Shenker and
  Papadimitriou) keeps at most ``1 / support`` counters. Its candidates, a list
  whose size is bounded by that constant, are then counted exactly in a second
  pass with a broadcast semi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.operators.cleaning import VALID_RATINGS_SQL, valid_ratings


def approx_distinct_raters(ratings: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct users per movie over all raw rows with a movie id.

    A sketch estimates from its registers or from the order in which users came. The union of
    a sketch with itself only has registers, so repeated rows never change the estimate.
    """
    sketch = F.hll_sketch_agg("user_id", F.lit(log2_registers)).alias("sketch")
    sketches = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(sketch)
    return sketches.select("movie_id", F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias("approx_users"))


def approx_rating_median(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate median rating per movie."""
    return clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"),
    )


def approx_heavy_hitter_movies(ratings: DataFrame, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Movies holding at least ``share`` of all valid rows (repeats included).

    The sketch runs at ``share * slack`` support so no qualifying movie is
    missed; candidates are re-counted exactly and filtered at ``share``.
    """
    valid = valid_ratings(ratings).select("movie_id")
    n_rows = valid.count()
    candidates = valid.freqItems(["movie_id"], support=share * slack).select(
        F.explode(F.col("movie_id_freqItems")).alias("movie_id")
    )
    # The candidate list holds at most 1 / (share * slack) ids.
    counted = (
        valid.join(F.broadcast(candidates), "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    return counted.where(F.col("approx_rows") >= F.lit(share) * F.lit(n_rows))


# Equivalent SQL (DuckDB) for the tests: the exact answer the sketch must reproduce.
APPROX_HEAVY_HITTER_MOVIES_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT movie_id, count(*) AS approx_rows FROM v GROUP BY movie_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM v)
"""
