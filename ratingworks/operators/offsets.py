"""User and movie offsets: how far a user's or a movie's ratings lie from the mean.

Offsets are plain averages, fitted in turn: movies around the overall mean, then users around
what the movies explain. What is left over can be given to a factor model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Offsets:
    """The mean rating, and one offset per movie and per user, as ``movie_offset`` and ``user_offset``."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def add_to(self, ratings: DataFrame) -> DataFrame:
        """Add ``expected``: the mean and both offsets. Rows with an unknown user or movie are left out."""
        known = ratings.join(self.movies, "movie_id").join(self.users, "user_id")
        expected = F.lit(self.mean) + F.col("movie_offset") + F.col("user_offset")
        return known.withColumn("expected", expected).select(*ratings.columns, "expected")


def fit_offsets(train: DataFrame) -> Offsets | None:
    """Offsets of ``user_id, movie_id, rating`` rows; None without rows."""
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    movies = train.groupBy("movie_id").agg(F.avg(F.col("rating") - F.lit(mean)).alias("movie_offset"))
    rest = F.col("rating") - F.lit(mean) - F.col("movie_offset")
    users = train.join(movies, "movie_id").groupBy("user_id").agg(F.avg(rest).alias("user_offset"))
    return Offsets(float(mean), movies, users)
