"""Plans for catalog, rating statistics, similarity and sketch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingworks.operators import catalog, similarity, sketches, stats
from ratingworks.plans import common
from ratingworks.session import new_run_folder


def catalog_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned catalog (one row per movie) and return it."""
    out = out_dir or new_run_folder(spark, "catalog")
    catalog.catalog_clean(common.movies(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised titles (NFC, lower case, single spaces) shared by two or more movie ids."""
    return catalog.title_duplicates(common.movies(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalog, with rating count, raters and first and last rating time."""
    return catalog.orphan_ratings(common.cleaned(spark, data_dir), common.movies(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each star value over the cleaned ratings."""
    return stats.rating_histogram(common.cleaned(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rating count, mean, min, max and first and last rating time."""
    return stats.user_activity_stats(common.cleaned(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: count, mean, sample standard deviation and catalog title."""
    return stats.movie_rating_stats(common.cleaned(spark, data_dir), common.movies(spark, data_dir))


def top_movies_min_support(spark: SparkSession, data_dir: str, k: int = 100, min_ratings: int = 50) -> DataFrame:
    """The k highest-rated movies among those with at least min_ratings ratings."""
    return stats.top_movies_min_support(movie_rating_stats(spark, data_dir), k, min_ratings)


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most-rated movies, the non-personal popularity list."""
    return stats.most_rated_movies(movie_rating_stats(spark, data_dir), k)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: ratings, distinct movies and users, mean rating."""
    return stats.genre_rating_stats(common.cleaned(spark, data_dir), common.movies(spark, data_dir))


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of rating time: ratings, active users and movies, mean rating."""
    return stats.monthly_rating_volume(common.cleaned(spark, data_dir))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: rating count, mean and share of the user's ratings."""
    return stats.user_genre_affinity(common.cleaned_stored(spark, data_dir), common.movies(spark, data_dir))


def activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by rating count in powers of two, with their share of all ratings."""
    return stats.activity_buckets(user_activity_stats(spark, data_dir))


def matrix_sparsity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and density of the user by movie rating matrix."""
    return stats.matrix_sparsity_summary(common.cleaned(spark, data_dir))


def hot_movie_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k movies with the most raw rows and their share of the raw table."""
    return stats.hot_movie_share(common.ratings(spark, data_dir), k)


def user_mean_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned rating minus the user's mean, and divided by the user's spread."""
    return stats.user_mean_centered(common.cleaned_stored(spark, data_dir))


def movie_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and UTC year: ratings, mean and cumulative ratings."""
    return stats.movie_yearly_trend(common.cleaned(spark, data_dir))


def item_cooccurrence(spark: SparkSession, data_dir: str, min_common: int = 20) -> DataFrame:
    """Movie pairs rated by at least min_common common users, with those users' means."""
    return similarity.item_cooccurrence(common.cleaned_stored(spark, data_dir), min_common)


def item_item_cosine_top_k(spark: SparkSession, data_dir: str, k: int = 10, min_common: int = 5) -> DataFrame:
    """For each movie, its k most cosine-similar movies (at least min_common common users)."""
    return similarity.item_item_cosine_top_k(common.cleaned_stored(spark, data_dir), k, min_common)


def item_neighbour_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Item-based top-k lists from cosine neighbour lists: a non-factor recommender."""
    clean = common.cleaned_stored(spark, data_dir)
    neighbours = similarity.item_item_cosine_top_k(clean, 10, 5)
    return similarity.item_neighbour_recommendations(clean, neighbours, k)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie over the raw log (HyperLogLog++)."""
    return sketches.approx_distinct_raters(common.ratings(spark, data_dir))


def approx_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rating count and approximate median rating per movie."""
    return sketches.approx_rating_median(common.cleaned(spark, data_dir))


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least 1% of the valid raw rows, with exact row counts."""
    return sketches.approx_heavy_hitter_movies(common.ratings(spark, data_dir))
