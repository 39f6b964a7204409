"""Plans that fit the factor model and use it: scoring, recommendations, reports.

Each plan first writes the split ratings to a run folder and reads them back.
Every later stage (the fit, scoring, baselines) then starts from storage, not
from the raw log, which cuts lineage and keeps a lost executor cheap. The
defaults are the usual best setting of the standard grid: rank 14, reg_param 0.05,
10 iterations, seed 5.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.functions.columns import id_in_range
from ratingworks.operators import evaluation
from ratingworks.operators.catalog import catalog_clean
from ratingworks.operators.factorization import (
    AlsParams,
    default_blocks,
    factor_table,
    score_pairs,
    sweep_frame,
    train_als,
    validate_als,
)
from ratingworks.operators.recommend import recommend_top_k as _recommend
from ratingworks.operators.recommend import recommendation_coverage as _coverage
from ratingworks.operators.splitting import SPLIT_RATINGS_SQL
from ratingworks.operators.recommend import with_titles
from ratingworks.plans import common
from ratingworks.session import new_run_folder

DEFAULT_PARAMS = AlsParams()


def stored_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The split ratings written once (partitioned by split) and read back."""
    return common.split_stored(spark, data_dir, out_dir)


def _part(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("split") == name).select("user_id", "movie_id", "rating")


def fit_on_train(split: DataFrame, params: AlsParams = DEFAULT_PARAMS) -> ALSModel:
    return train_als(_part(split, "train"), params)


def train_als_factors(
    spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Fit on the train split; save the model, a factor table and the parameters used.

    Returns ``side, id, features``: one row per training user and movie.
    """
    out = out_dir or new_run_folder(spark, "als_factors")
    split = stored_split(spark, data_dir, f"{out}/split")
    train = _part(split, "train")
    params = replace(params, num_blocks=params.num_blocks or default_blocks(train.count()))
    model = train_als(train, params)
    model.write().save(f"{out}/model")
    used = {**params.sweep_key(), "num_blocks": params.num_blocks}
    spark.createDataFrame([used], "rank int, reg_param double, max_iter int, seed bigint, num_blocks int").write.parquet(
        f"{out}/params"
    )
    factor_table(model).write.mode("errorifexists").partitionBy("side").parquet(f"{out}/factors")
    return spark.read.parquet(f"{out}/factors").select("side", "id", "features")


def validation_rmse_single_fit(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """One sweep row: validation error of a single fit."""
    split = stored_split(spark, data_dir)
    validation = _part(split, "validation")
    metrics = validate_als(fit_on_train(split, params), validation, validation.count())
    return sweep_frame(spark, [{**params.sweep_key(), **metrics}])


def _validation_scored(spark: SparkSession, data_dir: str, params: AlsParams):
    split = stored_split(spark, data_dir)
    model = fit_on_train(split, params)
    scored = score_pairs(model, _part(split, "validation")).select(
        "user_id", "movie_id", "rating", "prediction"
    )
    return split, scored


def validation_predictions(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """Validation rows with user and movie seen in train, beside their predictions."""
    return _validation_scored(spark, data_dir, params)[1]


def model_vs_baselines(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """Validation RMSE of the model, the movie mean and the global mean on the same rows."""
    split, scored = _validation_scored(spark, data_dir, params)
    return evaluation.model_vs_baselines(scored, split)


def prediction_range_report(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """How many validation predictions fall outside the 0.5 to 5 star scale."""
    return evaluation.prediction_range_report(_validation_scored(spark, data_dir, params)[1])


def rmse_by_activity_bucket(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """Validation RMSE per power-of-two bucket of each user's training-row count."""
    split, scored = _validation_scored(spark, data_dir, params)
    return evaluation.rmse_by_activity_bucket(scored, split)


def holdout_rmse(spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """Test-split error of the chosen setting, fitted on train only."""
    split = stored_split(spark, data_dir)
    test = _part(split, "test")
    metrics = validate_als(fit_on_train(split, params), test, test.count())
    return sweep_frame(spark, [{**params.sweep_key(), **metrics}])


def latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued requests, each request_id once.

    Redelivered copies of a request are identical. The smallest copy is kept
    by an explicit aggregate, which is deterministic and, unlike
    ``dropDuplicates``, composes with set operations on the scored output.
    """
    reqs = common.score_requests(spark, data_dir)
    first = reqs.groupBy("request_id").agg(F.min(F.struct("user_id", "movie_id", "requested_at")).alias("_r"))
    return first.select("request_id", "_r.user_id", "_r.movie_id", "_r.requested_at")


def predict_ratings(
    spark: SparkSession, data_dir: str, params: AlsParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Score queued (user, movie) requests; write predictions and the cold-request count."""
    out = out_dir or new_run_folder(spark, "predictions")
    split = stored_split(spark, data_dir, f"{out}/split")
    model = fit_on_train(split, params)
    pairs = latest_requests(spark, data_dir).where(F.col("movie_id").isNotNull())
    scored = score_pairs(model, pairs).select("request_id", "user_id", "movie_id", "prediction")
    scored.write.mode("errorifexists").parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    n_pairs = pairs.count()
    n_scored = written.count()
    spark.createDataFrame(
        [(n_pairs, n_scored, n_pairs - n_scored)], "n_requests bigint, n_scored bigint, n_cold bigint"
    ).write.mode("errorifexists").parquet(f"{out}/prediction_counts")
    return written


def _recommend_for(spark, data_dir, params, k, users, out_dir, name, with_model=False):
    out = out_dir or new_run_folder(spark, name)
    split = stored_split(spark, data_dir, f"{out}/split")
    model = fit_on_train(split, params)
    rated = split.select("user_id", "movie_id")
    titles = catalog_clean(common.movies(spark, data_dir)).select(
        F.col("movie_id").cast("int").alias("movie_id"), "title"
    )
    lists = _recommend(model, rated, k=k, users=users, out_path=f"{out}/top_k")
    recs = with_titles(lists, titles)
    recs.write.mode("errorifexists").parquet(f"{out}/recommendations")
    written = spark.read.parquet(f"{out}/recommendations")
    return (written, model) if with_model else written


def recommend_with_model(
    spark: SparkSession, data_dir: str, params: AlsParams, k: int, out_dir: str
) -> tuple[DataFrame, ALSModel]:
    """The top-k lists of every user with factors, and the model behind them; the split is in ``out_dir``."""
    return _recommend_for(spark, data_dir, params, k, None, out_dir, "recommendations", with_model=True)


def recommend_top_k(
    spark: SparkSession, data_dir: str, k: int = 10, params: AlsParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Top-k unrated movies with titles for every user with factors; written as a table."""
    return _recommend_for(spark, data_dir, params, k, None, out_dir, "recommendations")


def recommend_for_requests(
    spark: SparkSession, data_dir: str, k: int = 10, params: AlsParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Top-k lists only for users who queued a request without a movie."""
    users = (
        latest_requests(spark, data_dir)
        .where(F.col("movie_id").isNull() & id_in_range("user_id"))
        .select(F.col("user_id").cast("int").alias("user_id"))
        .distinct()
    )
    recs = _recommend_for(spark, data_dir, params, k, users, out_dir, "request_recommendations")
    return recs.select(
        F.col("user_id").cast("bigint"),
        "position",
        F.col("movie_id").cast("bigint"),
        "title",
        "score",
    )


def recommendation_coverage(
    spark: SparkSession, data_dir: str, k: int = 10, params: AlsParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Catalog reach and concentration of the top-k lists of every user with factors."""
    recs, model = _recommend_for(spark, data_dir, params, k, None, out_dir, "coverage", with_model=True)
    return _coverage(recs, model.itemFactors.count())


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per outcome: scorable, cold_user, cold_movie or recommend (zeros kept)."""
    train = common.split_stored(spark, data_dir).where(F.col("split") == "train")
    users = train.select(F.col("user_id").cast("bigint").alias("user_id")).distinct().withColumn("_u", F.lit(True))
    movies = train.select(F.col("movie_id").cast("bigint").alias("movie_id")).distinct().withColumn("_m", F.lit(True))
    reqs = latest_requests(spark, data_dir)
    flagged = reqs.join(users, "user_id", "left").join(movies, "movie_id", "left")
    outcome = (
        F.when(F.col("_u").isNull(), F.lit("cold_user"))
        .when(F.col("movie_id").isNull(), F.lit("recommend"))
        .when(F.col("_m").isNull(), F.lit("cold_movie"))
        .otherwise(F.lit("scorable"))
    )
    counts = flagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_requests"))
    names = spark.createDataFrame(
        [("scorable",), ("cold_user",), ("cold_movie",), ("recommend",)], "outcome string"
    )
    return names.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests")
    )


# Equivalent SQL (DuckDB) for the tests.
REQUEST_COVERAGE_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL}),
tu AS (SELECT DISTINCT CAST(user_id AS BIGINT) AS uid FROM s WHERE split = 'train'),
tm AS (SELECT DISTINCT CAST(movie_id AS BIGINT) AS mid FROM s WHERE split = 'train'),
r AS (SELECT request_id, any_value(user_id) AS user_id, any_value(movie_id) AS movie_id
      FROM score_requests GROUP BY request_id),
o AS (SELECT CASE WHEN tu.uid IS NULL THEN 'cold_user' WHEN r.movie_id IS NULL THEN 'recommend'
                  WHEN tm.mid IS NULL THEN 'cold_movie' ELSE 'scorable' END AS outcome
      FROM r LEFT JOIN tu ON r.user_id = tu.uid LEFT JOIN tm ON r.movie_id = tm.mid),
names AS (SELECT * FROM (VALUES ('scorable'), ('cold_user'), ('cold_movie'), ('recommend')) t(outcome))
SELECT names.outcome, count(o.outcome) AS n_requests
FROM names LEFT JOIN o ON names.outcome = o.outcome GROUP BY names.outcome
"""
