"""Jobs on the fitted model, recomputed from their own predictions."""

from __future__ import annotations

import math

import pytest

from ratingworks.operators.factorization import AlsParams
from ratingworks.plans import modeling, ratings
from ratingworks.session import new_run_folder

PARAMS = AlsParams(rank=4, reg_param=0.1, max_iter=2, num_blocks=2)


@pytest.fixture(scope="module")
def split(spark, tiny_dir):
    return ratings.split_ratings(spark, tiny_dir).toPandas()


@pytest.fixture(scope="module")
def predictions(spark, tiny_dir):
    return modeling.validation_predictions(spark, tiny_dir, PARAMS).toPandas()


def rmse(actual, predicted):
    return math.sqrt(((actual - predicted) ** 2).mean())


def test_factors_are_saved_with_their_parameters(spark, tiny_dir, split):
    out = new_run_folder(spark, "factors")
    factors = modeling.train_als_factors(spark, tiny_dir, PARAMS, out)
    train = split[split.split == "train"]
    sides = {r["side"]: r["count"] for r in factors.groupBy("side").count().collect()}
    assert sides == {"user": train.user_id.nunique(), "item": train.movie_id.nunique()}
    saved = spark.read.parquet(f"{out}/params").first().asDict()
    assert saved == {"rank": 4, "reg_param": 0.1, "max_iter": 2, "seed": 5, "num_blocks": 2}


def test_validation_predictions_cover_the_warm_rows(split, predictions):
    train, held = split[split.split == "train"], split[split.split == "validation"]
    warm = held[held.user_id.isin(train.user_id) & held.movie_id.isin(train.movie_id)]
    assert set(zip(predictions.user_id, predictions.movie_id)) == set(zip(warm.user_id, warm.movie_id))


def test_reports_follow_from_the_predictions(spark, tiny_dir, split, predictions):
    whole = rmse(predictions.rating, predictions.prediction)
    versus = modeling.model_vs_baselines(spark, tiny_dir, PARAMS).toPandas()
    assert any(math.isclose(v, whole, rel_tol=1e-6) for v in versus.select_dtypes("number").to_numpy().ravel())
    ranges = modeling.prediction_range_report(spark, tiny_dir, PARAMS).toPandas().select_dtypes("number").to_numpy().ravel()
    assert any(math.isclose(v, predictions.prediction.max(), rel_tol=1e-6) for v in ranges)
    assert len(predictions) in ranges
    buckets = modeling.rmse_by_activity_bucket(spark, tiny_dir, PARAMS).toPandas()
    counts = [c for c in buckets.columns if buckets[c].sum() == len(predictions)]
    assert any(math.isclose(math.sqrt((buckets.rmse**2 * buckets[c]).sum() / len(predictions)), whole, rel_tol=1e-6) for c in counts)


def test_holdout_error_is_on_the_test_split(spark, tiny_dir, split):
    row = modeling.holdout_rmse(spark, tiny_dir, PARAMS).first()
    assert row["n_scored"] + row["n_dropped"] == (split.split == "test").sum() and 0 < row["rmse"] < 5


def test_requests_get_predictions_and_lists(spark, tiny_dir, split):
    train = split[split.split == "train"]
    scored = modeling.predict_ratings(spark, tiny_dir, params=PARAMS).toPandas()
    assert len(scored) and scored.request_id.is_unique
    assert scored.user_id.isin(train.user_id).all() and scored.movie_id.isin(train.movie_id).all()
    lists = modeling.recommend_for_requests(spark, tiny_dir, params=PARAMS).toPandas()
    rated = set(zip(split.user_id, split.movie_id))
    assert len(lists) and not rated & set(zip(lists.user_id, lists.movie_id))
