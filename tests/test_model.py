"""Factor-model algebra, quality on planted low-rank ratings, and top-k lists."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratingworks.operators.factorization import AlsParams, score_pairs, train_als
from ratingworks.operators.splitting import with_split
from ratingworks.plans.common import split


def planted_ratings(spark, data_dir):
    """Rank-3 ratings between 1.5 and 4.5 on the customer x part pairs of the order tables."""
    orders = spark.read.parquet(f"{data_dir}/orders.parquet").select("o_orderkey", "o_custkey")
    items = spark.read.parquet(f"{data_dir}/lineitem.parquet").select("l_orderkey", "l_partkey")
    pairs = (
        items.join(orders, items.l_orderkey == orders.o_orderkey)
        .select(F.col("o_custkey").cast("int").alias("user_id"), F.col("l_partkey").cast("int").alias("movie_id"))
        .distinct()
    )
    u, i = F.col("user_id"), F.col("movie_id")
    rating = (
        F.lit(3.0)
        + ((u % 3) - 1) * ((i % 3) - 1)
        + 0.5 * (F.floor((u % 9) / 3) - 1) * (F.floor((i % 9) / 3) - 1)
    )
    return with_split(pairs.withColumn("rating", rating.cast("double")))


@pytest.fixture(scope="module")
def planted(spark, tiny_dir):
    df = planted_ratings(spark, tiny_dir).cache()
    train = df.where("split = 'train'").select("user_id", "movie_id", "rating").cache()
    validation = df.where("split = 'validation'").select("user_id", "movie_id", "rating").cache()
    params = AlsParams(rank=4, reg_param=0.05, max_iter=10, seed=5, num_blocks=4)
    model = train_als(train, params)
    return train, validation, params, model


def _factors(df):
    return {r.id: np.array(r.features, dtype=np.float64) for r in df.collect()}


def test_predictions_are_factor_dot_products(planted):
    _, validation, _, model = planted
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    rows = score_pairs(model, validation).collect()
    assert rows
    for r in rows:
        dot = float(users[r.user_id] @ items[r.movie_id])
        assert abs(r.prediction - dot) <= 1e-5 * max(1e-3, abs(dot))


def test_cold_pairs_get_no_prediction(spark, planted):
    _, _, _, model = planted
    cold = spark.createDataFrame([(10**9, 1, 3.0), (1, 10**9, 3.0), (2**40, 1, 3.0)], "user_id long, movie_id long, rating double")
    assert score_pairs(model, cold).count() == 0


def test_user_factors_solve_their_normal_equations(planted):
    train, _, params, model = planted
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    by_user: dict[int, list] = {}
    for r in train.collect():
        by_user.setdefault(r.user_id, []).append((r.movie_id, r.rating))
    for uid, rated in by_user.items():
        v = np.array([items[m] for m, _ in rated])
        r = np.array([x for _, x in rated])
        a = v.T @ v + params.reg_param * len(rated) * np.eye(params.rank)
        b = v.T @ r
        resid = np.linalg.norm(a @ users[uid] - b) / max(np.linalg.norm(b), 1e-12)
        assert resid <= 1e-4, (uid, resid)
