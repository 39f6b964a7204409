"""Salted pair generation equals a plain self-join; sketches stay inside their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratingworks.operators import sketches
from ratingworks.operators.cleaning import valid_ratings
from ratingworks.operators.similarity import co_rated_pairs, item_cooccurrence
from ratingworks.plans.common import cleaned, ratings


def test_chunked_pairs_equal_plain_self_join(spark, odd_dir):
    clean = cleaned(spark, odd_dir).cache()
    a = clean.select("user_id", F.col("movie_id").alias("ma"), F.col("rating").alias("ra"))
    b = clean.select("user_id", F.col("movie_id").alias("mb"), F.col("rating").alias("rb"))
    naive = a.join(b, "user_id").where("ma < mb").select(
        "user_id", F.col("ma").alias("movie_a"), F.col("mb").alias("movie_b"),
        F.col("ra").alias("rating_a"), F.col("rb").alias("rating_b"),
    )
    for chunk in (2, 3, 256):
        pairs = co_rated_pairs(clean, chunk_size=chunk)
        assert pairs.exceptAll(naive).count() == 0
        assert naive.exceptAll(pairs).count() == 0
    clean.unpersist()


def test_pairs_are_counted_where_they_are_made(spark):
    # Made-up ratings: every user has rated the same four movies.
    clean = spark.range(120).selectExpr("cast(id div 4 as int) user_id", "cast(id % 4 as int) movie_id", "id % 4 + 1D rating")
    found = item_cooccurrence(clean)
    assert sorted((r.movie_a, r.movie_b, r.n_common, r.mean_a, r.mean_b) for r in found.collect()) == [
        (a, b, 30, a + 1.0, b + 1.0) for a in range(4) for b in range(a + 1, 4)
    ]
    planned = item_cooccurrence(clean)._jdf.queryExecution().executedPlan().toString().split("Generate inline")
    assert len(planned) > 1 and "Exchange" not in planned[0]


def test_approx_distinct_raters_within_bounds(spark, small_dir):
    raw = ratings(spark, small_dir)
    est = sketches.approx_distinct_raters(raw)
    exact = raw.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.countDistinct("user_id").alias("n"))
    rows = est.join(exact, "movie_id").collect()
    assert len(rows) == exact.count()
    err = [abs(r.approx_users - r.n) for r in rows]
    assert all(e <= max(0.2 * r.n, 2) for e, r in zip(err, rows))
    assert sum(e <= 0.05 * r.n for e, r in zip(err, rows)) >= 0.99 * len(rows)
    doubled = sketches.approx_distinct_raters(raw.unionByName(raw))
    assert doubled.exceptAll(est).count() == 0


def test_approx_median_rank_error(spark, small_dir):
    clean = cleaned(spark, small_dir)
    med = {r.movie_id: (r.n_ratings, r.approx_median) for r in sketches.approx_rating_median(clean).collect()}
    values: dict[int, list] = {}
    for r in clean.select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for mid, vals in values.items():
        vals.sort()
        n, m = med[mid]
        assert n == len(vals)
        positions = [p + 1 for p, v in enumerate(vals) if v == m]
        assert any(abs(p - n / 2) <= 0.01 * n + 1 for p in positions), mid


def test_heavy_hitters_are_exact(spark, small_dir):
    raw = ratings(spark, small_dir)
    valid = valid_ratings(raw)
    n = valid.count()
    exact = valid.groupBy("movie_id").count().where(F.col("count") >= 0.01 * n)
    got = sketches.approx_heavy_hitter_movies(raw)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exact.collect()))


def test_item_neighbour_recommendations_equal_brute_force(spark, odd_dir):
    from ratingworks.operators.similarity import item_item_cosine_top_k, item_neighbour_recommendations

    clean = cleaned(spark, odd_dir).cache()
    neigh = item_item_cosine_top_k(clean, 10, 5).cache()
    got = item_neighbour_recommendations(clean, neigh, 10).collect()
    lists: dict[int, list] = {}
    for r in neigh.collect():
        lists.setdefault(r.movie_id, []).append((r.neighbour_id, r.sim))
    rated: dict[int, dict] = {}
    for r in clean.collect():
        rated.setdefault(r.user_id, {})[r.movie_id] = r.rating
    want = []
    for u, movies in rated.items():
        score: dict[int, float] = {}
        for j, r in movies.items():
            for c, sim in lists.get(j, []):
                if c not in movies:
                    score[c] = score.get(c, 0.0) + sim * r
        ranked = sorted(score.items(), key=lambda t: (-round(t[1], 9), t[0]))[:10]
        want += [(u, p + 1, c, round(sc, 6)) for p, (c, sc) in enumerate(ranked)]
    assert sorted((r.user_id, r.position, r.movie_id, round(r.score, 6)) for r in got) == sorted(want)
    clean.unpersist()
    neigh.unpersist()


def test_neighbour_lists_become_rows_in_their_users_task(spark):
    from ratingworks.operators.similarity import item_neighbour_recommendations, neighbour_predictions

    # Made-up ratings and neighbours.
    clean = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id int, movie_id int, rating double")
    near = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5), (2, 3, 1.0), (2, 1, 0.5)], "movie_id int, neighbour_id int, sim double")
    lists = item_neighbour_recommendations(clean, near)
    assert sorted(map(tuple, lists.collect())) == [(1, 1, 3, 4.0, 2), (2, 1, 2, 2.5, 1), (2, 2, 3, 2.5, 1)]
    asked = spark.createDataFrame([(1, 3), (1, 3), (2, 3), (2, 4), (3, 3)], "user_id int, movie_id int")
    predicted = neighbour_predictions(clean, near, asked)
    assert sorted((r.user_id, r.movie_id, round(r.prediction, 9)) for r in predicted.collect()) == [(1, 3, round(4 / 1.5, 9)), (2, 3, 5.0)]
    for result in (lists, predicted):
        planned = result._jdf.queryExecution().executedPlan().toString().split("Generate inline")
        assert len(planned) > 1 and "Exchange" not in planned[0]
