"""The hash split is disjoint, exhaustive, layout-independent and seed-dependent."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratingworks.operators.splitting import split_ratings, with_split
from ratingworks.plans.common import cleaned


def test_split_is_disjoint_exhaustive_and_stable(spark, small_dir):
    clean = cleaned(spark, small_dir).cache()
    a = split_ratings(clean)
    b = split_ratings(clean.repartition(3).orderBy(F.rand(7)))
    assert a.count() == clean.count()
    assert a.select("user_id", "movie_id").distinct().count() == clean.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    shares = {r.split: r["count"] / clean.count() for r in a.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.6) < 0.02 and abs(shares["validation"] - 0.2) < 0.02
    other_seed = with_split(clean, seed=1).select("user_id", "movie_id", "split")
    moved = a.select("user_id", "movie_id", "split").exceptAll(other_seed).count()
    assert moved > 0.3 * clean.count()
    clean.unpersist()
