"""Item-to-item co-occurrence and cosine similarity.

Both start from the pairs of movies that one user rated. A naive self-join on
``user_id`` puts all pairs of a heavy user in one task, and that grows with the
square of the user's rating count. Instead each user's movies are cut by hash
into chunks of about ``chunk_size`` movies, and each pair of chunks ``(p, q)``
becomes its own join key ``(user_id, p, q)``: the movies of chunk ``p`` meet
chunk ``q`` as one list, and each keeps its partners with a larger id. So every
unordered pair of movies meets once, whatever one user's rating count.

There are far more pairs than ratings, so they are not sent one by one. A rating
goes to its movie's task with the list of its partners, and becomes pairs there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingworks.operators.cleaning import CLEAN_RATINGS_SQL


def co_rated_pairs(clean: DataFrame, chunk_size: int = 256) -> DataFrame:
    """``user_id, movie_a, movie_b, rating_a, rating_b`` with movie_a < movie_b.

    One row per user and unordered pair of distinct movies that user rated.
    """
    base = clean.select("user_id", "movie_id", "rating")
    degree = base.groupBy("user_id").agg(F.count(F.lit(1)).alias("_deg"))
    chunked = (
        base.join(degree, "user_id")
        .withColumn("_n", F.greatest(F.lit(1), F.ceil(F.col("_deg") / F.lit(chunk_size))).cast("int"))
        .withColumn("_p", F.pmod(F.xxhash64("movie_id"), F.col("_n")).cast("int"))
    )
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    chunks = chunked.groupBy("user_id", "_n", F.col("_p").alias("q")).agg(F.collect_list(F.struct("movie_id", "rating")).alias("_chunk"))
    larger = F.filter("_chunk", lambda partner: partner["movie_id"] > F.col("movie_a"))
    lists = (
        chunked.select("user_id", F.col("_p").alias("p"), every_chunk.alias("q"), F.col("movie_id").alias("movie_a"), F.col("rating").alias("rating_a"))
        .join(chunks.select("user_id", every_chunk.alias("p"), "q", "_chunk"), ["user_id", "p", "q"])
        .select("user_id", "movie_a", "rating_a", larger.alias("_larger"))
        .where(F.size("_larger") > 0)
        # Two plain lists take less than half the space of a list of pairs.
        .select("user_id", "movie_a", "rating_a", F.col("_larger.movie_id").alias("_movies"), F.col("_larger.rating").alias("_ratings"))
        .repartition("movie_a")
    )
    return lists.select("user_id", "movie_a", "rating_a", F.inline(F.arrays_zip("_movies", "_ratings")).alias("movie_b", "rating_b")).select(
        "user_id", "movie_a", "movie_b", "rating_a", "rating_b"
    )


def item_cooccurrence(clean: DataFrame, min_common: int = 20, chunk_size: int = 256) -> DataFrame:
    """Movie pairs rated by at least ``min_common`` common users, with their means."""
    pairs = co_rated_pairs(clean, chunk_size)
    return (
        pairs.groupBy("movie_a", "movie_b")
        .agg(
            F.count(F.lit(1)).alias("n_common"),
            F.avg("rating_a").alias("mean_a"),
            F.avg("rating_b").alias("mean_b"),
        )
        .where(F.col("n_common") >= min_common)
    )


def item_item_cosine_top_k(
    clean: DataFrame, k: int = 10, min_common: int = 5, chunk_size: int = 256
) -> DataFrame:
    """For each movie its ``k`` most cosine-similar movies (full-vector norms)."""
    norms = clean.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    dots = (
        co_rated_pairs(clean, chunk_size)
        .groupBy("movie_a", "movie_b")
        .agg(
            F.count(F.lit(1)).alias("n_common"),
            F.sum(F.col("rating_a") * F.col("rating_b")).alias("dot"),
        )
        .where(F.col("n_common") >= min_common)
    )
    na = norms.select(F.col("movie_id").alias("movie_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("movie_id").alias("movie_b"), F.col("norm").alias("norm_b"))
    sims = (
        dots.join(na, "movie_a")
        .join(nb, "movie_b")
        .select("movie_a", "movie_b", "n_common", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("sim"))
    )
    both = sims.select(
        F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("neighbour_id"), "sim", "n_common"
    ).unionByName(
        sims.select(
            F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("neighbour_id"), "sim", "n_common"
        )
    )
    order = Window.partitionBy("movie_id").orderBy(F.desc("sim"), F.asc("neighbour_id"))
    return (
        both.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("movie_id", F.col("position").cast("int"), "neighbour_id", "sim", "n_common")
    )


def _neighbour_votes(ratings: DataFrame, neighbours: DataFrame, marked: DataFrame) -> DataFrame:
    """What a user's ratings say about the neighbours of the rated movies, summed per user and movie.

    ``user_id, movie_id, score, weight, n_support, marked``: the sum of ``sim * rating``, the sum
    of ``sim``, the ratings that speak for the movie, and whether ``marked`` holds the pair.

    A rating goes to its user's task with the list of its neighbours, and becomes one row per
    neighbour there. The join leaves ratings of one movie side by side, so equal lists follow
    each other and compress well.
    """
    lists = neighbours.groupBy(F.col("movie_id").alias("_j")).agg(F.collect_list(F.struct("neighbour_id", "sim")).alias("_list"))
    lists = lists.select("_j", F.col("_list.neighbour_id").alias("_movies"), F.col("_list.sim").alias("_sims"))
    spoken = ratings.select("user_id", F.col("movie_id").alias("_j"), "rating").join(lists.hint("merge"), "_j")
    marks = marked.select("user_id", "movie_id").dropna().select(
        "user_id",
        F.lit(None).cast("double").alias("rating"),
        F.array("movie_id").alias("_movies"),
        F.array(F.lit(None).cast("double")).alias("_sims"),
        F.lit(True).alias("_marked"),
    )
    of_user = spoken.drop("_j").withColumn("_marked", F.lit(False)).unionByName(marks).repartition("user_id")
    votes = of_user.select("user_id", "rating", "_marked", F.inline(F.arrays_zip("_movies", "_sims")).alias("movie_id", "sim"))
    return votes.groupBy("user_id", "movie_id").agg(
        F.sum(F.col("sim") * F.col("rating")).alias("score"),
        F.sum("sim").alias("weight"),
        F.count_if(~F.col("_marked")).alias("n_support"),
        F.max("_marked").alias("marked"),
    )


def item_neighbour_recommendations(clean: DataFrame, neighbours: DataFrame, k: int = 10) -> DataFrame:
    """Top-k unrated movies per user from the neighbour lists of the movies they rated.

    Each rating ``(u, j, r)`` proposes the neighbours ``c`` of ``j`` (at most the
    length of ``j``'s list, so the candidate rows stay within a fixed multiple of
    the ratings). A candidate's score is the sum over the user's rated movies
    of ``sim(j, c) * r``, which rewards candidates that several liked movies
    point to. Movies the user rated are removed; ties go to the smaller movie
    id. All of a user's rows are in one task by then, so the lists need no
    further shuffle.
    """
    unrated = _neighbour_votes(clean, neighbours, clean).where(~F.col("marked"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("movie_id"))
    return (
        unrated.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("user_id", F.col("position").cast("int"), "movie_id", "score", "n_support")
    )


def neighbour_predictions(train: DataFrame, neighbours: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user_id, movie_id, prediction`` of the pairs that the user's similar movies can predict.

    The prediction of a movie is the mean of the user's training ratings of the movies that list
    it as a neighbour, weighted by similarity. Every training rating speaks for at most as many
    movies as its list is long, so no pair of a user's movies is made.
    """
    found = _neighbour_votes(train, neighbours, pairs).where(F.col("marked") & (F.col("n_support") > 0))
    return found.select("user_id", "movie_id", (F.col("score") / F.col("weight")).alias("prediction"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests: the plain self-join on user.
# ---------------------------------------------------------------------------

ITEM_COOCCURRENCE_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL})
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
       avg(a.rating) AS mean_a, avg(b.rating) AS mean_b
FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""

ITEM_ITEM_COSINE_TOP_K_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS nrm FROM c GROUP BY movie_id),
d AS (SELECT a.movie_id AS ma, b.movie_id AS mb, count(*) AS n_common, sum(a.rating * b.rating) AS dot
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 5),
s AS (SELECT ma, mb, n_common, dot / (na.nrm * nb.nrm) AS sim
      FROM d JOIN norms na ON na.movie_id = d.ma JOIN norms nb ON nb.movie_id = d.mb),
both_ways AS (SELECT ma AS movie_id, mb AS neighbour_id, sim, n_common FROM s
              UNION ALL SELECT mb, ma, sim, n_common FROM s)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY sim DESC, neighbour_id) AS INTEGER)
         AS position, neighbour_id, sim, n_common
FROM both_ways QUALIFY position <= 10
"""
