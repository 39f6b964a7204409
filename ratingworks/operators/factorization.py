"""Explicit-feedback alternating least squares on Spark's ``pyspark.ml`` ALS.

Spark's ALS minimises ``sum (r - u.v)^2 + reg * (sum n_u |u|^2 + sum n_i |v|^2)``
(the count-weighted ALS-WR objective), solving items given users and then users
given items in every iteration. Ratings are partitioned into user and item
blocks, factors move between blocks once per half-iteration, and lineage is cut
every ``checkpoint_interval`` iterations once the session has a checkpoint
directory. Predictions are joins of the pairs with both factor tables followed
by a dot product; pairs whose user or movie has no factors are dropped, never
guessed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.functions.columns import id_in_range
from ratingworks.session import checkpoint_root


@dataclass(frozen=True)
class AlsParams:
    """One cell of a factor-model sweep."""

    rank: int = 14
    reg_param: float = 0.05
    max_iter: int = 10
    seed: int = 5
    # User blocks of the fit, which also set its item blocks; None derives them from the training size.
    num_blocks: int | None = None

    def sweep_key(self) -> dict:
        return {
            "rank": int(self.rank),
            "reg_param": float(self.reg_param),
            "max_iter": int(self.max_iter),
            "seed": int(self.seed),
        }


def als_estimator(
    params: AlsParams, num_blocks: int, user_col: str = "user_id", item_col: str = "movie_id"
) -> ALS:
    """An unfitted model with ``num_blocks`` user blocks and :func:`item_blocks` item blocks."""
    return ALS(
        rank=params.rank,
        regParam=params.reg_param,
        maxIter=params.max_iter,
        seed=params.seed,
        numUserBlocks=num_blocks,
        numItemBlocks=item_blocks(num_blocks),
        implicitPrefs=False,
        nonnegative=False,
        userCol=user_col,
        itemCol=item_col,
        ratingCol="rating",
        coldStartStrategy="drop",
        # Shuffle files of earlier iterations are deleted at each checkpoint.
        checkpointInterval=3 if num_blocks >= LARGE_FIT_BLOCKS else 10,
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )


# Default block sizing. In every iteration each user's vector is sent to every item block that
# holds one of their movies, so the number of item blocks sets how much a fit shuffles: it stays
# at two until a block would hold more than about 40 million ratings. User blocks cost little and
# give a fit its parallelism. Both depend only on the data, so a fit gives the same factors on any
# cluster and a sweep cell equals a stand-alone fit of the same setting.
MIN_BLOCKS = 2
SMALL_FIT_ROWS = 2_000_000
LARGE_FIT_BLOCKS = 8
ROWS_PER_BLOCK = 10_000_000
USER_BLOCKS_PER_ITEM_BLOCK = 4
# Every task of a fit keeps a buffer per pair of a user and an item block: a million at most.
MAX_BLOCKS = 1000


def default_blocks(n_train: int) -> int:
    if n_train <= SMALL_FIT_ROWS:
        return MIN_BLOCKS
    return int(min(MAX_BLOCKS, max(LARGE_FIT_BLOCKS, -(-int(n_train) // ROWS_PER_BLOCK))))


def item_blocks(num_blocks: int) -> int:
    """Item blocks of a fit with this many user blocks."""
    if num_blocks < LARGE_FIT_BLOCKS:
        return num_blocks
    return num_blocks // USER_BLOCKS_PER_ITEM_BLOCK


def train_als(train: DataFrame, params: AlsParams = AlsParams(), n_train: int | None = None) -> ALSModel:
    """Fit factors on ``user_id, movie_id, rating`` rows (ids already INT).

    A checkpoint directory is ensured first, so long fits truncate lineage and
    a lost executor does not replay every earlier iteration.
    """
    checkpoint_root(train.sparkSession)
    rows = train.select("user_id", "movie_id", "rating")
    blocks = params.num_blocks
    if blocks is None:
        blocks = default_blocks(n_train if n_train is not None else rows.count())
    return als_estimator(params, blocks).fit(rows)


def factor_table(model: ALSModel) -> DataFrame:
    """User and movie factors as one table ``side, id, features``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def score_pairs(model: ALSModel, pairs: DataFrame, user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """Add ``prediction FLOAT`` to pairs whose user and movie both have factors.

    Ids outside the 32-bit key space can have no factors and are dropped before
    the model sees them. Other columns pass through unchanged.
    """
    keyed = (
        pairs.where(id_in_range(user_col) & id_in_range(item_col))
        .withColumn("_als_user", F.col(user_col).cast("int"))
        .withColumn("_als_item", F.col(item_col).cast("int"))
    )
    model = model.copy()
    model.setUserCol("_als_user").setItemCol("_als_item").setPredictionCol("prediction")
    model.setColdStartStrategy("drop")
    return model.transform(keyed).drop("_als_user", "_als_item")


def validate_als(model: ALSModel, validation: DataFrame, n_validation: int) -> dict:
    """``rmse, n_scored, n_dropped`` of a fitted model on labelled validation rows."""
    scored = score_pairs(model, validation)
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")).first()
    n_scored = int(row["n"])
    return {
        "rmse": None if n_scored == 0 else float(row["rmse"]),
        "n_scored": n_scored,
        "n_dropped": int(n_validation) - n_scored,
    }


def fit_and_validate(
    train: DataFrame, validation: DataFrame, n_validation: int, params: AlsParams, n_train: int | None = None
) -> dict:
    """One sweep-table row: parameters plus validation error of a fresh fit."""
    model = train_als(train, params, n_train)
    metrics = validate_als(model, validation, n_validation)
    return {**params.sweep_key(), **metrics}


SWEEP_SCHEMA = (
    "rank int, reg_param double, max_iter int, seed bigint, "
    "rmse double, n_scored bigint, n_dropped bigint"
)
SWEEP_COLUMNS = ["rank", "reg_param", "max_iter", "seed", "rmse", "n_scored", "n_dropped"]


def sweep_frame(spark, rows: list[dict]) -> DataFrame:
    """A sweep table from per-cell metric rows (one small row per fit)."""
    return spark.createDataFrame([tuple(r[c] for c in SWEEP_COLUMNS) for r in rows], SWEEP_SCHEMA)


