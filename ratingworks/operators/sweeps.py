"""Reports over a log of model fits (one row per fit of a tuning experiment).

A *cell* is one parameter setting of an experiment. Parameters are compared
exactly, never rounded, and a run counts as valid when its rmse is neither null
nor NaN. Each report is a grouped aggregate on the experiment or cell key. The
only windows run per cell group over its handful of iteration counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingworks.functions.columns import is_valid_metric, param_column_name

CELL = ["experiment_id", "rank", "reg_param", "max_iter", "seed"]
CELL_NO_SEED = ["experiment_id", "rank", "reg_param", "max_iter"]

# The standard tuning grid: factor ranks, regularisation values (k/180 rounded
# to 8 places for k = 1..9) and the fixed iteration count of its fits.
GRID_RANKS = (4, 6, 8, 10, 12, 14)
GRID_REG_PARAMS = (
    0.00555556, 0.01111111, 0.01666667, 0.02222222, 0.02777778,
    0.03333333, 0.03888889, 0.04444444, 0.05,
)
GRID_MAX_ITER = 10


def grid_reg_param(number: int) -> float:
    """The regularisation with this number on the grid, which may be continued beyond its ends."""
    return round(number / 180, 8)


# The standard convergence sweep: iteration counts at rank 12 and reg_param 0.1.
CONVERGENCE_ITERS = (10, 12, 14, 16, 18, 20, 22, 24)
CONVERGENCE_RANK = 12
CONVERGENCE_REG_PARAM = 0.1


def sweep_as_runs(sweep: DataFrame, experiment_id: int = 0) -> DataFrame:
    """View a sweep table (one row per cell) as a fit log of one experiment.

    Every report in this module then applies to a fresh sweep as well: one run
    per cell, all finished.
    """
    order = Window.orderBy("rank", "reg_param", "max_iter", "seed")
    now = F.current_timestamp()
    return sweep.select(
        F.row_number().over(order).cast("bigint").alias("run_id"),
        F.lit(experiment_id).cast("bigint").alias("experiment_id"),
        "rank", "reg_param", "max_iter", "seed", "rmse", "n_scored", "n_dropped",
        now.alias("started_at"),
        now.alias("finished_at"),
    )


def _valid_rmse():
    return F.when(is_valid_metric("rmse"), F.col("rmse"))


def sweep_cells(runs: DataFrame) -> DataFrame:
    best = F.struct(
        F.col("rmse").alias("rmse"),
        F.col("run_id").alias("run_id"),
        F.col("n_scored").alias("n_scored"),
        F.col("n_dropped").alias("n_dropped"),
    )
    cells = runs.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum(F.col("finished_at").isNull().cast("long")).alias("n_failed"),
        F.min(F.when(is_valid_metric("rmse"), best)).alias("_best"),
    )
    return cells.select(
        *CELL,
        "n_runs",
        "n_failed",
        F.col("_best.rmse").alias("rmse"),
        F.col("_best.n_scored").alias("n_scored"),
        F.col("_best.n_dropped").alias("n_dropped"),
    )


LATEST_COLUMNS = CELL + ["run_id", "rmse", "n_scored", "n_dropped", "started_at", "finished_at"]


def latest_per_cell(runs: DataFrame) -> DataFrame:
    """The current run of each cell: latest finished (ties to larger run_id), else latest started."""
    key = F.struct(
        F.col("finished_at").isNotNull().alias("finished"),
        F.coalesce("finished_at", "started_at").alias("at"),
        F.col("run_id").alias("run_id"),
        *[F.col(c).alias(c) for c in ["rmse", "n_scored", "n_dropped", "started_at", "finished_at"]],
    )
    latest = runs.groupBy(*CELL).agg(F.max(key).alias("_k"))
    return latest.select(
        *CELL,
        *[F.col(f"_k.{c}").alias(c) for c in ["run_id", "rmse", "n_scored", "n_dropped", "started_at", "finished_at"]],
    )


def merge_runs(current: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Upsert new runs into a per-cell table; merging the same runs again is a no-op."""
    return latest_per_cell(current.select(*LATEST_COLUMNS).unionByName(new_runs.select(*LATEST_COLUMNS)))


def error_surface(
    runs: DataFrame, reg_params: Sequence[float] = GRID_REG_PARAMS, max_iter: int = GRID_MAX_ITER
) -> DataFrame:
    """Rank by reg_param matrix of the minimum valid rmse, one row per (experiment, rank)."""
    values = [float(v) for v in reg_params]
    rows = runs.where((F.col("max_iter") == max_iter) & F.col("reg_param").isin(values))
    wide = rows.groupBy("experiment_id", "rank").pivot("reg_param", values).agg(F.min(_valid_rmse()))
    names = [param_column_name("reg", v) for v in values]
    return wide.toDF("experiment_id", "rank", *names)


def validation_curve_by_rank(runs: DataFrame, reg_param: float = 0.05, max_iter: int = GRID_MAX_ITER) -> DataFrame:
    rows = runs.where((F.col("reg_param") == reg_param) & (F.col("max_iter") == max_iter))
    return rows.groupBy("experiment_id", "rank").agg(
        F.min(_valid_rmse()).alias("rmse"), F.count(F.lit(1)).alias("n_runs")
    )


def validation_curve_by_reg(runs: DataFrame, rank: int = 14, max_iter: int = GRID_MAX_ITER) -> DataFrame:
    rows = runs.where((F.col("rank") == rank) & (F.col("max_iter") == max_iter))
    return rows.groupBy("experiment_id", "reg_param").agg(
        F.min(_valid_rmse()).alias("rmse"), F.count(F.lit(1)).alias("n_runs")
    )


def best_params(runs: DataFrame) -> DataFrame:
    """Per experiment the valid cell with the lowest rmse, and whether it sits on the grid edge."""
    run_key = F.struct(F.col("rmse").alias("rmse"), F.col("run_id").alias("run_id"), F.col("seed").alias("seed"))
    cells = (
        runs.where(is_valid_metric("rmse"))
        .groupBy(*CELL_NO_SEED)
        .agg(F.min(run_key).alias("_r"))
        .select(*CELL_NO_SEED, F.col("_r.rmse").alias("rmse"), F.col("_r.seed").alias("seed"))
    )
    cell_key = F.struct(*[F.col(c).alias(c) for c in ["rmse", "rank", "reg_param", "max_iter", "seed"]])
    best = (
        cells.groupBy("experiment_id")
        .agg(F.min(cell_key).alias("_b"))
        .select("experiment_id", *[F.col(f"_b.{c}").alias(c) for c in ["rank", "reg_param", "max_iter", "seed", "rmse"]])
    )
    ranges = runs.groupBy("experiment_id").agg(
        *[
            agg(F.col(p)).alias(f"_{name}_{p}")
            for p in ["rank", "reg_param", "max_iter"]
            for name, agg in (("min", F.min), ("max", F.max), ("n", F.countDistinct))
        ]
    )

    def edge(p: str):
        return (F.col(f"_n_{p}") > 1) & (
            (F.col(p) == F.col(f"_min_{p}")) | (F.col(p) == F.col(f"_max_{p}"))
        )

    return best.join(ranges, "experiment_id", "inner").select(
        "experiment_id",
        "rank",
        "reg_param",
        "max_iter",
        "seed",
        "rmse",
        (edge("rank") | edge("reg_param") | edge("max_iter")).alias("on_grid_edge"),
    )


def convergence_curve(runs: DataFrame) -> DataFrame:
    group = ["experiment_id", "rank", "reg_param"]
    per_iter = runs.groupBy(*group, "max_iter").agg(F.min(_valid_rmse()).alias("rmse"))
    counts = per_iter.groupBy(*group).agg(F.count(F.lit(1)).alias("_n_iters"))
    curves = per_iter.join(counts.where(F.col("_n_iters") >= 2), group, "left_semi")
    prev = F.lag("rmse").over(Window.partitionBy(*group).orderBy("max_iter"))
    return curves.select(*group, "max_iter", "rmse", (F.col("rmse") - prev).alias("delta"))


def rerun_spread(runs: DataFrame) -> DataFrame:
    cells = (
        runs.where(is_valid_metric("rmse"))
        .groupBy(*CELL)
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.min("rmse").alias("min_rmse"),
            F.max("rmse").alias("max_rmse"),
        )
        .where(F.col("n_runs") >= 2)
    )
    return cells.withColumn("spread", F.col("max_rmse") - F.col("min_rmse"))


def incomplete_experiments(
    runs: DataFrame,
    ranks: Sequence[int] = GRID_RANKS,
    reg_params: Sequence[float] = GRID_REG_PARAMS,
    max_iter: int = GRID_MAX_ITER,
) -> DataFrame:
    """Grid cells with no valid run yet, for every experiment that touched the grid."""
    in_grid = runs.where(
        F.col("rank").isin(list(ranks))
        & F.col("reg_param").isin([float(v) for v in reg_params])
        & (F.col("max_iter") == max_iter)
    )
    status = in_grid.groupBy("experiment_id", "rank", "reg_param").agg(
        F.lit(True).alias("attempted"),
        F.max(is_valid_metric("rmse")).alias("_done"),
    )
    grid = F.array(
        *[
            F.struct(F.lit(r).cast("int").alias("rank"), F.lit(float(g)).alias("reg_param"))
            for r in ranks
            for g in reg_params
        ]
    )
    cells = (
        in_grid.select("experiment_id")
        .distinct()
        .select("experiment_id", F.explode(grid).alias("c"))
        .select("experiment_id", "c.rank", "c.reg_param")
    )
    return (
        cells.join(status, ["experiment_id", "rank", "reg_param"], "left")
        .where(~F.coalesce(F.col("_done"), F.lit(False)))
        .select("experiment_id", "rank", "reg_param", F.coalesce("attempted", F.lit(False)).alias("attempted"))
    )


def _fit_seconds():
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return F.coalesce(F.sum(F.when(F.col("finished_at").isNotNull(), micros)) / F.lit(1e6), F.lit(0.0))


def fit_duration_stats(runs: DataFrame) -> DataFrame:
    return runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum(F.col("finished_at").isNull().cast("long")).alias("n_failed"),
        F.countDistinct("rank", "reg_param", "max_iter", "seed").alias("n_cells"),
        _fit_seconds().cast("double").alias("fit_seconds"),
        F.min("started_at").alias("first_started_at"),
        F.max("finished_at").alias("last_finished_at"),
    )


def rank_monotonicity_check(runs: DataFrame, reg_param: float = 0.05) -> DataFrame:
    curve = validation_curve_by_rank(runs, reg_param).where(F.col("rmse").isNotNull())
    rise = F.col("rmse") - F.lag("rmse").over(Window.partitionBy("experiment_id").orderBy("rank"))
    steps = curve.withColumn("_rise", rise)
    per_exp = steps.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("_rise").alias("_max_rise")
    )
    return per_exp.where(F.col("n_points") >= 2).select(
        "experiment_id",
        "n_points",
        (F.col("_max_rise") <= 0).alias("falls"),
        F.greatest(F.col("_max_rise"), F.lit(0.0)).alias("worst_rise"),
    )


def tuning_report(runs: DataFrame) -> DataFrame:
    best = best_params(runs).select(
        "experiment_id",
        F.col("rank").alias("best_rank"),
        F.col("reg_param").alias("best_reg_param"),
        F.col("max_iter").alias("best_max_iter"),
        F.col("rmse").alias("best_rmse"),
        "on_grid_edge",
    )
    cells = runs.groupBy("experiment_id", "rank", "reg_param", "max_iter", "seed").agg(
        F.max(is_valid_metric("rmse")).alias("_valid")
    )
    cell_counts = cells.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum(F.col("_valid").cast("long")).alias("n_valid_cells")
    )
    cost = runs.groupBy("experiment_id").agg(
        F.sum(F.col("finished_at").isNull().cast("long")).alias("n_failed_runs"),
        _fit_seconds().cast("double").alias("fit_seconds"),
    )
    return (
        cell_counts.join(cost, "experiment_id")
        .join(best, "experiment_id", "left")
        .select(
            "experiment_id",
            "best_rank",
            "best_reg_param",
            "best_max_iter",
            "best_rmse",
            "on_grid_edge",
            "n_cells",
            "n_valid_cells",
            "n_failed_runs",
            "fit_seconds",
        )
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the tests.
# ---------------------------------------------------------------------------

_OK = "(rmse IS NOT NULL AND NOT isnan(rmse))"
_CELL_SQL = "experiment_id, rank, reg_param, max_iter, seed"

SWEEP_CELLS_SQL = f"""
WITH best AS (
  SELECT {_CELL_SQL}, rmse, n_scored, n_dropped FROM fit_runs WHERE {_OK}
  QUALIFY row_number() OVER (PARTITION BY {_CELL_SQL} ORDER BY rmse, run_id) = 1),
cells AS (
  SELECT {_CELL_SQL}, count(*) AS n_runs, count(*) FILTER (WHERE finished_at IS NULL) AS n_failed
  FROM fit_runs GROUP BY {_CELL_SQL})
SELECT c.experiment_id, c.rank, c.reg_param, c.max_iter, c.seed, c.n_runs, c.n_failed,
       b.rmse, b.n_scored, b.n_dropped
FROM cells c LEFT JOIN best b ON b.experiment_id = c.experiment_id AND b.rank = c.rank
  AND b.reg_param = c.reg_param AND b.max_iter = c.max_iter AND b.seed = c.seed
"""

SWEEP_LATEST_PER_CELL_SQL = f"""
SELECT {_CELL_SQL}, run_id, rmse, n_scored, n_dropped, started_at, finished_at FROM fit_runs
QUALIFY row_number() OVER (
  PARTITION BY {_CELL_SQL}
  ORDER BY finished_at IS NOT NULL DESC, coalesce(finished_at, started_at) DESC, run_id DESC) = 1
"""

ERROR_SURFACE_SQL = (
    "SELECT experiment_id, rank, "
    + ", ".join(
        f"min(rmse) FILTER (WHERE reg_param = CAST({v!r} AS DOUBLE) AND {_OK}) AS {param_column_name('reg', v)}"
        for v in GRID_REG_PARAMS
    )
    + " FROM fit_runs WHERE max_iter = 10 AND reg_param IN ("
    + ", ".join(f"CAST({v!r} AS DOUBLE)" for v in GRID_REG_PARAMS)
    + ") GROUP BY experiment_id, rank"
)

VALIDATION_CURVE_BY_RANK_SQL = f"""
SELECT experiment_id, rank, min(rmse) FILTER (WHERE {_OK}) AS rmse, count(*) AS n_runs
FROM fit_runs WHERE reg_param = 0.05 AND max_iter = 10 GROUP BY experiment_id, rank
"""

VALIDATION_CURVE_BY_REG_SQL = f"""
SELECT experiment_id, reg_param, min(rmse) FILTER (WHERE {_OK}) AS rmse, count(*) AS n_runs
FROM fit_runs WHERE rank = 14 AND max_iter = 10 GROUP BY experiment_id, reg_param
"""

BEST_PARAMS_SQL = f"""
WITH cells AS (
  SELECT experiment_id, rank, reg_param, max_iter, rmse, seed FROM fit_runs WHERE {_OK}
  QUALIFY row_number() OVER (PARTITION BY experiment_id, rank, reg_param, max_iter ORDER BY rmse, run_id) = 1),
best AS (
  SELECT * FROM cells
  QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY rmse, rank, reg_param, max_iter) = 1),
rng AS (
  SELECT experiment_id,
         min(rank) AS mn_r, max(rank) AS mx_r, count(DISTINCT rank) AS n_r,
         min(reg_param) AS mn_g, max(reg_param) AS mx_g, count(DISTINCT reg_param) AS n_g,
         min(max_iter) AS mn_i, max(max_iter) AS mx_i, count(DISTINCT max_iter) AS n_i
  FROM fit_runs GROUP BY experiment_id)
SELECT b.experiment_id, b.rank, b.reg_param, b.max_iter, b.seed, b.rmse,
       (n_r > 1 AND (b.rank = mn_r OR b.rank = mx_r))
       OR (n_g > 1 AND (b.reg_param = mn_g OR b.reg_param = mx_g))
       OR (n_i > 1 AND (b.max_iter = mn_i OR b.max_iter = mx_i)) AS on_grid_edge
FROM best b JOIN rng ON rng.experiment_id = b.experiment_id
"""

CONVERGENCE_CURVE_SQL = f"""
WITH p AS (
  SELECT experiment_id, rank, reg_param, max_iter, min(rmse) FILTER (WHERE {_OK}) AS rmse
  FROM fit_runs GROUP BY experiment_id, rank, reg_param, max_iter),
g AS (SELECT experiment_id, rank, reg_param FROM p GROUP BY experiment_id, rank, reg_param HAVING count(*) >= 2)
SELECT p.experiment_id, p.rank, p.reg_param, p.max_iter, p.rmse,
       p.rmse - lag(p.rmse) OVER (PARTITION BY p.experiment_id, p.rank, p.reg_param ORDER BY p.max_iter) AS delta
FROM p JOIN g ON g.experiment_id = p.experiment_id AND g.rank = p.rank AND g.reg_param = p.reg_param
"""

RERUN_SPREAD_SQL = f"""
SELECT {_CELL_SQL}, count(*) AS n_runs, min(rmse) AS min_rmse, max(rmse) AS max_rmse,
       max(rmse) - min(rmse) AS spread
FROM fit_runs WHERE {_OK} GROUP BY {_CELL_SQL} HAVING count(*) >= 2
"""

INCOMPLETE_EXPERIMENTS_SQL = f"""
WITH in_grid AS (
  SELECT * FROM fit_runs
  WHERE rank IN ({", ".join(str(r) for r in GRID_RANKS)})
    AND reg_param IN ({", ".join(f"CAST({v!r} AS DOUBLE)" for v in GRID_REG_PARAMS)})
    AND max_iter = {GRID_MAX_ITER}),
grid AS (
  SELECT CAST(r AS INTEGER) AS rank, g AS reg_param
  FROM unnest([{", ".join(str(r) for r in GRID_RANKS)}]) t1(r)
  CROSS JOIN unnest([{", ".join(f"CAST({v!r} AS DOUBLE)" for v in GRID_REG_PARAMS)}]) t2(g)),
status AS (
  SELECT experiment_id, rank, reg_param, bool_or({_OK}) AS done FROM in_grid
  GROUP BY experiment_id, rank, reg_param)
SELECT e.experiment_id, grid.rank, grid.reg_param, s.experiment_id IS NOT NULL AS attempted
FROM (SELECT DISTINCT experiment_id FROM in_grid) e CROSS JOIN grid
LEFT JOIN status s ON s.experiment_id = e.experiment_id AND s.rank = grid.rank AND s.reg_param = grid.reg_param
WHERE NOT coalesce(s.done, false)
"""

_FIT_SECONDS_SQL = (
    "coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)) FILTER (WHERE finished_at IS NOT NULL)"
    " / 1e6, 0.0)"
)

FIT_DURATION_STATS_SQL = f"""
WITH cells AS (SELECT experiment_id, count(*) AS n_cells
               FROM (SELECT DISTINCT experiment_id, rank, reg_param, max_iter, seed FROM fit_runs) d
               GROUP BY experiment_id)
SELECT r.experiment_id, count(*) AS n_runs, count(*) FILTER (WHERE finished_at IS NULL) AS n_failed,
       any_value(cells.n_cells) AS n_cells, CAST({_FIT_SECONDS_SQL} AS DOUBLE) AS fit_seconds,
       min(started_at) AS first_started_at, max(finished_at) AS last_finished_at
FROM fit_runs r JOIN cells ON cells.experiment_id = r.experiment_id GROUP BY r.experiment_id
"""

RANK_MONOTONICITY_CHECK_SQL = f"""
WITH c AS ({VALIDATION_CURVE_BY_RANK_SQL}),
s AS (SELECT experiment_id, rmse - lag(rmse) OVER (PARTITION BY experiment_id ORDER BY rank) AS rise
      FROM c WHERE rmse IS NOT NULL)
SELECT experiment_id, count(*) AS n_points, max(rise) <= 0 AS falls, greatest(max(rise), 0.0) AS worst_rise
FROM s GROUP BY experiment_id HAVING count(*) >= 2
"""

TUNING_REPORT_SQL = f"""
WITH b AS ({BEST_PARAMS_SQL}),
cells AS (
  SELECT experiment_id, count(*) AS n_cells, count(*) FILTER (WHERE ok) AS n_valid_cells
  FROM (SELECT {_CELL_SQL}, bool_or({_OK}) AS ok FROM fit_runs GROUP BY {_CELL_SQL}) x
  GROUP BY experiment_id),
cost AS (
  SELECT experiment_id, count(*) FILTER (WHERE finished_at IS NULL) AS n_failed_runs,
         CAST({_FIT_SECONDS_SQL} AS DOUBLE) AS fit_seconds
  FROM fit_runs GROUP BY experiment_id)
SELECT cells.experiment_id, b.rank AS best_rank, b.reg_param AS best_reg_param, b.max_iter AS best_max_iter,
       b.rmse AS best_rmse, b.on_grid_edge, cells.n_cells, cells.n_valid_cells, cost.n_failed_runs, cost.fit_seconds
FROM cells JOIN cost ON cost.experiment_id = cells.experiment_id
LEFT JOIN b ON b.experiment_id = cells.experiment_id
"""
