"""Local quadratic regression (LOESS; Cleveland and Devlin, 1988) on an aggregated series."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.operators.materialize import checkpoint
from ratefold.session import clamp_task_count
from ratefold.sources.tables import create_small_df

SPAN = 0.75
GRID_POINTS = 80
Z_95 = 1.96
# Yearly means outside this range are based on very few ratings and would distort the trend.
PLAUSIBLE_MEAN_RANGE = (3.0, 4.5)

# With fewer neighbours, those with non-zero weight may not determine a quadratic.
MIN_NEIGHBOURS = 5
# Every fit reads the whole series, so it must be small enough to send to every task.
MAX_POINTS = 1_000_000
WEIGHTS_PER_TASK = 1_000_000

CURVE_SCHEMA = (
    "grid_index int, x double, fit double, se double, lower double, upper double"
)


def rating_trend(
    stats: DataFrame, x_column: str, y_range: tuple[float, float] = PLAUSIBLE_MEAN_RANGE
) -> DataFrame:
    """Smooth `mean_rating` over `x_column`, weighting levels equally regardless of their counts."""
    return local_regression(
        stats.where(F.col("mean_rating").between(*y_range)), x_column, "mean_rating"
    )


def local_regression(
    series: DataFrame,
    x_column: str,
    y_column: str,
    span: float = SPAN,
    n_grid: int = GRID_POINTS,
) -> DataFrame:
    """Return the fitted curve on a uniform grid, with standard errors and a normal 95% interval.

    `series` must have one row per `x_column` value. The result is empty if the series is too short
    to smooth.
    """
    xy_df = series.select(
        F.col(x_column).cast("double").alias("x"),
        F.col(y_column).cast("double").alias("y"),
    )
    points = checkpoint(xy_df.dropna(), lowest=F.min("x"), highest=F.max("x"))
    spark = series.sparkSession
    n_neighbours = math.floor(span * points.n_rows)
    if n_neighbours < MIN_NEIGHBOURS:
        return create_small_df(spark, [], CURVE_SCHEMA)
    if points.n_rows > MAX_POINTS:
        raise ValueError(
            f"Aggregate the series to at most {MAX_POINTS} points before smoothing it"
        )

    x_min = points.metrics["lowest"]
    x_max = points.metrics["highest"]
    grid_rows = [(i, x_min + (x_max - x_min) * i / (n_grid - 1)) for i in range(n_grid)]
    grid_df = create_small_df(spark, grid_rows, "grid_index int, x double")
    # Also fit at the observed points, whose residuals are needed for the residual standard error.
    targets_df = grid_df.unionByName(points.rows, allowMissingColumns=True)
    n_tasks = clamp_task_count(
        spark, points.n_rows * (points.n_rows + n_grid) / WEIGHTS_PER_TASK
    )
    all_points = points.rows.agg(F.expr("collect_list(struct(x, y))")).scalar()
    prepared_df = targets_df.repartition(n_tasks, "x").withColumn("points", all_points)
    fits_df = checkpoint(_fit_local_quadratic(prepared_df, n_neighbours)).rows

    residual_se_df = fits_df.where("y IS NOT NULL").selectExpr(
        "sqrt(try_divide(sum(pow(y - fit, 2)), sum(1 - 2 * own_coefficient + squared_length)))"
    )
    curve_df = fits_df.where("y IS NULL").withColumn(
        "se", residual_se_df.scalar() * F.sqrt("squared_length")
    )
    margin_sql = f"{Z_95}D * se"
    return curve_df.selectExpr(
        "grid_index",
        "x",
        "fit",
        "se",
        f"fit - {margin_sql} AS lower",
        f"fit + {margin_sql} AS upper",
    )


def _fit_local_quadratic(targets_df: DataFrame, n_neighbours: int) -> DataFrame:
    """Fit a tricube-weighted quadratic around each target `x`.

    The fit uses constant, linear (t) and quadratic (q) basis terms that are orthogonal under the
    weights. This avoids solving a linear system and stays numerically stable when an outlier year
    lies far from all the others.
    """

    def weighted_sum(term: str) -> str:
        return f"aggregate(near, 0D, (total, p) -> total + p.w * {term})"

    def linear_term(x: str) -> str:
        return f"({x} - centre)"

    def quadratic_term(x: str) -> str:
        return f"({linear_term(x)} * ({linear_term(x)} - ttt / tt) - tt / mass)"

    def influence(x: str) -> str:
        return f"(1 / mass + {linear_term('x')} * {linear_term(x)} / tt + {quadratic_term('x')} * {quadratic_term(x)} / qq)"

    tricube = "pow(1 - pow(least(abs(p.x - x) / reach, 1), 3), 3)"
    column_exprs = {
        "reach": f"sort_array(transform(points, p -> abs(p.x - x)))[{n_neighbours - 1}]",
        "near": f"transform(points, p -> struct(p.x AS x, p.y AS y, {tricube} AS w))",
        "mass": weighted_sum("1"),
        "centre": f"{weighted_sum('p.x')} / mass",
        "tt": weighted_sum(f"pow({linear_term('p.x')}, 2)"),
        "ttt": weighted_sum(f"pow({linear_term('p.x')}, 3)"),
        "qq": weighted_sum(f"pow({quadratic_term('p.x')}, 2)"),
        "fit": weighted_sum(f"{influence('p.x')} * p.y"),
        "squared_length": weighted_sum(f"p.w * pow({influence('p.x')}, 2)"),
        "own_coefficient": influence("x"),
    }
    for name, expr in column_exprs.items():
        targets_df = targets_df.withColumn(name, F.expr(expr))
    return targets_df.select(
        "grid_index", "x", "y", "fit", "squared_length", "own_coefficient"
    )
