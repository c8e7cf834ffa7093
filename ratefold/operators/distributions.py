"""Histograms and kernel density estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.operators.lookup import join_null_safe, lookup
from ratefold.operators.materialize import checkpoint
from ratefold.operators.quantiles import exact_quantiles
from ratefold.session import clamp_task_count

MARGINAL_BINS = 50
DENSITY_POINTS = 512
KERNELS_PER_TASK = 2_000_000


def histogram(df: DataFrame, value_col: str, bins: int, by: Sequence[str]) -> DataFrame:
    """Count the values per group and `bin`, including empty bins between the min and max.

    Bins are `(max - min) / (bins - 1)` wide, centred on multiples of that width and closed on the
    right. A constant group has the single bin 0. `df` is scanned twice.
    """
    if bins < 2:
        raise ValueError("A histogram needs at least two bins")
    values_df = df.select(*by, F.col(value_col).alias("x")).where("x IS NOT NULL")
    bin_params = checkpoint(
        values_df.groupBy(*by).agg(
            F.expr("min(x) AS lowest"),
            F.expr("max(x) AS highest"),
            F.expr(
                f"if(max(x) - min(x) < 1e-9, NULL, (max(x) - min(x)) / {bins - 1}) AS width"
            ),
        )
    )

    def bin_sql(column: str) -> str:
        return f"coalesce(ceil({column} / width - 0.5 - 1e-8), 0)"

    joined_df = lookup(values_df, bin_params, by)
    binned_df = joined_df.selectExpr("* EXCEPT (x)", f"{bin_sql('x')} AS bin", "1 AS n")
    empty_bins_df = bin_params.rows.selectExpr(
        "*",
        f"explode(sequence({bin_sql('lowest')}, {bin_sql('highest')})) AS bin",
        "0 AS n",
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*by, "bin", F.expr("coalesce(bin * width, lowest) AS center"))
        .agg(F.expr("sum(n) AS n"))
    )


def marginal_histograms(totals: DataFrame, bins: int = MARGINAL_BINS) -> DataFrame:
    """Compute histograms of log rating count and mean rating from per-movie or per-user totals."""
    unpivoted_df = totals.selectExpr(
        "stack(2, 'log10_count', log10(n), 'mean_rating', total / n) AS (axis, value)"
    )
    return histogram(unpivoted_df, "value", bins, by=["axis"])


def density(
    df: DataFrame, value_col: str, by: Sequence[str], n_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian KDE on a shared grid for each group with at least two values.

    Kernels are summed exactly, with map-side aggregation. The bandwidth follows Silverman's rule
    of thumb.
    """
    values_df = df.select(*by, F.col(value_col).alias("value")).where(
        "value IS NOT NULL"
    )
    points = checkpoint(values_df, lowest=F.min("value"), highest=F.max("value"))
    min_value = points.metrics["lowest"] or 0.0
    max_value = points.metrics["highest"] or 0.0
    x = min_value + F.col("grid_index") * ((max_value - min_value) / (n_points - 1))
    z = (x - F.col("value")) / F.col("bandwidth")
    kde = F.avg(F.exp(z * z / -2)) / (F.col("bandwidth") * math.sqrt(2 * math.pi))
    n_tasks = clamp_task_count(
        df.sparkSession, points.n_rows * n_points / KERNELS_PER_TASK
    )
    return (
        lookup(
            points.rows, checkpoint(_compute_bandwidths(points.rows, by)), by, "inner"
        )
        .repartition(n_tasks)
        .withColumn("grid_index", F.expr(f"explode(sequence(0, {n_points - 1}))"))
        .groupBy(*by, "grid_index", "bandwidth")
        .agg(kde.alias("density"))
        .select(*by, "grid_index", x.alias("x"), "bandwidth", "density")
    )


def _compute_bandwidths(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    stats_df = values_df.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr("stddev_samp(value) AS sd"),
        F.expr("min(value) AS lowest"),
    )
    quartiles_df = exact_quantiles(values_df, "value", {"q1": 0.25, "q3": 0.75}, by)
    # Near-constant groups can have zero spread; the first non-zero fallback keeps the KDE finite.
    spreads = ["least(sd, (q3 - q1) / 1.34D)", "sd", "abs(lowest)", "1"]
    spread = (
        f"coalesce({', '.join(f'nullif({candidate}, 0)' for candidate in spreads)})"
    )
    return join_null_safe(stats_df.where("n >= 2"), quartiles_df, by).select(
        *by, F.expr(f"0.9D * {spread} * pow(n, -0.2D) AS bandwidth")
    )
