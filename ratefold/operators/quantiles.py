"""Distributed exact quantiles.

Spark's built-in `percentile` collects all distinct values of a group in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.operators.lookup import count_by_key, lookup
from ratefold.operators.materialize import checkpoint
from ratefold.operators.ordering import with_running_total


def exact_quantiles(
    df: DataFrame,
    value_column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with a linearly interpolated quantile per named probability.

    Rows are first counted per distinct value. The cumulative counts give each value's positions
    in sort order, which are used to select the quantiles.
    """
    values = df.select(*by, F.col(value_column).alias("_value")).where(
        "_value IS NOT NULL"
    )
    counts = checkpoint(count_by_key(values, *by, "_value"), size=F.sum("n"))
    cumulative = with_running_total(
        counts.rows, "_through", F.col("n"), ["_value"], by, n_rows=counts.n_rows
    )
    if by:
        group_sizes = checkpoint(
            counts.rows.groupBy(*by).agg(F.sum("n").alias("_size"))
        )
        cumulative = lookup(
            cumulative, group_sizes, by, key_counts=count_by_key(counts.rows, *by)
        )
    else:
        cumulative = cumulative.withColumn("_size", F.lit(counts.metrics["size"] or 0))
    return cumulative.groupBy(*by).agg(
        *(_interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (F.col("_size") - 1) * float(probability)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_through") > index, F.col("_value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
