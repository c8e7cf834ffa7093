"""Small statistical expressions shared by the reports and the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order. Values that agree to this many decimal
# places are treated as equal, which keeps rankings deterministic under any partitioning.
COMPARISON_DECIMALS = 9


def to_sql_double(value: float | None) -> str:
    """Format a value as a full-precision SQL double literal."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def comparison_key(sql_expr: str) -> Column:
    """Build a sort or grouping key that ignores floating-point summation error.

    Uses `rint` because `round` would allocate a decimal per row.
    """
    return F.expr(f"rint(({sql_expr}) * 1E{COMPARISON_DECIMALS}) + 0")


def root_mean_square(error: Column) -> Column:
    """Aggregate a column of errors to its RMSE, or null if there are no values."""
    return F.sqrt(F.avg(error * error))


def regularized_mean(total: Column, n: Column, penalty: Column | float) -> Column:
    """Return the mean shrunk towards zero, as if there were `penalty` extra zero observations."""
    return F.try_divide(total, n + penalty)


def percentage(part: Column, total: Column) -> Column:
    """Return a percentage rounded half-to-even to one decimal place."""
    return F.rint(F.try_divide(part * 1000, total)) / 10


def correlation(x: Column, y: Column) -> Column:
    """Aggregate to the Pearson correlation, or null if either column is constant."""
    tolerance = 10.0**-COMPARISON_DECIMALS
    has_variance = (F.max(x) - F.min(x) > tolerance) & (F.max(y) - F.min(y) > tolerance)
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
