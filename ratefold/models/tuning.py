"""Hyperparameter tuning for the shrinkage penalty."""

from collections.abc import Sequence

from ratefold.models.additive import FACTORS, Factor
from ratefold.models.evaluation import evaluate_family
from ratefold.models.examples import Examples
from ratefold.models.fitting import Variant, fit_family

PENALTY_GRID = tuple(float(penalty) for penalty in range(11))
# RMSEs within this tolerance are treated as tied, and the smaller penalty is preferred.
TIE_TOLERANCE = 1e-12

# One penalty per factor.
GridPoint = tuple[float, ...]


def find_best_index(rmses: Sequence[float | None]) -> int:
    """Return the first index within tolerance of the lowest RMSE, or 0 if nothing was scored."""
    non_null = [rmse for rmse in rmses if rmse is not None]
    ties = (
        i
        for i, rmse in enumerate(rmses)
        if rmse is not None and rmse <= min(non_null) + TIE_TOLERANCE
    )
    return next(ties, 0)


def search_per_factor(
    train: Examples,
    validation: Examples,
    grid: Sequence[float] = PENALTY_GRID,
    factors: Sequence[Factor] = FACTORS,
    min_gain: float = 1e-5,
) -> tuple[dict[Factor, float], float | None]:
    """Tune per-factor penalties by coordinate descent and return them with their RMSE.

    The search starts from the best uniform penalty. Each iteration evaluates the current point and
    all its single-factor changes as one family, then updates every factor to its best value at
    once. If that update is worse than a previously evaluated point, the search resumes from that
    point instead. It stops when no single-factor change improves the RMSE by `min_gain`.
    """
    columns = ["rating", *(factor.column for factor in factors)]
    with train.only(*columns).placed() as train_set, validation.only(
        *columns
    ).placed() as val_set:
        return _run_coordinate_descent(train_set, val_set, grid, factors, min_gain)


def _run_coordinate_descent(
    train: Examples,
    validation: Examples,
    grid: Sequence[float],
    factors: Sequence[Factor],
    min_gain: float,
) -> tuple[dict[Factor, float], float | None]:
    rmses: dict[GridPoint, float | None] = {}

    def evaluate_points(points: Sequence[GridPoint]) -> None:
        pending = [point for point in dict.fromkeys(points) if point not in rmses]
        if pending:
            family = fit_family(
                train, [Variant(dict(zip(factors, p))) for p in pending], factors
            )
            rmses.update(zip(pending, evaluate_family(family, validation).rmses))

    def sweep_axis(point: GridPoint, axis: int) -> list[GridPoint]:
        return [(*point[:axis], penalty, *point[axis + 1 :]) for penalty in grid]

    uniform_points = [(penalty,) * len(factors) for penalty in grid]
    evaluate_points(uniform_points)
    current = uniform_points[
        find_best_index([rmses[point] for point in uniform_points])
    ]
    if rmses[current] is None:
        return dict(zip(factors, current)), None
    while True:
        best_rmse = min(rmses.values())
        sweeps = [sweep_axis(current, axis) for axis in range(len(factors))]
        evaluate_points([point for sweep in sweeps for point in sweep])
        best_per_axis = [min(sweep, key=rmses.get) for sweep in sweeps]
        if rmses[current] > best_rmse + TIE_TOLERANCE:
            current = min(rmses, key=rmses.get)
        elif all(
            rmses[current] - rmses[candidate] < min_gain for candidate in best_per_axis
        ):
            return dict(zip(factors, current)), rmses[current]
        else:
            current = tuple(
                candidate[axis] for axis, candidate in enumerate(best_per_axis)
            )
