"""Model evaluation. Each comparison fits its models together and scores them in one pass."""

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.statistics import to_sql_double, root_mean_square
from ratefold.models.additive import (
    DEFAULT_PENALTY,
    FACTORS,
    MOVIE,
    RATING_MONTH,
    RATING_YEAR,
    USER,
    AdditiveModel,
    Factor,
)
from ratefold.models.examples import Examples
from ratefold.models.fitting import ModelFamily, Variant, fit_family, uniform_penalties
from ratefold.operators.features import rated
from ratefold.operators.materialize import checkpoint, stage
from ratefold.sources.tables import create_small_df

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


class ErrorMetrics(NamedTuple):
    """The scored row count and one RMSE per prediction (None if there were no rows)."""

    n: int
    rmses: list[float | None]


def rmse_sql(prediction: str) -> str:
    """Return the SQL aggregate for the RMSE of `prediction` against `rating`."""
    return f"sqrt(avg(pow(rating - {prediction}, 2)))"


@contextmanager
def attached(family: ModelFamily, examples: Examples) -> Iterator[DataFrame]:
    """Yield the ratings joined to a family's effects, without shuffling the joined rows."""
    with examples.only(
        "rating", *(factor.column for factor in family.effects)
    ).placed() as blocked:
        yield family.attach(blocked)


def evaluate_family(
    family: ModelFamily, examples: Examples, predictions: Sequence[str] | None = None
) -> ErrorMetrics:
    """Compute the RMSE of each prediction expression, by default one per variant."""
    predictions = predictions or [
        family.prediction(v) for v in range(len(family.variants))
    ]
    with attached(family, examples) as scored_df:
        n, *rmses = scored_df.selectExpr(
            "count(*)", *map(rmse_sql, predictions)
        ).first()
    return ErrorMetrics(n, rmses)


def summarize_errors(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the RMSE of `pred`. Null predictions are counted and make `rmse` null."""
    return (
        rated(scored_df)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(pred IS NULL) AS n_unscored"),
            F.expr(f"if(count(pred) = count(*), {rmse_sql('pred')}, NULL) AS rmse"),
            F.expr(f"{rmse_sql('pred')} AS rmse_scored"),
        )
    )


def evaluate_unseen_policies(model: AdditiveModel, examples: Examples) -> DataFrame:
    """Compute the `summarize_errors` metrics for both unseen-level policies in one pass."""
    metrics_df = model.residuals(examples).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(n_unseen > 0) AS n_partial"),
        root_mean_square(F.col("residual")).alias("of_all"),
        root_mean_square(F.expr("if(n_unseen = 0, residual, NULL)")).alias(
            "of_complete"
        ),
    )
    return metrics_df.selectExpr("""stack(2,
            'zero', n, 0L, of_all, of_all,
            'null', n, n_partial, if(n_partial = 0, of_complete, NULL), of_complete
        ) AS (policy, n, n_unscored, rmse, rmse_scored)""")


def nested_model_names(factors: Sequence[Factor] = FACTORS) -> list[str]:
    """Return the nested model names: 'Average', 'Average + Movie' and so on."""
    titles = ["Average", *(factor.title for factor in factors)]
    return list(itertools.accumulate(titles, "{} + {}".format))


def nested_model_predictions(family: ModelFamily, variant: int) -> list[str]:
    """Return the prediction SQL for each nested model of a variant.

    Later factors never change earlier effects, so a single fit covers all nested models.
    """
    factors = list(family.effects)
    return [
        family.prediction(variant, factors[:size]) for size in range(len(factors) + 1)
    ]


def evaluate_nested_models(
    train: Examples, validation: Examples, factors: Sequence[Factor] = FACTORS
) -> DataFrame:
    """Compute validation RMSE as unregularised effects are added to the mean one at a time."""
    family = fit_family(train, [Variant(uniform_penalties(0, factors))], factors)
    metrics = evaluate_family(family, validation, nested_model_predictions(family, 0))
    steps = enumerate(zip(nested_model_names(factors), metrics.rmses))
    rows = [
        (iteration, model_name, metrics.n, rmse)
        for iteration, (model_name, rmse) in steps
    ]
    schema = "iteration int, factors string, n bigint, rmse double"
    return create_small_df(train.spark, rows, schema)


def gain_intervals(scored_df: DataFrame, predictions: Sequence[str]) -> DataFrame:
    """Compute each prediction's MSE reduction over the previous one, with a 95% interval.

    A user's errors are not independent, so the standard error is clustered by user. Null user ids
    form one cluster. The gain is null for empty input, and its confidence bounds are null with
    fewer than two users.
    """
    gains = {
        f"gain_{iteration}": f"pow(rating - {previous}, 2) - pow(rating - {current}, 2)"
        for iteration, (previous, current) in enumerate(
            itertools.pairwise(predictions), start=1
        )
    }
    sums = (F.expr(f"sum({gain}) AS {name}") for name, gain in gains.items())
    per_user = stage(
        scored_df.groupBy("user_id").agg(F.expr("count(*) AS n"), *sums),
        **{name: F.sum(name) for name in ("n", *gains)},
    )
    n = per_user.metrics["n"] or 0
    n_users = per_user.n_rows
    means = {name: per_user.metrics[name] / n if n else None for name in gains}
    sq_sums = per_user.rows.selectExpr(
        *(
            f"sum(pow({name} - n * {to_sql_double(mean)}, 2))"
            for name, mean in means.items()
        )
    ).first()
    per_user.release()

    stderrs = [
        math.sqrt(s * n_users / (n_users - 1)) / n if n_users > 1 else None
        for s in sq_sums
    ]
    steps = enumerate(zip(means.values(), stderrs), start=1)
    rows = [(iteration, n, n_users, mean, se) for iteration, (mean, se) in steps]
    schema = "iteration int, n bigint, n_users bigint, mse_gain double, se double"
    gain = F.col("mse_gain")
    margin = Z_95 * F.col("se")
    bounds = {"lower": gain - margin, "upper": gain + margin}
    return create_small_df(scored_df.sparkSession, rows, schema).withColumns(bounds)


def run_ablation(
    train: Examples,
    validation: Examples,
    penalty: float = DEFAULT_PENALTY,
    candidates: Sequence[Factor] = (RATING_YEAR, RATING_MONTH),
) -> DataFrame:
    """Compute validation RMSE with each standard factor dropped and each candidate appended."""
    ablations = {
        "full": FACTORS,
        **{
            f"without_{drop.column}": [f for f in FACTORS if f != drop]
            for drop in FACTORS
        },
        **{
            f"with_{candidate.column}": [*FACTORS, candidate]
            for candidate in candidates
        },
    }
    variants = [
        Variant(uniform_penalties(penalty, factors)) for factors in ablations.values()
    ]
    rmses = evaluate_family(
        fit_family(train, variants, [*FACTORS, *candidates]), validation
    ).rmses
    rmse_deltas = [None if rmse is None else rmse - rmses[0] for rmse in rmses]
    schema = "variant string, rmse double, rmse_change double"
    return create_small_df(train.spark, zip(ablations, rmses, rmse_deltas), schema)


def errors_by_support(
    family: ModelFamily, validation: Examples, plain: int, shrunken: int
) -> DataFrame:
    """Compare two variants' RMSE by the movie's training row count, bucketed by powers of ten."""
    support = f"coalesce({family.support(MOVIE)}, 0)"
    support_bucket = (
        f"if({support} = 0, 0, bigint(rpad('1', length(string({support})), '0')))"
    )
    with attached(family, validation) as scored_df:
        errors_df = scored_df.groupBy(F.expr(f"{support_bucket} AS min_support")).agg(
            F.expr("count(*) AS n"),
            F.expr(f"{rmse_sql(family.prediction(plain))} AS rmse_plain"),
            F.expr(f"{rmse_sql(family.prediction(shrunken))} AS rmse_shrunken"),
        )
        return checkpoint(errors_df).rows


def run_yearly_backtest(
    examples: Examples, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score each year's ratings with a model fitted on all earlier years."""
    dated = examples.where("rating_year IS NOT NULL")
    # Safe to collect: timestamps are 32-bit seconds, so there are at most 138 distinct years.
    years = sorted(
        year for (year,) in dated.rows.select("rating_year").distinct().collect()
    )[1:]
    if not years:
        schema = "rating_year int, n_fitted bigint, n_scored bigint, n_cold bigint, rmse double"
        return create_small_df(examples.spark, [], schema)

    variants = [
        Variant(uniform_penalties(penalty), f"rating_year < {year}") for year in years
    ]
    variant_index = F.array_position(F.lit(years), F.col("rating_year")).cast("int") - 1
    with dated.only("user_id", "rating").placed() as blocked:
        family = fit_family(blocked, variants)
        scored_df = family.attach(blocked.where(F.col("rating_year") >= years[0]))
        is_cold = " OR ".join(
            f"{family.effect(f, 'variant')} IS NULL" for f in (USER, MOVIE)
        )
        n_fitted = F.lit(list(family.n_fitted)).cast("array<bigint>")[variant_index]
        errors_df = (
            scored_df.withColumn("variant", variant_index)
            .groupBy("rating_year")
            .agg(
                n_fitted.alias("n_fitted"),
                F.expr("count(*) AS n_scored"),
                F.expr(f"count_if({is_cold}) AS n_cold"),
                F.expr(f"{rmse_sql(family.prediction('variant'))} AS rmse"),
            )
        )
        return checkpoint(errors_df).rows
