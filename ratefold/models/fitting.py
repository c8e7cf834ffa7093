"""Batch fitting of additive models, one factor at a time.

A level's effect is the sum of its rows' residuals divided by `penalty + n`; it is subtracted before
the next factor is fitted. Models that differ in penalties, factors or training rows share the scans
and joins: each level stores an array with one effect per distinct model. The five standard factors
take three passes over the rows: one for movies, one for users, and one that builds a rollup from
which all the remaining factors are fitted.

On large inputs, that rollup would produce nearly one partial aggregate per row, each with columns
for every model. The rows are therefore partitioned by user, and the first remaining factor gets its
own pass, which keeps the rollup's cardinality low. Effects are then never shuffled with ratings.

Expressions are built as SQL strings. Models that are identical up to a given factor produce the
same SQL, which is deduplicated and computed once.
"""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.statistics import to_sql_double
from ratefold.models.additive import DEFAULT_PENALTY, FACTORS, AdditiveModel, Factor
from ratefold.models.examples import CATALOG_KEYS, Examples
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import Measured, checkpoint


@dataclass(frozen=True)
class Variant:
    """Configuration of one model to fit. Factors missing from `penalties` are excluded.

    `fitted_on` is a SQL predicate that selects the training rows, and `label` is the SQL expression
    for the target. `mu` defaults to the mean label of the training rows.
    """

    penalties: Mapping[Factor, float]
    fitted_on: str = "true"
    mu: float | None = None
    label: str = "rating"


@dataclass(frozen=True)
class SharedEffects:
    """One factor's levels with `n` and an `effects` array, plus each variant's array index.

    The first factor's effects can be derived from `totals` with the SQL in `formula`. Both fields
    are set only when the totals are the more compact representation.
    """

    table: Measured
    slots: Sequence[int]
    totals: Measured | None = None
    formula: str | None = None

    def joinable(self, factor: Factor, compact: bool) -> Measured:
        """Return the lookup table: the totals if `compact` and available, otherwise the effects.

        Call `expanded` after the join to derive the effects from the totals.
        """
        table = self.totals if compact and self.totals else self.table
        renames = {"effects": _array_column(factor), "n": _support_column(factor)}
        return table.view(table.rows.withColumnsRenamed(renames))

    def expanded(self, factor: Factor, joined: DataFrame) -> DataFrame:
        if _array_column(factor) in joined.columns:
            return joined
        sum_cols = (
            name
            for name in self.totals.rows.columns
            if name not in (factor.column, "n")
        )
        return joined.withColumn(_array_column(factor), F.expr(self.formula)).drop(
            *sum_cols
        )


@dataclass(frozen=True)
class ModelFamily:
    """Variants that were fitted together and can be scored together."""

    variants: Sequence[Variant]
    mus: Sequence[float | None]
    n_fitted: Sequence[int]
    effects: Mapping[Factor, SharedEffects]

    def attach(self, examples: Examples) -> DataFrame:
        """Join in the columns that the SQL from `effect`, `support` and `prediction` refers to."""
        return _join_effects(examples, self.effects)

    def effect(self, factor: Factor, variant: int | str) -> str:
        """Return SQL for an effect, null if unseen. `variant` is an index or a SQL expression."""
        slot = _element_at_sql(
            [str(slot) for slot in self.effects[factor].slots], variant
        )
        return f"{_array_column(factor)}[{slot}]"

    def support(self, factor: Factor) -> str:
        """Return SQL for the level's row count across the whole family, null if unseen."""
        return _support_column(factor)

    def prediction(
        self, variant: int | str, factors: Iterable[Factor] | None = None
    ) -> str:
        """Return a variant's prediction SQL over `factors` (default: all). Unseen levels add 0."""
        terms = (
            self.effect(f, variant)
            for f in (self.effects if factors is None else factors)
        )
        mu = _element_at_sql([to_sql_double(mu) for mu in self.mus], variant)
        return (
            "(" + " + ".join([mu, *(f"coalesce({term}, 0D)" for term in terms)]) + ")"
        )

    def model(self, variant: int) -> AdditiveModel:
        """Extract a variant as a standalone model. Each level's `n` covers the whole family."""
        penalties = self.variants[variant].penalties
        tables = {}
        for factor, shared in self.effects.items():
            if factor in penalties:
                effect = F.expr(f"effects[{shared.slots[variant]}] AS effect")
                effects_df = shared.table.rows.select(factor.column, "n", effect)
                tables[factor] = shared.table.view(effects_df)
        return AdditiveModel(
            self.mus[variant], self.n_fitted[variant], penalties, tables
        )


def uniform_penalties(
    penalty: float, factors: Iterable[Factor] = FACTORS
) -> dict[Factor, float]:
    """Map every factor to the same penalty, for use in a `Variant`."""
    return dict.fromkeys(factors, float(penalty))


def fit(
    examples: Examples,
    penalty: float = DEFAULT_PENALTY,
    factors: Sequence[Factor] = FACTORS,
    mu: float | None = None,
) -> AdditiveModel:
    """Fit a single model. If given, `mu` overrides the mean of the examples."""
    variant = Variant(uniform_penalties(penalty, factors), mu=mu)
    return fit_family(examples, [variant], factors).model(0)


def fit_family(
    examples: Examples, variants: Sequence[Variant], factors: Sequence[Factor] = FACTORS
) -> ModelFamily:
    """Fit all variants together, processing `factors` in order."""
    if not factors or any(
        p < 0 for variant in variants for p in variant.penalties.values()
    ):
        raise ValueError(
            "A fit needs at least one factor, and penalties of zero or more"
        )
    n_leading = max(
        (i for i, factor in enumerate(factors, start=1) if factor.is_id), default=0
    )
    leading = factors[:n_leading]
    trailing = factors[n_leading:]
    if any(factor.column not in examples.rows.columns for factor in leading):
        examples = Examples(examples.joined())

    fitter = _Fitter(variants)
    is_single_pass = len(factors) == 1
    pruned = _prune_columns(examples, variants, factors)
    with nullcontext(pruned) if is_single_pass else pruned.placed() as train:
        ratings = _Residuals(
            train.rows.withColumn("n", F.lit(1)),
            counts=[f"if({variant.fitted_on}, n, NULL)" for variant in variants],
            sums=[
                f"if({variant.fitted_on}, {variant.label}, NULL)"
                for variant in variants
            ],
        )
        if train.blocks is not None:
            _fit_partitioned(
                fitter, train, ratings, [*leading, *trailing[:1]], trailing[1:]
            )
        else:
            fitter.fit_in_turn(leading, ratings)
            if trailing:
                columns = [factor.column for factor in trailing]
                fitter.fit_in_turn(
                    trailing,
                    _aggregate_residuals(ratings, fitter.effects, columns, train),
                )
    return ModelFamily(variants, fitter.mus, fitter.n_fitted, fitter.effects)


@dataclass(frozen=True)
class _Residuals:
    """Per-variant residuals, without the global mean subtracted.

    Each row represents `n` ratings. For each variant, `counts` holds the SQL for how many of them
    are training rows, and `sums` the SQL for their residual sum. Both are null if there are none.
    """

    rows: DataFrame
    counts: Sequence[str]
    sums: Sequence[str]

    def minus(self, effects: Mapping[Factor, SharedEffects]) -> "_Residuals":
        rows = self.rows
        for factor, shared in effects.items():
            table = shared.joinable(factor, compact=False)
            rows = lookup(rows, table, factor.column, key_counts=shared.table.rows)
        return self.minus_joined(rows, effects)

    def minus_joined(
        self, rows: DataFrame, effects: Mapping[Factor, SharedEffects]
    ) -> "_Residuals":
        """Subtract `effects` like `minus`, given the same `rows` with the effects pre-joined."""
        sums = self.sums
        for factor, shared in effects.items():
            sums = [
                f"{total} - {count} * {_array_column(factor)}[{slot}]"
                for total, count, slot in zip(sums, self.counts, shared.slots)
            ]
        return _Residuals(rows, self.counts, sums)

    def grouped(self, keys: Sequence[str]) -> "_Residuals":
        exprs = _deduplicate([*self.counts, *self.sums])
        aliases = {expr: f"_sum{index}" for index, expr in enumerate(exprs)}
        aggs = (
            F.expr(f"sum({expr}) AS {alias}")
            for expr, alias in {"n": "n", **aliases}.items()
        )
        return _Residuals(
            self.rows.groupBy(*keys).agg(*aggs),
            [aliases[count] for count in self.counts],
            [aliases[total] for total in self.sums],
        )


class _Fitter:
    """Accumulates each variant's mean and effects, one factor at a time."""

    def __init__(self, variants: Sequence[Variant]):
        self._variants = variants
        self.mus: list[float | None] = []
        self.n_fitted: list[int] = []
        self.effects: dict[Factor, SharedEffects] = {}

    def fit_in_turn(self, factors: Sequence[Factor], residuals: _Residuals) -> None:
        for previous, factor in zip([None, *factors], factors):
            if previous:
                residuals = residuals.minus({previous: self.effects[previous]})
            self.effects[factor] = self._fit_factor(
                factor, residuals.grouped([factor.column])
            )

    def _fit_factor(self, factor: Factor, levels: _Residuals) -> SharedEffects:
        totals = None if self.effects else self._store_and_take_means(levels)
        formulas = [
            (
                f"({total} - {to_sql_double(mu)} * {n}) / ({to_sql_double(variant.penalties[factor])} + {n})"
                if factor in variant.penalties
                else "0D"
            )
            for variant, mu, n, total in zip(
                self._variants, self.mus, levels.counts, levels.sums
            )
        ]
        unique_formulas = _deduplicate(formulas)
        slots = [unique_formulas.index(formula) for formula in formulas]
        array_sql = f"array({', '.join(unique_formulas)})"
        columns = [factor.column, "n", f"{array_sql} AS effects"]
        if totals:
            table = totals.view(
                totals.rows.selectExpr(*columns), added_words=len(unique_formulas)
            )
            # Compare row widths. Both layouts have the key and `n`; an array adds three words of
            # overhead on top of its elements.
            is_narrower = len(totals.rows.columns) - 2 <= len(unique_formulas) + 3
            return SharedEffects(
                table, slots, *((totals, array_sql) if is_narrower else ())
            )
        return SharedEffects(checkpoint(levels.rows.selectExpr(*columns)), slots)

    def _store_and_take_means(self, levels: _Residuals) -> Measured:
        """Checkpoint the first factor's totals and record each variant's row count and mean.

        No effects have been subtracted yet, so the totals give the means without an extra scan.
        """
        sum_cols = _deduplicate([*levels.counts, *levels.sums])
        totals = checkpoint(levels.rows, **{name: F.sum(name) for name in sum_cols})
        for variant, count, total in zip(self._variants, levels.counts, levels.sums):
            n = totals.metrics[count] or 0
            mean = totals.metrics[total] / n if n else None
            self.n_fitted.append(n)
            self.mus.append(mean if variant.mu is None else variant.mu)
        return totals


def _fit_partitioned(
    fitter: _Fitter,
    examples: Examples,
    ratings: _Residuals,
    row_factors: Sequence[Factor],
    rollup_factors: Sequence[Factor],
) -> None:
    """Fit partitioned examples with one pass per row factor and one for all rollup factors."""

    def compute_residuals() -> _Residuals:
        rows = _join_effects(examples, fitter.effects).withColumn("n", F.lit(1))
        return ratings.minus_joined(rows, fitter.effects)

    for factor in row_factors:
        needs_join = fitter.effects or factor.column not in ratings.rows.columns
        fitter.fit_in_turn([factor], compute_residuals() if needs_join else ratings)
    if rollup_factors:
        rollup = compute_residuals().grouped(
            [factor.column for factor in rollup_factors]
        )
        fitter.fit_in_turn(
            rollup_factors, replace(rollup, rows=checkpoint(rollup.rows).rows)
        )


def _join_effects(
    examples: Examples, effects: Mapping[Factor, SharedEffects]
) -> DataFrame:
    compact = examples.blocks is not None
    rows = examples.joined(
        {f.column: shared.joinable(f, compact) for f, shared in effects.items()}
    )
    for factor, shared in effects.items():
        rows = shared.expanded(factor, rows)
    return rows


def _aggregate_residuals(
    ratings: _Residuals,
    effects: Mapping[Factor, SharedEffects],
    columns: Sequence[str],
    examples: Examples,
) -> _Residuals:
    """Subtract `effects` from the ratings and aggregate the residuals by `columns`."""
    available_cols = [column for column in columns if column in ratings.rows.columns]
    if len(available_cols) == len(columns):
        rollup = ratings.minus(effects)
    else:
        # Defer the movie lookups until the ratings have been aggregated by movie.
        keys = _deduplicate([*CATALOG_KEYS, *available_cols])
        rollup = (
            ratings.minus(
                {f: shared for f, shared in effects.items() if f.column not in keys}
            )
            .grouped(keys)
            .minus({f: shared for f, shared in effects.items() if f.column in keys})
        )
        rollup = replace(rollup, rows=examples.widen_totals(rollup.rows))
    rollup = rollup.grouped(columns)
    return replace(rollup, rows=checkpoint(rollup.rows).rows)


def _prune_columns(
    examples: Examples, variants: Sequence[Variant], factors: Sequence[Factor]
) -> Examples:
    """Drop columns that no variant or factor references, to avoid persisting them."""
    sql = " ".join(
        f"{variant.fitted_on} {variant.label}" for variant in variants
    ).lower()
    referenced_cols = (name for name in examples.rows.columns if name.lower() in sql)
    return examples.only(*referenced_cols, *(factor.column for factor in factors))


def _array_column(factor: Factor) -> str:
    return f"_all_{factor.effect_column}"


def _support_column(factor: Factor) -> str:
    return f"_n_{factor.effect_column}"


def _element_at_sql(elements: Sequence[str], index: int | str) -> str:
    if isinstance(index, int):
        return elements[index]
    return f"array({', '.join(elements)})[{index}]"


def _deduplicate(items: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(items))
