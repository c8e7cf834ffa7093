"""Additive rating model: a global mean plus one effect per factor (the baseline of Koren, 2010)."""

import functools
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.functions.statistics import to_sql_double
from ratefold.models.examples import Examples
from ratefold.operators.materialize import Measured
from ratefold.sources.stored import StoredTable
from ratefold.sources.tables import create_small_df

DEFAULT_PENALTY = 5.0


@dataclass(frozen=True)
class Factor:
    """A categorical column. Each distinct value, including null, is a level with its own effect."""

    column: str
    effect_column: str
    title: str
    # Id columns have high cardinality, so they are fitted from the ratings rather than a rollup.
    is_id: bool = False


# Each factor with the name of its effect column and its title in the results table.
MOVIE = Factor("movie_id", "b_i", "Movie", is_id=True)
USER = Factor("user_id", "b_u", "User", is_id=True)
GENRES = Factor("genres", "b_g", "Genre")
AGE = Factor("years_difference", "b_yd", "Year difference")
RELEASE_YEAR = Factor("release_year", "b_rl", "release year")
RATING_YEAR = Factor("rating_year", "b_ry", "Rating year")
RATING_MONTH = Factor("rating_month", "b_rm", "Rating month")

FACTORS = (MOVIE, USER, GENRES, AGE, RELEASE_YEAR)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Each table has the factor column, the level's row count `n` and its `effect`.

    The tables stay distributed. `mu` is None if the training data was empty.
    """

    mu: float | None
    n_fitted: int
    penalties: Mapping[Factor, float]
    tables: Mapping[Factor, Measured]

    @property
    def penalty(self) -> float:
        """The regularization penalty shared by all factors. Raises if their penalties differ."""
        first, *others = set(self.penalties.values())
        if others:
            raise ValueError("The factors of this model have different penalties")
        return first

    def without(self, *factors: Factor) -> "AdditiveModel":
        """Return a copy that excludes the given factors from predictions, without refitting."""
        return replace(
            self, tables={f: t for f, t in self.tables.items() if f not in factors}
        )

    def attach(self, examples: Examples) -> DataFrame:
        """Add or replace the effect column of every factor, null where the level is unseen."""
        lookups = {
            factor.column: table.view(
                table.rows.selectExpr(
                    factor.column, f"effect AS {factor.effect_column}"
                )
            )
            for factor, table in self.tables.items()
        }
        return examples.drop(*(factor.effect_column for factor in self.tables)).joined(
            lookups
        )

    def predict(
        self, examples: Examples, unseen: Literal["zero", "null"] = "zero"
    ) -> DataFrame:
        """Add the effect columns, the unclipped prediction `pred`, `n_unseen` and `is_cold`.

        `n_unseen` counts the row's unseen levels, and `is_cold` flags an unseen id (cold start).
        An unseen level contributes 0, which is the shrinkage estimate for a level with no rows.
        With `unseen='null'` it makes the prediction null instead.
        """
        if unseen not in ("zero", "null"):
            raise ValueError(f"unseen must be 'zero' or 'null', not {unseen!r}")
        effects = [factor.effect_column for factor in self.tables]
        id_effects = [factor.effect_column for factor in self.tables if factor.is_id]
        scored = self.attach(examples.drop("n_unseen", "is_cold")).selectExpr(
            "*",
            " + ".join(["0", *(f"int({name} IS NULL)" for name in effects)])
            + " AS n_unseen",
            " OR ".join(["false", *(f"{name} IS NULL" for name in id_effects)])
            + " AS is_cold",
        )
        if unseen == "zero":
            scored = scored.withColumns(
                {name: F.expr(f"coalesce({name}, 0D)") for name in effects}
            )
        return scored.withColumn(
            "pred", F.expr(" + ".join([to_sql_double(self.mu), *effects]))
        )

    def residuals(self, examples: Examples) -> DataFrame:
        """Return the output of `predict` with a `residual` column (`rating - pred`)."""
        return self.predict(examples).withColumn("residual", F.expr("rating - pred"))

    def effects(self) -> DataFrame:
        """Return all effects in one DataFrame: `factor`, `level` as a string, `n` and `effect`."""
        return self._stacked(lambda column: F.col(column).cast("string").alias("level"))

    def summary(self) -> DataFrame:
        """Return `effects` plus one row for the global mean, under the factor 'mu'."""
        effects = self.effects()
        mean_rows = [("mu", None, self.n_fitted, self.mu)]
        schema = "factor string, level string, n bigint, effect double"
        return create_small_df(effects.sparkSession, mean_rows, schema).unionByName(
            effects
        )

    def save(self, path: str) -> int:
        """Save the effects and model metadata in a single commit, and return its version."""
        factors = [
            {
                "factor": asdict(factor),
                "penalty": self.penalties[factor],
                "n_rows": table.n_rows,
                "n_bytes": table.n_bytes,
            }
            for factor, table in self.tables.items()
        ]
        effects_df = self._stacked(F.col)
        store = StoredTable(effects_df.sparkSession, path)
        store.replace(
            effects_df, ["factor"], mu=self.mu, n_fitted=self.n_fitted, factors=factors
        )
        return store.manifest().version

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "AdditiveModel":
        store = StoredTable(spark, path)
        manifest = store.manifest(version)
        effects_df = store.read(manifest.version)
        metadata = manifest.properties
        penalties, tables = {}, {}
        for entry in metadata["factors"]:
            factor = Factor(**entry["factor"])
            factor_df = effects_df.where(F.col("factor") == factor.column)
            penalties[factor] = entry["penalty"]
            tables[factor] = Measured(
                factor_df.select(factor.column, "n", "effect"),
                entry["n_rows"],
                entry["n_bytes"],
            )
        return cls(metadata["mu"], metadata["n_fitted"], penalties, tables)

    def _stacked(self, level_expr: Callable[[str], Column]) -> DataFrame:
        dfs = (
            table.rows.select(
                F.lit(factor.column).alias("factor"),
                level_expr(factor.column),
                "n",
                "effect",
            )
            for factor, table in self.tables.items()
        )
        return functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
