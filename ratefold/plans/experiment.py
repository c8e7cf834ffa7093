"""The modelling job: split, compare nested models, tune the penalty and test the result once."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratefold.models import evaluation
from ratefold.models.additive import FACTORS, AdditiveModel
from ratefold.models.evaluation import ErrorMetrics
from ratefold.models.examples import Examples, SharedPartitioning
from ratefold.models.fitting import (
    ModelFamily,
    Variant,
    fit,
    fit_family,
    uniform_penalties,
)
from ratefold.models.tuning import PENALTY_GRID, find_best_index
from ratefold.operators.distributions import histogram
from ratefold.operators.features import get_movie_levels
from ratefold.operators.materialize import Measured
from ratefold.operators.sampling import Pool, with_hash_buckets, drop_hash_buckets
from ratefold.operators.splits import HOLDOUT_SEED, VALIDATION_SEED, Split
from ratefold.plans.outputs import Outputs
from ratefold.sources.tables import create_small_df

EFFECT_BINS = 30
DEV_SPLITS = ("train", "validation", "dropped")
# Stored splits include these for other consumers. Models derive them from the catalogue and `ts`.
DERIVED_COLUMNS = (
    "title genres release_year years_difference rating_year rating_month".split()
)


class Experiment:
    """The splits and models of one experiment, each computed lazily and cached.

    An existing `split` column in `ratings` is respected, and only the missing splits are sampled.
    Its labels must be either 'dev' and 'holdout', or 'train', 'validation', 'dropped' and
    'holdout'; anything else raises `ValueError`.

    The penalty grid always includes 0, because the unpenalised model is the baseline.

    A large dev set is partitioned once for all the steps that a result needs. Train and validation
    are then co-partitioned, so the tables distributed for fitting can be reused for scoring.
    """

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        penalties: Sequence[float] = PENALTY_GRID,
    ):
        self.spark = ratings.sparkSession
        self.penalties = sorted({0.0, *map(float, penalties)})
        self._ratings = ratings.drop(*DERIVED_COLUMNS)
        self._movies = movies
        self._placement = SharedPartitioning(self._dev_in_parts)

    @classmethod
    def of_stored_splits(cls, splits_df: DataFrame) -> "Experiment":
        """Create an experiment from the four-way table of `store_splits`, without resampling."""
        experiment = cls(
            splits_df, splits_df.select("movie_id", "title", "genres").distinct()
        )
        if "split" not in splits_df.columns or "dev" in experiment._stored_labels:
            raise ValueError(
                f"The split labels must be {', '.join(DEV_SPLITS)} or holdout"
            )
        return experiment

    @cached_property
    def levels(self) -> Measured:
        return get_movie_levels(self._movies)

    @cached_property
    def dev(self) -> Examples:
        return self._examples(self._dev_and_holdout[0].rows)

    @cached_property
    def holdout(self) -> Examples:
        return self._examples(self._dev_and_holdout[1])

    @cached_property
    def train(self) -> Examples:
        if self._stored_labels & set(DEV_SPLITS):
            return self._examples(self._stored("train"))
        return self._examples(self._validation_split.rest())

    @cached_property
    def validation(self) -> Examples:
        if self._stored_labels & set(DEV_SPLITS):
            return self._examples(self._stored("validation"))
        return self._examples(self._validation_split.testable())

    @cached_property
    def grid(self) -> ModelFamily:
        """One model per penalty, fitted on the training set."""
        variants = [Variant(uniform_penalties(penalty)) for penalty in self.penalties]
        with self._placement:
            return fit_family(self._placed("train"), variants)

    @property
    def grid_rmses(self) -> list[float | None]:
        return self._validation_errors.rmses[: len(self.penalties)]

    @property
    def ladder_rmses(self) -> list[float | None]:
        return self._validation_errors.rmses[len(self.penalties) :]

    @property
    def best(self) -> int:
        """The index of the penalty with the lowest validation RMSE."""
        return find_best_index(self.grid_rmses)

    @cached_property
    def final_model(self) -> AdditiveModel:
        """The model with the best penalty, refitted on the full dev set using the training mean."""
        with self._placement:
            penalty = self.penalties[self.best]
            mu = self.grid.mus[self.best]
            return fit(self._placement.examples(), penalty, mu=mu)

    def penalty_curve(self) -> DataFrame:
        rows = [
            (penalty, self._validation_errors.n, rmse, index == self.best)
            for index, (penalty, rmse) in enumerate(
                zip(self.penalties, self.grid_rmses)
            )
        ]
        return create_small_df(
            self.spark, rows, "lam double, n bigint, rmse double, is_best boolean"
        )

    def final_result(self) -> DataFrame:
        """Return the holdout RMSE with the selected penalty, mean and validation RMSE."""
        with self._placement:
            best_index = self.best
            holdout_metrics = self._holdout_error
        tuning_result = (
            self.penalties[best_index],
            self.grid.mus[best_index],
            self.grid_rmses[best_index],
        )
        schema = "lam double, mu double, validation_rmse double, n bigint, rmse double"
        return create_small_df(self.spark, [(*tuning_result, *holdout_metrics)], schema)

    def leaderboard(self) -> DataFrame:
        """Return the nested and tuned models' validation RMSEs, then the final holdout RMSE."""
        n_factors = len(FACTORS)
        model_names = [
            *evaluation.nested_model_names(),
            f"Same as iteration {n_factors} but regularized",
            f"Same as iteration {n_factors + 1} but tested on the hold-out set",
        ]
        with self._placement:
            rmses = [
                *self.ladder_rmses,
                self.grid_rmses[self.best],
                self._holdout_error.rmse,
            ]
        rows = zip(range(len(model_names)), model_names, rmses)
        return create_small_df(
            self.spark, rows, "iteration int, factors string, rmse double"
        )

    def gain_intervals(self) -> DataFrame:
        """Return the validation improvement from each added factor, then from the best penalty."""
        with self._placement:
            predictions = [
                *evaluation.nested_model_predictions(self.grid, 0),
                self.grid.prediction(self.best),
            ]
            with evaluation.attached(self.grid, self._placed("validation")) as scored:
                return evaluation.gain_intervals(scored, predictions)

    def errors_by_support(self) -> DataFrame:
        """Compare unpenalised and tuned validation error by the movie's training rating count."""
        with self._placement:
            validation = self._placed("validation")
            return evaluation.errors_by_support(
                self.grid, validation, plain=0, shrunken=self.best
            )

    def write_results(self, outputs: Outputs) -> dict[str, DataFrame]:
        """Write the penalty curve, the unpenalised effects' histograms and the leaderboard."""
        builders = {
            "leaderboard": self.leaderboard,
            "effect_histograms": lambda: effect_histograms(self.grid.model(0)),
        }
        with self._placement:
            curve_df = outputs.write("penalty_curve", self.penalty_curve)
            return {"penalty_curve": curve_df, **outputs.write_all(builders)}

    def _examples(self, ratings: DataFrame) -> Examples:
        return Examples.of_ratings(drop_hash_buckets(ratings), self.levels)

    def _dev_in_parts(self) -> Examples:
        """Return the dev columns the models need, with `part` as an index into `DEV_SPLITS`."""
        if self._stored_labels & set(DEV_SPLITS):
            labelled_df = self._ratings.where(F.col("split").isin(*DEV_SPLITS))
        else:
            labelled_df = self._validation_split.labelled(*DEV_SPLITS, reread=True)
        split_index = F.coalesce(
            *(F.when(F.col("split") == name, i) for i, name in enumerate(DEV_SPLITS))
        )
        return (
            self._examples(labelled_df)
            .with_column("part", split_index)
            .only("user_id", "rating", "part")
        )

    def _placed(self, split_name: str) -> Examples:
        return self._placement.examples().where(
            F.col("part") == DEV_SPLITS.index(split_name)
        )

    def _stored(self, *labels: str) -> DataFrame:
        return self._ratings.where(self._ratings["split"].isin(*labels)).drop("split")

    @cached_property
    def _stored_labels(self) -> set[str]:
        if "split" not in self._ratings.columns:
            return set()
        distinct_labels_df = (
            self._ratings.select("split").distinct().limit(len(DEV_SPLITS) + 2)
        )
        labels = {label for (label,) in distinct_labels_df.collect()}
        if not (labels <= {"dev", "holdout"} or labels <= {*DEV_SPLITS, "holdout"}):
            raise ValueError(
                f"Unknown combination of split labels: {sorted(labels, key=str)}"
            )
        return labels

    @cached_property
    def _dev_and_holdout(self) -> tuple[Pool, DataFrame]:
        if self._stored_labels & set(DEV_SPLITS):
            return Pool(self._stored(*DEV_SPLITS)), self._stored("holdout")
        if "split" in self._ratings.columns:
            return with_hash_buckets(
                self._stored("dev"), VALIDATION_SEED
            ), self._stored("holdout")
        split = Split.for_holdout(
            with_hash_buckets(self._ratings, HOLDOUT_SEED, VALIDATION_SEED)
        )
        return split.rest_and_cold(), split.testable()

    @cached_property
    def _validation_split(self) -> Split:
        return Split.for_validation(self._dev_and_holdout[0])

    @cached_property
    def _validation_errors(self) -> ErrorMetrics:
        with self._placement:
            grid = self.grid
            grid_predictions = [
                grid.prediction(index) for index in range(len(self.penalties))
            ]
            nested_predictions = evaluation.nested_model_predictions(grid, 0)
            return evaluation.evaluate_family(
                grid,
                self._placed("validation"),
                [*grid_predictions, *nested_predictions],
            )

    @cached_property
    def _holdout_error(self) -> Row:
        summary_df = evaluation.summarize_errors(self.final_model.predict(self.holdout))
        return summary_df.select("n", "rmse").first()


def effect_histograms(model: AdditiveModel, bins: int = EFFECT_BINS) -> DataFrame:
    """Return a histogram of each factor's effects, weighting all levels equally."""
    return histogram(model.effects(), "effect", bins, by=["factor"])
