"""Fit the production model on all ratings, with no hold-out set."""

from functools import cached_property

from pyspark.sql import DataFrame

from ratefold.models.additive import DEFAULT_PENALTY, AdditiveModel
from ratefold.models.examples import Examples
from ratefold.models.fitting import fit
from ratefold.operators.features import get_movie_levels
from ratefold.operators.materialize import Measured


class ProductionFit:
    """A model fitted on the full ratings log and its training inputs, all computed lazily."""

    def __init__(
        self, ratings: DataFrame, movies: DataFrame, penalty: float = DEFAULT_PENALTY
    ):
        self._ratings = ratings
        self._movies = movies
        self._penalty = penalty

    @cached_property
    def levels(self) -> Measured:
        return get_movie_levels(self._movies)

    @cached_property
    def examples(self) -> Examples:
        return Examples.of_ratings(self._ratings, self.levels)

    @cached_property
    def model(self) -> AdditiveModel:
        return fit(self.examples, self._penalty)
