"""A pandas reference implementation of the additive model, used to verify the distributed fits."""

import numpy as np
import pandas as pd

from ratefold.models.additive import FACTORS
from ratefold.models.examples import Examples

COLUMNS = [factor.column for factor in FACTORS]


def to_pandas(examples: Examples) -> pd.DataFrame:
    """Convert examples to a pandas DataFrame.

    Factor levels are cast to strings so that null is a regular level and IDs keep full precision.
    """
    level_exprs = (
        f"coalesce(string({column}), '<null>') AS {column}" for column in COLUMNS
    )
    return examples.joined().selectExpr("rating", *level_exprs).toPandas()


class PlainModel:
    def __init__(self, train: pd.DataFrame):
        self.train = train
        self.effects = {column: pd.Series(dtype=float) for column in COLUMNS}

    def errors(self, pdf: pd.DataFrame) -> pd.Series:
        effects = (
            pdf[column].map(self.effects[column]).fillna(0) for column in COLUMNS
        )
        return pdf.rating - self.train.rating.mean() - sum(effects)

    def rmse(self, pdf: pd.DataFrame) -> float:
        return float(np.sqrt((self.errors(pdf) ** 2).mean()))

    def refitted(self, column: str, penalty: float) -> pd.Series:
        current_effects = self.train[column].map(self.effects[column]).fillna(0)
        residuals = (self.errors(self.train) + current_effects).groupby(
            self.train[column]
        )
        return residuals.sum() / (penalty + residuals.size())

    def sweep(self, penalties) -> "PlainModel":
        for column, penalty in zip(COLUMNS, penalties, strict=True):
            self.effects[column] = self.refitted(column, penalty)
        return self
