"""Training and scoring as separate jobs that share only an output directory.

`prepare.store_splits` writes `splits`, `train` fits and saves a `model` from them, and `score` uses
that model to score requests. Each stage can run in its own process and is safe to rerun: a rerun
overwrites its previous output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.models.additive import AdditiveModel
from ratefold.models.examples import Examples
from ratefold.operators.features import get_movie_levels
from ratefold.operators.profile import PREVIEW_ROWS, summarize_ratings_before_release
from ratefold.plans.experiment import DEV_SPLITS, Experiment
from ratefold.plans.outputs import Outputs


def train(outputs: Outputs) -> DataFrame:
    """Audit dates, tune and save the model using only the stored `splits`; return the leaderboard.

    A null or unknown split label raises before anything is written.
    """
    splits = outputs.table("splits").read()
    exp = Experiment.of_stored_splits(splits)
    dev = splits.where(F.col("split").isin(*DEV_SPLITS))
    results = outputs.write_all(
        {
            "rated_before_release": lambda: summarize_ratings_before_release(dev),
            "leaderboard": exp.leaderboard,
        }
    )
    preview = results["rated_before_release"].orderBy("rating_id").limit(PREVIEW_ROWS)
    outputs.write("first_rated_before_release", lambda: preview)
    exp.final_model.save(outputs.path("model"))
    return results["leaderboard"]


def score(requests: DataFrame, movies: DataFrame, outputs: Outputs) -> DataFrame:
    """Write and return `answers`: the saved model's prediction and parameters for each request."""
    model = AdditiveModel.load(outputs.spark, outputs.path("model"))
    predictions = model.predict(
        Examples.of_requests(requests, get_movie_levels(movies))
    ).select(
        "request_id",
        F.lit(model.penalty).alias("lam"),
        F.lit(model.mu).cast("double").alias("mu"),
        "pred",
        "n_unseen",
    )
    return outputs.write("answers", lambda: predictions)
