"""Queries that fit the model on all ratings and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.models import backfit, evaluation, recommend
from ratefold.models.additive import FACTORS, MOVIE, USER, AdditiveModel
from ratefold.models.examples import Examples
from ratefold.models.fitting import fit
from ratefold.models.tuning import PENALTY_GRID
from ratefold.operators.features import rated
from ratefold.operators.profile import totals_by
from ratefold.plans.outputs import Outputs
from ratefold.plans.production import ProductionFit
from ratefold.sources.tables import Tables

RATING_COLUMNS = ("rating_id", "user_id", "movie_id", "rating")
EFFECT_COLUMNS = tuple(factor.effect_column for factor in FACTORS)
FORECAST_YEARS = (2024, 2025, 2026)


def fit_production_model(spark: SparkSession, data_dir: str) -> ProductionFit:
    """Fit a new model on all ratings in `data_dir`."""
    tables = Tables(spark, data_dir)
    return ProductionFit(tables.ratings, tables.movies)


def save_and_reload_model(
    spark: SparkSession, model: AdditiveModel, output: str | None = None
) -> AdditiveModel:
    """Save the model under `model` in the output directory and reload it as a later run would."""
    path = Outputs.at(spark, output).path("model")
    model.save(path)
    return AdditiveModel.load(spark, path)


def fit_regularized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and return the global mean and five regularized effects, using all ratings."""
    return save_and_reload_model(
        spark, fit_production_model(spark, data_dir).model, output
    ).summary()


def joint_ridge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfit the five regularized effects to convergence instead of in one sequential pass."""
    return backfit.fit_jointly(fit_production_model(spark, data_dir).examples).summary()


def attach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each rating into its five effects and a residual."""
    fitted = fit_production_model(spark, data_dir)
    residuals = fitted.model.residuals(fitted.examples)
    return residuals.select(*RATING_COLUMNS, *EFFECT_COLUMNS, "residual")


def refreshed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ratings with movie means, then rescore with regularized movie and user effects.

    The second model overwrites the movie effect column and adds the user effect column.
    """
    examples = Examples.of_ratings(Tables(spark, data_dir).ratings)
    baseline = fit(examples, penalty=0, factors=[MOVIE]).predict(examples)
    model = fit(examples, factors=[MOVIE, USER])
    rescored = model.predict(
        Examples(baseline.withColumnRenamed("pred", "earlier_pred"))
    )
    return rescored.select("rating_id", "earlier_pred", "b_i", "b_u", "pred")


def predict_ratings(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each request's predicted rating and its number of unseen factor levels."""
    fitted = fit_production_model(spark, data_dir)
    requests = Tables(spark, data_dir).read("score_requests")
    predictor = AdditiveModel.load(spark, model) if model else fitted.model
    scored = predictor.predict(Examples.of_requests(requests, fitted.levels))
    return scored.select(*requests.columns, "pred", "n_unseen")


def request_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five effects for each request, with nulls for unseen factor levels."""
    fitted = fit_production_model(spark, data_dir)
    requests = Tables(spark, data_dir).read("score_requests")
    with_effects = fitted.model.attach(Examples.of_requests(requests, fitted.levels))
    return with_effects.select("request_id", *EFFECT_COLUMNS)


def yearly_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requested user-movie pairs that are still unrated, for each forecast year."""
    tables = Tables(spark, data_dir)
    fitted = fit_production_model(spark, data_dir)
    pairs = recommend.unrated_pairs(
        tables.read("score_requests"), rated(tables.ratings)
    )
    yearly_pairs = pairs.withColumn(
        "as_of_year", F.explode(F.lit(list(FORECAST_YEARS)))
    )
    scored = fitted.model.predict(Examples.of_requests(yearly_pairs, fitted.levels))
    return scored.select(*yearly_pairs.columns, "pred")


def feed_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on new ratings from the feed, separately for known and cold-start IDs."""
    fitted = fit_production_model(spark, data_dir)
    events = Tables(spark, data_dir).read("rating_feed").drop("received_at").distinct()
    scored = fitted.model.predict(Examples.of_ratings(events, fitted.levels))
    return evaluation.summarize_errors(scored, by=["is_cold"]).drop("rmse_scored")


def shrunken_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating and its regularized deviation from the global mean."""
    return recommend.shrunken_movie_effects(
        totals_by(Tables(spark, data_dir).ratings, "movie_id")
    )


def shrinkage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's regularization path: its effect at every penalty in the grid."""
    totals = totals_by(Tables(spark, data_dir).ratings, "movie_id")
    unregularized = recommend.shrunken_movie_effects(totals, penalty=0)
    grid = unregularized.withColumn("lam", F.explode(F.lit(list(PENALTY_GRID))))
    return grid.selectExpr("movie_id", "lam", "effect * n / (lam + n) AS effect")
