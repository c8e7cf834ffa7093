"""Compare, tune and evaluate models on the train, validation and hold-out sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.models import backfit, cross_validation, evaluation, tuning
from ratefold.models.additive import (
    AGE,
    FACTORS,
    GENRES,
    MOVIE,
    RELEASE_YEAR,
    USER,
    Factor,
)
from ratefold.models.fitting import fit
from ratefold.models.regression import FeatureRegression
from ratefold.plans import experiment
from ratefold.plans.experiment import Experiment
from ratefold.plans.outputs import Outputs
from ratefold.queries.modelling import (
    EFFECT_COLUMNS,
    RATING_COLUMNS,
    fit_production_model,
    save_and_reload_model,
)
from ratefold.sources.stored import StoredTable
from ratefold.sources.tables import Tables, create_small_df


def create_experiment(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> Experiment:
    """Create an experiment from `data_dir`, reading ratings from the stored `splits` if given."""
    tables = Tables(spark, data_dir)
    ratings = StoredTable(spark, splits).read() if splits else tables.ratings
    return Experiment(ratings, tables.movies)


def residual_effect(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Fit the five unpenalised effects on train, each as the mean residual after earlier ones."""
    return fit(create_experiment(spark, data_dir, splits).train, penalty=0).effects()


def effect_histograms(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return histograms of the five unpenalised effects."""
    exp = create_experiment(spark, data_dir, splits)
    return experiment.effect_histograms(fit(exp.train, penalty=0))


def model_ladder(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE of six nested models, from the global mean to all five effects."""
    exp = create_experiment(spark, data_dir, splits)
    return evaluation.evaluate_nested_models(exp.train, exp.validation)


def mean_only_error(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE of a baseline that always predicts the training mean."""
    exp = create_experiment(spark, data_dir, splits)
    mu = exp.train.rows.agg(F.avg("rating")).scalar()
    scored = exp.validation.rows.withColumn("pred", mu)
    return evaluation.summarize_errors(scored).select("n", "rmse")


def error_up_to_movie(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE of the mean plus the movie effect."""
    return _evaluate_nested_model(create_experiment(spark, data_dir, splits), MOVIE)


def error_up_to_user(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE after adding the user effect."""
    return _evaluate_nested_model(create_experiment(spark, data_dir, splits), USER)


def error_up_to_genres(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE after adding the genre string effect."""
    return _evaluate_nested_model(create_experiment(spark, data_dir, splits), GENRES)


def error_up_to_age(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE after adding the movie age effect."""
    return _evaluate_nested_model(create_experiment(spark, data_dir, splits), AGE)


def error_up_to_release_year(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE with all five unpenalised effects."""
    return _evaluate_nested_model(
        create_experiment(spark, data_dir, splits), RELEASE_YEAR
    )


def lambda_grid(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE for each integer penalty from 0 to 10, flagging the best."""
    return create_experiment(spark, data_dir, splits).penalty_curve()


def best_lambda(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the penalty with the lowest validation RMSE, choosing the smallest on ties."""
    return lambda_grid(spark, data_dir, splits).where("is_best").select("lam", "rmse")


def final_holdout_rmse(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the hold-out RMSE and parameters of the tuned model refitted on the full dev set."""
    return create_experiment(spark, data_dir, splits).final_result()


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    splits: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the full modelling job and return the results of all eight models."""
    exp = create_experiment(spark, data_dir, splits)
    return exp.write_results(Outputs.at(spark, output))["leaderboard"]


def model_gain_intervals(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation MSE gain of each factor and the penalty, with 95% confidence bounds."""
    return create_experiment(spark, data_dir, splits).gain_intervals()


def final_model_predictions(
    spark: SparkSession,
    data_dir: str,
    splits: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Save and reload the final model, score the hold-out set and write the predictions."""
    exp = create_experiment(spark, data_dir, splits)
    scored = save_and_reload_model(spark, exp.final_model, output).predict(exp.holdout)
    predictions = scored.select(*RATING_COLUMNS, *EFFECT_COLUMNS, "pred")
    return Outputs.at(spark, output).write("predictions", lambda: predictions)


def holdout_errors(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the final model's residual for each hold-out rating, for error analysis."""
    exp = create_experiment(spark, data_dir, splits)
    return exp.final_model.residuals(exp.holdout).selectExpr(
        "rating_id", "residual AS error", "residual * residual AS squared_error"
    )


def rmse_by_unseen_policy(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Compare validation error when unseen levels contribute 0 or make the prediction null."""
    exp = create_experiment(spark, data_dir, splits)
    return evaluation.evaluate_unseen_policies(
        fit(exp.train, penalty=0), exp.validation
    )


def error_by_movie_support(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Compare validation error with and without shrinkage by the movie's training rating count."""
    return create_experiment(spark, data_dir, splits).errors_by_support()


def factor_ablation(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the validation RMSE with each factor removed, and with rating year or month added."""
    exp = create_experiment(spark, data_dir, splits)
    return evaluation.run_ablation(exp.train, exp.validation)


def cross_validated_lambda(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Tune the penalty with five-fold cross-validation on the dev set."""
    return cross_validation.cross_validate(
        create_experiment(spark, data_dir, splits).dev
    )


def per_factor_lambda_search(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Tune one penalty per factor until no single change improves the validation RMSE."""
    exp = create_experiment(spark, data_dir, splits)
    penalties, rmse = tuning.search_per_factor(exp.train, exp.validation)
    penalty_columns = (
        "lam_movie",
        "lam_user",
        "lam_genres",
        "lam_age",
        "lam_release_year",
    )
    schema = ", ".join([*(f"{name} int" for name in penalty_columns), "rmse double"])
    return create_small_df(
        spark, [(*(int(penalties[factor]) for factor in FACTORS), rmse)], schema
    )


def backfit_rmse_curve(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return the errors over ten backfitting iterations, showing the gain over a single pass."""
    exp = create_experiment(spark, data_dir, splits)
    return backfit.error_curve(exp.train, exp.validation)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each year's ratings with a model trained only on earlier years."""
    return evaluation.run_yearly_backtest(
        fit_production_model(spark, data_dir).examples
    )


def feature_regression(
    spark: SparkSession, data_dir: str, splits: str | None = None
) -> DataFrame:
    """Return hold-out predictions from a regression on movie, user, genre and time features."""
    exp = create_experiment(spark, data_dir, splits)
    scored = FeatureRegression.fit(exp.dev).predict(exp.holdout)
    return scored.select("rating_id", "rating", "pred")


def _evaluate_nested_model(exp: Experiment, last_factor: Factor) -> DataFrame:
    model = fit(exp.train, penalty=0, factors=FACTORS[: FACTORS.index(last_factor) + 1])
    return evaluation.summarize_errors(model.predict(exp.validation)).select(
        "n", "rmse"
    )
