"""End-to-end jobs, from data preparation to reporting and the yearly model refresh."""

from pyspark.sql import DataFrame, SparkSession

from ratefold.operators.sampling import with_hash_buckets
from ratefold.operators.splits import HOLDOUT_SEED, Split
from ratefold.plans import analysis, prepare, staged
from ratefold.plans.explore import explore
from ratefold.plans.outputs import Outputs
from ratefold.plans.refresh import refresh_model
from ratefold.queries.modelling import fit_production_model, save_and_reload_model
from ratefold.sources.tables import Tables


def prepare_dev_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and join both exports, write the dev and holdout sets, and read them back."""
    files = Tables(spark, data_dir).unpack_exports()
    ratings, _ = prepare.prepare_dev_and_holdout(*files, Outputs.at(spark, output))
    return ratings


def explore_dev_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dev set's exploratory analysis tables and return counts and means by section."""
    tables = Tables(spark, data_dir)
    dev = Split.for_holdout(
        with_hash_buckets(tables.ratings, HOLDOUT_SEED)
    ).rest_and_cold()
    return explore(dev.rows, tables.movies, Outputs.at(spark, output))["statistics"]


def run_full_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on both exports and return the results of all eight models."""
    files = Tables(spark, data_dir).unpack_exports()
    return analysis.run_analysis(spark, *files, Outputs.at(spark, output).folder)


def report_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all report tables and figures from both exports and return an index of them."""
    files = Tables(spark, data_dir).unpack_exports()
    return analysis.write_report(spark, *files, Outputs.at(spark, output).folder)


def staged_train_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the splits, tune and save a model on them, and score the requests with that model."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output)
    prepare.store_splits(tables.ratings, tables.movies, outputs)
    staged.train(outputs)
    return staged.score(tables.read("score_requests"), tables.movies, outputs)


def refresh_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the production `model` and a `refreshed` version; return the change in each effect."""
    outputs = Outputs.at(spark, output)
    old = save_and_reload_model(
        spark, fit_production_model(spark, data_dir).model, outputs.folder
    )
    return refresh_model(
        old, Tables(spark, data_dir), Outputs(spark, outputs.path("refreshed"))
    )
