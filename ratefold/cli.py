"""CLI for running end-to-end jobs on delimited exports or typed tables, and individual queries."""

import argparse
import importlib
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratefold.models.additive import AdditiveModel
from ratefold.plans import analysis, prepare, staged
from ratefold.plans.outputs import Outputs
from ratefold.plans.refresh import refresh_model
from ratefold.session import build_session
from ratefold.sources.stored import StoredTable
from ratefold.sources.tables import Tables

MAX_DISPLAY_ROWS = 50

# An option is required for a job if the job's function has a parameter of the same name.
PATH_OPTIONS = {
    "ratings": "user::movie::rating::time lines",
    "movies": "movie::title::genres lines",
    "tables": "folder of the Parquet tables",
    "model": "the saved model to start from",
    "output": "folder for what is written",
}


def check(spark: SparkSession, ratings: str, movies: str, output: str) -> DataFrame:
    """Count and quarantine invalid lines."""
    return prepare.validate_lines(ratings, movies, Outputs(spark, output)).orderBy(
        "source", "status"
    )


def split(spark: SparkSession, ratings: str, movies: str, output: str) -> DataFrame:
    """Write the dev and holdout sets."""
    outputs = Outputs(spark, output)
    splits, _ = prepare.prepare_dev_and_holdout(ratings, movies, outputs)
    print("The split ratings are in", *outputs.table("ratings").data_folders())
    return prepare.summarize_splits(splits).orderBy("split")


def analyse(spark: SparkSession, ratings: str, movies: str, output: str) -> DataFrame:
    """Split, explore, tune and test, resuming any interrupted run."""
    return analysis.run_analysis(spark, ratings, movies, output).orderBy("iteration")


def report(spark: SparkSession, ratings: str, movies: str, output: str) -> DataFrame:
    """Run the analysis and write all report tables and figures."""
    return analysis.write_report(spark, ratings, movies, output).orderBy(
        "section", "kind", "name"
    )


def store(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Store train, validation, dropped and holdout rows for later runs."""
    inputs = Tables(spark, tables)
    splits = prepare.store_splits(inputs.ratings, inputs.movies, Outputs(spark, output))
    return prepare.summarize_splits(splits).orderBy("split")


def train(spark: SparkSession, output: str) -> DataFrame:
    """Audit dates, tune and save a model from the splits stored in the output folder."""
    return staged.train(Outputs(spark, output)).orderBy("iteration")


def score(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Score the requests with the model saved in the output folder."""
    inputs = Tables(spark, tables)
    return staged.score(
        inputs.read("score_requests"), inputs.movies, Outputs(spark, output)
    )


def refresh(spark: SparkSession, tables: str, model: str, output: str) -> DataFrame:
    """Refit a saved model with the feed and catalogue updates, and compare old and new models."""
    previous_model = AdditiveModel.load(spark, model)
    return refresh_model(previous_model, Tables(spark, tables), Outputs(spark, output))


def query(
    spark: SparkSession, name: str, tables: str, output: str, **stored: str | None
) -> DataFrame:
    """Run a built-in query and save its result along with any side outputs."""
    module_name, _, function_name = name.rpartition(".")
    query_fn = getattr(
        importlib.import_module(f"ratefold.queries.{module_name}"), function_name
    )
    accepted_params = inspect.signature(query_fn).parameters
    paths = {option: path for option, path in stored.items() if path}
    if unknown_options := paths.keys() - accepted_params:
        raise SystemExit(f"{name} does not take --{unknown_options.pop()}")
    if "output" in accepted_params:
        paths["output"] = output
    table = StoredTable(spark, output)
    result = table.replace(query_fn(spark, tables, **paths))
    print("The result is in", *table.data_folders())
    return result


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    job(build_session(), **options).show(n=MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratefold", description="Analyse a log of movie ratings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (check, split, analyse, report, store, train, score, refresh, query):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, help_text in PATH_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(f"--{option}", required=True, help=help_text)
        if job is query:
            subparser.add_argument("name", help="for example profiling.genre_ranking")
            subparser.add_argument(
                "--splits", help="stored splits to use instead of drawing"
            )
            subparser.add_argument(
                "--model", help="a saved model to use instead of fitting"
            )
    return parser
