"""Read and validate the delimited exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.functions.parsing import parse_text
from ratefold.plans import prepare
from ratefold.plans.outputs import Outputs
from ratefold.sources import delimited
from ratefold.sources.delimited import MOVIE_LAYOUT, RATING_LAYOUT
from ratefold.sources.tables import Tables


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings file as a typed table with a deterministic row id."""
    return delimited.read_ratings(
        spark, Tables(spark, data_dir).unpack_lines("rating_lines")
    )


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movies file as a typed catalogue with one row per movie."""
    return delimited.read_movies(
        spark, Tables(spark, data_dir).unpack_lines("movie_lines")
    )


def validate_input_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the lines of both files by validation status and quarantine the invalid ones."""
    export_paths = Tables(spark, data_dir).unpack_exports()
    return prepare.validate_lines(*export_paths, Outputs.at(spark, output))


def raw_movie_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the movies file as string fields, for inspecting the raw export."""
    path = Tables(spark, data_dir).unpack_lines("movie_lines")
    return delimited.read_delimited(
        spark, path, dict.fromkeys(MOVIE_LAYOUT, parse_text)
    )


def raw_rating_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating line with its field count and its first four fields as strings."""
    lines = Tables(spark, data_dir).read("rating_lines")
    return delimited.parse_lines(lines, dict.fromkeys(RATING_LAYOUT, parse_text))


def conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, malformed and missing values in each field of the ratings file."""
    counts = (
        F.struct(
            F.lit(field).alias("field"),
            F.count(parse(F.col(field))).alias("n_converted"),
            (F.count(field) - F.count(parse(F.col(field)))).alias("n_unreadable"),
            F.count_if(F.isnull(field)).alias("n_missing"),
        )
        for field, parse in RATING_LAYOUT.items()
    )
    fields = raw_rating_fields(spark, data_dir)
    return fields.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
