"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratefold.sources.scratch import new_scratch_path

SCHEMAS = {
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line string",
    "movie_lines": "line string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint,"
        " received_at timestamp"
    ),
    "movie_edits": (
        "edit_id bigint, movie_id bigint, title string, genres string, edited_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, as_of_year int",
}


@dataclass(frozen=True)
class Tables:
    """Reads input tables from `folder`, each a Parquet file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def ratings(self) -> DataFrame:
        return self.read("ratings")

    @property
    def movies(self) -> DataFrame:
        return self.read("movies")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read the table as a file stream, with source `options` such as `maxBytesPerTrigger`."""
        # Use a glob so that the path can be either a single file or a folder.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.options(**options)
            .schema(SCHEMAS[name])
            .parquet(pattern)
        )

    def unpack_lines(self, name: str) -> str:
        """Write a table of raw lines to text files in a scratch folder and return its path."""
        path = new_scratch_path(self.spark, name)
        self.read(name).write.text(path)
        return path

    def unpack_exports(self) -> tuple[str, str]:
        """Write the ratings and movies exports as text files and return their folder paths."""
        return self.unpack_lines("rating_lines"), self.unpack_lines("movie_lines")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
