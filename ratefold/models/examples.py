"""Training and scoring data: input rows and their movie catalogue, joined as late as possible.

Genre string, release year and age are determined by the movie and the rating year. Fitting
therefore aggregates the narrow ratings first and joins the catalogue to the aggregates, which
avoids shuffling a genre string with every rating. Large inputs are partitioned into blocks once
(see `Examples.placed`), and lookup tables are then broadcast or co-partitioned with them.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.functions.dates import extract_date_parts, movie_age
from ratefold.operators.blocks import BLOCK_COLUMN, ROWS_PER_BLOCK, BlockedRows
from ratefold.operators.features import rated, with_movie_levels
from ratefold.operators.lookup import (
    count_by_key,
    fits_broadcast,
    lookup,
    lookup_each,
    lookup_unskewed,
)
from ratefold.operators.materialize import Measured, checkpoint, stage

# Key columns needed to derive the catalogue factors.
CATALOG_KEYS = ("movie_id", "rating_year")


@dataclass(frozen=True)
class Examples:
    """Input rows and their catalogue's factor levels, as returned by `get_movie_levels`.

    If `levels` is None, the rows must already contain every factor column.
    """

    rows: DataFrame
    levels: Measured | None = None
    blocks: BlockedRows | None = None

    @classmethod
    def of_ratings(
        cls, ratings: DataFrame, levels: Measured | None = None
    ) -> "Examples":
        """Build examples from non-null ratings, deriving date parts from `ts` if present."""
        df = (
            ratings.withColumns(extract_date_parts())
            if "ts" in ratings.columns
            else ratings
        )
        return cls(rated(df).drop("ts"), levels)

    @classmethod
    def of_requests(cls, requests: DataFrame, levels: Measured) -> "Examples":
        """Build examples from user-movie pairs, using `as_of_year` as the rating year.

        The year is cast to bigint so that the movie age cannot overflow.
        """
        return cls(
            requests.withColumn("rating_year", F.col("as_of_year").cast("bigint")),
            levels,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def where(self, condition: Column | str) -> "Examples":
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, value: Column) -> "Examples":
        return replace(self, rows=self.rows.withColumn(name, value))

    def drop(self, *names: str) -> "Examples":
        return replace(self, rows=self.rows.drop(*names))

    def only(self, *names: str) -> "Examples":
        """Select the named columns, catalogue keys and block column, where present."""
        cols = (
            name
            for name in self.rows.columns
            if name in (*names, *CATALOG_KEYS, BLOCK_COLUMN)
        )
        return replace(self, rows=self.rows.select(*cols))

    @contextmanager
    def placed(self) -> Iterator["Examples"]:
        """Yield examples whose rows are not reshuffled by joins within the context.

        Rows are partitioned into blocks by user and persisted, unless the input is small and its
        catalogue can be broadcast.
        """
        if self.blocks is not None or "user_id" not in self.rows.columns:
            yield self
            return
        n_rows = self.rows.count()
        if n_rows <= ROWS_PER_BLOCK and (
            self.levels is None or fits_broadcast(self.levels)
        ):
            yield self
            return
        with BlockedRows(self.rows, "user_id", n_rows) as blocks:
            yield replace(self, rows=blocks.rows, blocks=blocks)

    def staged(self) -> "Examples":
        """Return a materialised copy without `rating_id`, for jobs that scan it repeatedly."""
        return replace(self, rows=stage(self.rows.drop("rating_id")).rows)

    def joined(self, tables: Mapping[str, Measured] | None = None) -> DataFrame:
        """Join the rows to the catalogue factors and to `tables`, a mapping of join key to table.

        With large tables, rows not partitioned by `placed` are shuffled once per id column. The
        movie join runs last to avoid shuffling the genre string.
        """
        tables = dict(tables or {})
        if self.blocks is not None:
            return self._joined_in_place(tables)
        if self.levels is None:
            return lookup_each(self.rows, tables)
        per_movie = self.levels
        if "movie_id" in tables and not fits_broadcast(per_movie):
            per_movie = checkpoint(
                _outer_join_by_movie(per_movie, tables.pop("movie_id")).rows
            )

        direct_lookups = {
            key: tables.pop(key) for key in self.rows.columns if key in tables
        }
        movie_counts = count_by_key(self.rows, "movie_id")
        joined = with_movie_levels(
            lookup_each(self.rows, direct_lookups), per_movie, movie_counts
        )
        for key, table in tables.items():
            counts = None if fits_broadcast(table) else self._count_derived(key)
            joined = lookup(joined, table, key, key_counts=counts)
        return joined

    def widen_totals(self, totals: DataFrame) -> DataFrame:
        """Join the catalogue factors to aggregates grouped by `CATALOG_KEYS`.

        Each movie has few aggregate rows, so the join needs no skew handling.
        """
        if self.levels is None:
            raise ValueError(
                "Factors that the rows lack need the levels of a catalogue"
            )
        joined = lookup_unskewed(totals, self.levels, "movie_id")
        return joined.withColumn("years_difference", movie_age())

    def _joined_in_place(self, tables: dict[str, Measured]) -> DataFrame:
        joined, unfiltered, per_movie = self.rows, self.blocks.rows, self.levels
        if per_movie is not None:
            if "movie_id" in tables:
                per_movie = _outer_join_by_movie(per_movie, tables.pop("movie_id"))
            joined, unfiltered = (
                self.blocks.lookup(rows, per_movie, "movie_id").withColumn(
                    "years_difference", movie_age()
                )
                for rows in (joined, unfiltered)
            )
        for key, table in tables.items():
            joined = self.blocks.lookup(joined, table, key, unfiltered)
        return joined

    def _count_derived(self, key: str) -> DataFrame:
        """Count rows per value of a catalogue factor, aggregating before the join."""
        totals = self.widen_totals(count_by_key(self.rows, *CATALOG_KEYS))
        return totals.groupBy(key).agg(F.expr("sum(n) AS n"))


class SharedPartitioning:
    """Reference-counted context manager that shares partitioned examples between nested steps.

    The examples are partitioned on first access and released when the last `with` block exits.
    """

    def __init__(self, examples_factory: Callable[[], Examples]):
        self._build = examples_factory
        self._lock = threading.Lock()
        self._held = ExitStack()
        self._n_open = 0
        self._placed: Examples | None = None

    def __enter__(self) -> None:
        with self._lock:
            self._n_open += 1

    def __exit__(self, *_) -> None:
        with self._lock:
            self._n_open -= 1
            if self._n_open == 0:
                self._placed = None
                self._held.close()

    def examples(self) -> Examples:
        """Return the shared result of `Examples.placed`. Only valid inside a `with` block."""
        with self._lock:
            if self._placed is None:
                self._placed = self._held.enter_context(self._build().placed())
            return self._placed


def _outer_join_by_movie(levels: Measured, table: Measured) -> Measured:
    """Full outer join on `movie_id`. The join is null-safe, so a null id yields a single row."""
    right_df = table.rows.withColumnRenamed("movie_id", "_movie_id")
    joined = levels.rows.join(right_df, F.expr("movie_id <=> _movie_id"), "full")
    rows = joined.withColumn("movie_id", F.coalesce("movie_id", "_movie_id")).drop(
        "_movie_id"
    )
    size_estimate = Measured(
        rows, levels.n_rows + table.n_rows, levels.n_bytes + table.n_bytes
    )
    return size_estimate.view(rows, added_words=len(rows.columns))
