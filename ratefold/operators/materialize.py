"""Materialize intermediate results so they survive executor loss, and record their size.

The size is measured in the same pass that writes the rows. Downstream steps use it instead of an
estimate to choose between a broadcast and a shuffle, or between one task and many.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ratefold.sources.scratch import ScratchFolder, ensure_checkpoint_folder

WORD_BYTES = 8
OBSERVATION_WAIT_SECONDS = 30
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and in-memory size, plus optional metrics."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    folder: ScratchFolder | None = None

    def release(self) -> None:
        """Delete a staged table before the run ends. Its rows must not be read afterwards."""
        if self.folder:
            self.folder.remove()

    def view(self, rows: DataFrame, added_words: int = 0) -> "Measured":
        """Wrap a filter or projection that adds at most `added_words` 8-byte words per row."""
        n_bytes = self.n_bytes + self.n_rows * added_words * WORD_BYTES
        return replace(self, rows=rows, n_bytes=n_bytes)


def measure(rows: DataFrame, **metrics: Column) -> Measured:
    """Measure without materializing. Use for data that is cheap to reread, like an input table."""
    return _to_measured(
        rows, rows.agg(*_build_metric_columns(rows, metrics)).first().asDict()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[Measured]:
    """Cache rows on the executors for the duration of a `with` block, leaving no files behind.

    Lineage is preserved, so lost partitions are recomputed. Intended for the batches of a
    long-running job.
    """
    rows.persist()
    try:
        yield measure(rows)
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint an aggregate to the shared folder, the fastest way to truncate its lineage."""
    ensure_checkpoint_folder(rows.sparkSession)
    return materialize_with_metrics(
        rows, lambda observed: observed.checkpoint(), **metrics
    )


def stage(rows: DataFrame, **metrics: Column) -> Measured:
    """Materialize rows as a Parquet table in the shared checkpoint folder.

    Use this for data as large as the ratings, which benefits from compression and column pruning,
    and inside loops, where checkpoints would compound the optimizer's size estimates.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark)

    def write_and_reload(observed: DataFrame) -> DataFrame:
        observed.write.parquet(folder.path)
        return spark.read.schema(rows.schema).parquet(folder.path)

    return replace(
        materialize_with_metrics(rows, write_and_reload, **metrics), folder=folder
    )


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when it ends, instead of waiting for garbage collection.

    Peak shuffle disk usage for a chain of staged steps is then that of the largest step, rather
    than the sum of all steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_metrics(
    rows: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame], **metrics: Column
) -> Measured:
    """Materialize and measure rows in one pass. `materialize_fn` must return the stored rows."""
    observation = Observation()
    materialized = materialize_fn(
        rows.observe(observation, *_build_metric_columns(rows, metrics))
    )
    if _wait_for_observation(observation):
        return _to_measured(materialized, dict(observation.get))
    return measure(materialized, **metrics)


def _wait_for_observation(observation: Observation) -> bool:
    """Wait for observed metrics, returning False on timeout.

    They are delivered as a listener event, which Spark drops when the event queue is full.
    """
    deadline = time.monotonic() + OBSERVATION_WAIT_SECONDS
    future = observation._jo.future()
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.002)
    return False


def _to_measured(rows: DataFrame, values: dict[str, Any]) -> Measured:
    return Measured(rows, values.pop("_n_rows"), values.pop("_n_bytes") or 0, values)


def _build_metric_columns(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> list[Column]:
    size_exprs = [
        _size_sql(f"`{column.name}`", column.dataType) for column in rows.schema
    ]
    return [
        F.expr("count(*) AS _n_rows"),
        F.expr(f"sum({WORD_BYTES}L + {' + '.join(size_exprs)}) AS _n_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]


def _size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the size in bytes of a value within a row."""
    match data_type:
        case StringType() | BinaryType():
            payload = f"octet_length({value})"
        case StructType():
            payload = " + ".join(
                _size_sql(f"{value}.`{f.name}`", f.dataType) for f in data_type
            )
        case MapType(keyType=key_type, valueType=value_type):
            keys_size = _size_sql(f"map_keys({value})", ArrayType(key_type))
            payload = f"{keys_size} + {_size_sql(f'map_values({value})', ArrayType(value_type))}"
        case ArrayType(elementType=element_type):
            element_size = _size_sql("item", element_type)
            if element_size.isdigit():
                payload = f"{element_size}L * array_size({value})"
            else:
                payload = (
                    f"aggregate({value}, 0L, (total, item) -> total + {element_size})"
                )
        case _:
            return str(WORD_BYTES)
    return f"{2 * WORD_BYTES} + coalesce({payload}, 0)"
