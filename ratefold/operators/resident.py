"""Rows that stay in place while an iterative fit joins one new table after another to them."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.operators.lookup import (
    count_by_key,
    fits_broadcast,
    find_hot_keys,
    lookup_unskewed,
    replicate_per_salt,
    with_salt,
)
from ratefold.operators.materialize import Measured
from ratefold.session import clamp_task_count

BYTES_PER_PARTITION = 128 << 20


class PartitionedRows:
    """Use as a context manager. The rows are shuffled at most once, however many joins follow.

    A small table is broadcast. The first large one has the rows partitioned by key, with hot keys
    salted, and cached with their lineage; from then on only the tables move.
    """

    def __init__(self, rows: Measured, keys: Sequence[str]):
        self._rows, self._keys = rows.rows, list(keys)
        by_size = rows.n_bytes // BYTES_PER_PARTITION
        self._n_partitions = max(by_size, clamp_task_count(rows.rows.sparkSession))
        self._hot: Measured | None = None
        self._placed: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._placed is not None:
            self._placed.unpersist()

    def join(self, table: Measured) -> DataFrame:
        """The inner join to a table with one row per key. Null keys match each other."""
        if fits_broadcast(table):
            return lookup_unskewed(self._rows, table, self._keys, "inner")
        if self._placed is None:
            self._hot = find_hot_keys(count_by_key(self._rows, *self._keys), self._keys)
            self._placed = self._by_slot(
                with_salt(self._rows, self._hot, self._keys)
            ).persist()
            self._placed.count()
        theirs = {name: f"_table_{name}" for name in ["_slot", *self._keys]}
        moved = self._by_slot(replicate_per_salt(table.rows, self._hot, self._keys))
        # Written so that the slot is the only join key, and the placement already suits the join.
        same_keys = (
            f"coalesce({key} = {theirs[key]}, {key} IS NULL AND {theirs[key]} IS NULL)"
            for key in self._keys
        )
        condition = F.expr(" AND ".join([f"_slot = {theirs['_slot']}", *same_keys]))
        joined = self._placed.join(
            moved.withColumnsRenamed(theirs).hint("shuffle_hash"), condition
        )
        return joined.drop("_slot", *theirs.values())

    def _by_slot(self, salted: DataFrame) -> DataFrame:
        slotted = salted.withColumn("_slot", F.xxhash64("_salt", *self._keys)).drop(
            "_salt"
        )
        return slotted.repartition(self._n_partitions, "_slot")
