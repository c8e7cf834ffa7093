"""Partition rows into blocks once, then join lookup tables on any key without reshuffling them."""

import math
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratefold.operators.lookup import (
    count_by_key,
    fits_broadcast,
    find_hot_keys,
    join_null_safe,
    lookup_unskewed,
    replicate_per_salt,
    with_salt,
)
from ratefold.operators.materialize import Measured, measure, stage

# Bounds task memory, since each task holds the lookup rows that its block references.
ROWS_PER_BLOCK = 1_500_000
# Broadcasts go through the driver on every pass, so larger tables are co-partitioned instead.
MAX_BROADCAST_ROWS = 100_000
# Hash joins cannot spill to disk. Above this many lookup bytes per block, use a sort-merge join.
MAX_HASHED_BYTES = 112 << 20
BLOCK_COLUMN = "_block"


class BlockedRows(ExitStack):
    """Context manager for block-partitioned rows. Read `rows` and their joins only inside it.

    Rows with the same `key` share a block (hot keys are salted), so aggregations by that key are
    mostly completed map-side. Each lookup row is replicated once to every block that contains its
    key. Lookup columns are never shuffled with the rows, however wide the tables are.
    """

    def __init__(self, rows: DataFrame, key: str, n_rows: int):
        super().__init__()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = cores * max(1, math.ceil(n_rows / (cores * ROWS_PER_BLOCK)))
        self._routes: dict[str, DataFrame] = {}
        self._sent: dict[tuple[str, ...], tuple[DataFrame, Measured]] = {}
        self._key = key
        self._hot = find_hot_keys(count_by_key(rows, key), [key])
        self.rows = self._kept(self._with_block(with_salt(rows, self._hot, [key])))
        self.rows.count()

    def lookup(
        self, rows: DataFrame, table: Measured, key: str, whole: DataFrame | None = None
    ) -> DataFrame:
        """Null-safe left join of `table` to the blocked rows, or to an earlier join result.

        The key-to-block mapping is computed once per join key. If `rows` is a filtered subset and
        `key` comes from an earlier join, pass the unfiltered result of that join as `whole`.
        """
        if table.n_rows <= MAX_BROADCAST_ROWS and fits_broadcast(table):
            return lookup_unskewed(rows, table, key)
        key_sources = (self.rows, rows if whole is None else whole, rows)
        replicas = self._send(
            table.rows, key, next(df for df in key_sources if key in df.columns)
        )
        right_df = replicas.rows.withColumnsRenamed(
            {BLOCK_COLUMN: "_to_block", key: "_for_key"}
        )
        key_condition = f"`{key}` <=> _for_key"
        if {dict(rows.dtypes)[key], dict(replicas.rows.dtypes)[key]} <= {
            "int",
            "bigint",
        }:
            # Spark packs two 32-bit join keys into one long, which makes hash lookups much faster.
            key_condition = (
                f"hash(bigint(`{key}`)) = hash(bigint(_for_key))"
                f" AND coalesce(`{key}` = _for_key, `{key}` IS NULL AND _for_key IS NULL)"
            )
        condition = F.expr(f"{BLOCK_COLUMN} = _to_block AND {key_condition}")
        hint = (
            "shuffle_hash"
            if replicas.n_bytes <= self._n_blocks * MAX_HASHED_BYTES
            else "merge"
        )
        return rows.join(right_df.hint(hint), condition, "left").drop(
            "_to_block", "_for_key"
        )

    def _send(self, table: DataFrame, key: str, key_source: DataFrame) -> Measured:
        """Co-partition and cache `table`, evicting any other cached table with the same columns."""
        columns = tuple(table.columns)
        if columns in self._sent:
            cached_table, replicas = self._sent[columns]
            if cached_table.sameSemantics(table):
                return replicas
            replicas.rows.unpersist()
        replicas = measure(self._kept(self._addressed(table, key, key_source)))
        self._sent[columns] = table, replicas
        return replicas

    def _addressed(
        self, table: DataFrame, key: str, key_source: DataFrame
    ) -> DataFrame:
        """Replicate each table row once per block that needs it.

        When joining on the partition key, block ids are computed directly, without a routing table.
        """
        if key == self._key and dict(table.dtypes)[key] == dict(self.rows.dtypes)[key]:
            salted = replicate_per_salt(table, self._hot, [key]).where(
                F.col("_salt") < self._n_blocks
            )
            return self._with_block(salted)
        routed = join_null_safe(
            self._routes_of(key, key_source), table.hint("merge"), [key]
        )
        string_cols = [
            name for name, dtype in table.dtypes if dtype == "string" and name != key
        ]
        if string_cols:
            # Sort similar rows together so that the replicated strings compress well in the shuffle.
            numeric_cols = [
                f.name for f in table.schema if isinstance(f.dataType, NumericType)
            ]
            routed = routed.orderBy(
                *string_cols, *(c for c in numeric_cols if c != key), key
            )
        bit_index = F.expr(f"explode(sequence(0, {min(self._n_blocks, 64) - 1}))")
        return (
            routed.withColumn("_bit", bit_index)
            .where("bit_get(_bits, _bit) = 1")
            .selectExpr(
                "* EXCEPT (_word, _bits, _bit)", f"64 * _word + _bit AS {BLOCK_COLUMN}"
            )
        )

    def _with_block(self, salted: DataFrame) -> DataFrame:
        block_id = F.expr(f"int(pmod(hash(`{self._key}`) + _salt, {self._n_blocks}))")
        return salted.withColumn(BLOCK_COLUMN, block_id).drop("_salt")

    def _routes_of(self, key: str, key_source: DataFrame) -> DataFrame:
        """Return a bitmap of the blocks containing each key: one `_bits` mask per 64-block `_word`."""
        if key not in self._routes:
            word_index = F.expr(f"shiftright({BLOCK_COLUMN}, 6) AS _word")
            bitmask = F.expr(f"bit_or(shiftleft(1L, {BLOCK_COLUMN} % 64)) AS _bits")
            routes = stage(key_source.groupBy(key, word_index).agg(bitmask))
            self.callback(routes.release)
            self._routes[key] = routes.rows
        return self._routes[key]

    def _kept(self, rows: DataFrame) -> DataFrame:
        """Repartition by block and persist to disk, preserving lineage.

        The planner only sees the partitioning once the cache has been materialised.
        """
        cached = rows.repartitionById(self._n_blocks, BLOCK_COLUMN).persist(
            StorageLevel.DISK_ONLY
        )
        self.callback(cached.unpersist)
        return cached
