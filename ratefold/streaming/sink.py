"""An exactly-once `foreachBatch` sink for stored tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratefold.sources.stored import StoredTable

# Arguments for `DataStreamWriter.trigger`. AVAILABLE_NOW processes all available input, then stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamHandle:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the target table."""
        self.query.awaitTermination()
        return self.table.read()


def start_table_stream(
    stream: DataFrame,
    table: StoredTable,
    write_batch: Callable[..., None],
    trigger: Trigger,
) -> StreamHandle:
    """Start the stream and call `write_batch(batch_df, batch_id=...)` once per micro-batch.

    `write_batch` must commit the batch id as a table property along with the data, so that batches
    replayed after a restart are detected and skipped. The streaming checkpoint is stored inside
    the table's folder to keep the two together.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.properties.get("batch_id", -1):
            write_batch(batch_df, batch_id=batch_id)
        else:
            # A replayed batch must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_idempotently)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.option("checkpointLocation", f"{table.path}/_stream").start()
    return StreamHandle(query, table)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store, unless the session already sets a provider.

    State grows with the feed, so it is kept off-heap by default.
    """
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
