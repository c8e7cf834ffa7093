"""Helpers for adding columns to document DataFrames without colliding with existing names."""

import itertools
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratefold.llm.ragged import run_bounds
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import Measured

# Target chunk size. Vectorised steps need tens of bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 128
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def annotate(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Columns],
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to chunks of `input_cols`.

    Only `input_cols` are sent to Python. Chunks are sized by the first one, a text or vector column.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        outputs = (
            compute(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(output, arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    # Marked as nondeterministic only so that a later filter doesn't make Spark compute it twice.
    result = F.arrow_udf(process_batch, struct_type).asNondeterministic()(*input_cols)
    struct_col = _temp_column_name()
    new_cols = {name: F.col(struct_col)[name] for name in struct_type.names}
    return df.withColumn(struct_col, result).withColumns(new_cols).drop(struct_col)


def map_chunks(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply `compute` to each partition as an iterator of chunks, sized by the first column."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch.column(0))
        )
        return (_to_record_batch(output, arrow_schema) for output in compute(chunks))

    return df.mapInArrow(process_partition, schema)


@contextmanager
def chunk_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at `CHUNK_BYTES` so the JVM and Python reuse small buffers."""
    previous_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    spark.conf.set(MAX_BATCH_BYTES_KEY, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(MAX_BATCH_BYTES_KEY, previous_limit)


def chunk_slices(column: pa.Array) -> list[slice]:
    """Split a text or vector column into row slices of about `CHUNK_BYTES`, or one oversized row."""
    length_fn, item_bytes = (
        (pc.list_value_length, 8) if column.type.num_fields else (pc.binary_length, 1)
    )
    sizes = (
        length_fn(column).fill_null(0).to_numpy().astype(np.int64) * item_bytes
        + ROW_OVERHEAD_BYTES
    )
    bounds = run_bounds(np.cumsum(sizes) // CHUNK_BYTES).tolist()
    return [slice(start, end) for start, end in itertools.pairwise(bounds)]


def attach(
    df: DataFrame,
    lookup_table: Measured,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of `lookup_table`, which must be unique on `join_keys`, to `df`."""
    struct_col = _temp_column_name()
    keyed_df = df.select(
        F.struct("*").alias(struct_col),
        *(key.alias(name) for name, key in join_keys.items()),
    )
    return flatten_struct(
        lookup(keyed_df, lookup_table, list(join_keys), how).drop(*join_keys),
        struct_col,
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten `struct_col`. Other columns follow its fields, or overwrite those of the same name."""
    aliases = {name: _temp_column_name() for name in df.columns if name != struct_col}
    flattened_df = df.withColumnsRenamed(aliases).select(
        f"{struct_col}.*", *aliases.values()
    )
    restored_cols = {name: F.col(alias) for name, alias in aliases.items()}
    return flattened_df.withColumns(restored_cols).drop(*aliases.values())


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a composite key of id and content hash, which tolerates null or duplicate ids."""
    doc_id = F.col(id_col).cast("bigint")
    return {"doc_id": doc_id, "doc_hash": F.xxhash64(doc_id, text_col)}


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its class, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
