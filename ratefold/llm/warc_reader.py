"""Read WARC files in parallel byte ranges, accepting only records reachable from offset 0.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, such
as a nested WARC file. Each task therefore only emits candidate links, from each possible record to
the offset of its successor. Pointer jumping from offset 0 then finds the valid record chain: first
within each range, resolving every link to the offset where its chain exits the range, and then
across ranges in a logarithmic number of joins. Only records on that chain are read.

Ranges are fetched through `pyarrow.fs`. If only Spark can access the storage, its `binaryFile`
reader assigns each file to a single task, which processes the ranges sequentially.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.rows import Columns, map_chunks
from ratefold.llm.warc_folder import ARCHIVE_FILES, resolve_archive_path
from ratefold.llm.warc_format import ByteRange, decode_records, open_stretch
from ratefold.operators.materialize import Measured, stage

RANGES_PER_TASK = 4

LINKS_SCHEMA = (
    "path string, size bigint, start bigint, end bigint,"
    " offsets array<bigint>, successors array<bigint>, exits array<bigint>"
)
RECORDS_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, target_uri string,"
    " headers map<string, string>, payload binary"
)


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = 4 << 20,
    allow_damage: bool = False,
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` into a DataFrame with one row per record.

    The columns are `path`, `offset`, `record_type`, `record_id`, `target_uri`, `headers` (all
    headers, with lowercase names) and `payload` (excluding any HTTP headers).

    Empty files and directories produce no rows, missing headers are null, and duplicate records are
    preserved. An uncommitted archive raises an error. A missing, truncated or corrupt file also
    raises unless `allow_damage` is set, in which case the records before the corruption are
    returned.

    Each task holds one range and one complete record in memory, regardless of record size. If only
    Spark can access the storage, a task holds an entire file, which Spark limits to 2 GiB, and
    corruption is only detected when the records are read.
    """
    path = resolve_archive_path(spark, path, allow_damage)
    if not _can_fetch_ranges(_list_files(spark, path)):
        read = functools.partial(
            _read_files, range_bytes=range_bytes, allow_damage=allow_damage
        )
        return map_chunks(
            _list_files(spark, path).select("content", "path"), RECORDS_SCHEMA, read
        )
    links = scan_candidate_links(spark, path, range_bytes)
    entries = _find_range_entries(links)
    if not allow_damage:
        _validate_chains(links, entries)
    verified = links.rows.join(
        entries.select("path", "start", "offset"), ["path", "start"]
    )
    n_tasks = 1 + links.n_rows // RANGES_PER_TASK
    return map_chunks(
        verified.repartition(n_tasks, "path", "offset"), RECORDS_SCHEMA, _read_ranges
    )


def scan_candidate_links(spark: SparkSession, path: str, range_bytes: int) -> Measured:
    """Return the `offsets`, `successors` and `exits` of the candidate records in each byte range.

    An exit is the first offset on a record's chain that is not a candidate in the same range.
    """
    files = _list_files(spark, path).selectExpr("path", "length AS size")
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    ends = F.least("size", F.col("start") + range_bytes)
    ranges = stage(files.withColumn("start", starts).withColumn("end", ends))
    repartitioned = ranges.rows.repartition(
        1 + ranges.n_rows // RANGES_PER_TASK, "path", "start"
    )
    max_hops = F.expr(f"max(start div {range_bytes})")
    links = stage(
        map_chunks(repartitioned, LINKS_SCHEMA, _scan_ranges), max_hops=max_hops
    )
    ranges.release()
    return links


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", ARCHIVE_FILES)
    return reader.load(path).where("length > 0")


def _can_fetch_ranges(files: DataFrame) -> bool:
    """Test range reads in a task, as executors may lack the driver's libraries or permissions."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _rows(batches):
            try:
                with open_stretch(row["path"], 0, 1):
                    continue
            except (OSError, pa.ArrowException) as error:
                yield {"error": [str(error)]}

    return not map_chunks(
        files.select("path").limit(1), "error string", probe
    ).collect()


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in _rows(batches):
        with open_stretch(row["path"], row["start"], row["end"]) as byte_range:
            yield {
                name: [value] for name, value in (row | _find_links(byte_range)).items()
            }


def _find_links(byte_range: ByteRange) -> dict[str, np.ndarray]:
    offsets, successors = (
        np.array([*byte_range.candidates()], np.int64).reshape(-1, 2).T
    )
    *_, tail_indices = _iter_pointer_jumps(offsets, successors)
    return {
        "offsets": offsets,
        "successors": successors,
        "exits": successors[tail_indices],
    }


def _iter_pointer_jumps(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices 1, 2, 4, ... hops ahead of each candidate, clamped to its chain's tail."""
    next_indices = np.searchsorted(offsets, successors)
    has_next = np.append(offsets, -1)[next_indices] == successors
    pointers = np.where(has_next, next_indices, np.arange(len(offsets)))
    for _ in range(len(offsets).bit_length() + 1):
        yield pointers
        pointers = pointers[pointers]


def _find_range_entries(links: Measured) -> DataFrame:
    """Return the `offset` at which a file's valid chain enters each range, and its `exit`."""
    inline_expr = "inline(arrays_zip(offsets, exits)) AS (offset, exit)"
    candidates = links.rows.selectExpr("path", "start", inline_expr)
    reachable = links.rows.where("start = 0").selectExpr("path", "start AS offset")
    targets = reachable.union(
        links.rows.selectExpr("path", "explode(array_distinct(exits))")
    )
    candidate_entries = stage(
        candidates.join(targets, ["path", "offset"], "left_semi")
    ).rows

    jumps = candidate_entries.select("path", "offset", "exit")
    for iteration in range((links.metrics["max_hops"] or 0).bit_length()):
        if iteration:
            next_jumps = jumps.selectExpr("path", "offset AS exit", "exit AS further")
            doubled = jumps.join(next_jumps, ["path", "exit"])
            jumps = stage(doubled.selectExpr("path", "offset", "further AS exit")).rows
        destinations = reachable.join(jumps, ["path", "offset"]).select("path", "exit")
        reachable = stage(reachable.union(destinations)).rows
    return candidate_entries.join(reachable, ["path", "offset"], "left_semi")


def _validate_chains(links: Measured, entries: DataFrame) -> None:
    files = links.rows.where("start = 0").select("path", "size")
    chain_ends = entries.groupBy("path").agg(F.max("exit").alias("exit"))
    corrupt_file = (
        files.join(chain_ends, "path", "left").fillna(0).where("exit != size").first()
    )
    if corrupt_file:
        raise _broken_chain_error(corrupt_file.path, corrupt_file.exit)


def _broken_chain_error(path: str, offset: int) -> ValueError:
    return ValueError(f"{path} has no whole record at offset {offset}")


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in _rows(batches):
        with open_stretch(row["path"], row["start"], row["end"]) as byte_range:
            yield _read_reachable_records(byte_range, row["path"], row, row["offset"])


def _read_files(
    batches: Iterator[pa.RecordBatch], range_bytes: int, allow_damage: bool
) -> Iterator[Columns]:
    """Read whole files sequentially, starting each range at the previous range's exit offset."""
    for content, path in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        file = pa.BufferReader(content.as_buffer())
        offset = 0
        while offset < file.size():
            byte_range = ByteRange(file, offset, min(offset + range_bytes, file.size()))
            links = _find_links(byte_range)
            if offset not in links["offsets"]:
                break
            yield _read_reachable_records(byte_range, path.as_py(), links, offset)
            offset = int(links["exits"][0])
        if offset != file.size() and not allow_damage:
            raise _broken_chain_error(path.as_py(), offset)


def _read_reachable_records(
    byte_range: ByteRange, path: str, links: dict, entry: int
) -> Columns:
    offsets = np.array(links["offsets"])
    successors = np.array(links["successors"])
    reachable = offsets == entry
    for pointers in _iter_pointer_jumps(offsets, successors):
        reachable[pointers[reachable]] = True
    chain = zip(
        offsets[reachable].tolist(), successors[reachable].tolist(), strict=True
    )
    records = [
        (offset, record)
        for offset, successor in chain
        for record in decode_records(byte_range.read(offset, successor - offset))
    ]
    headers = [record.headers for _, record in records]
    return {
        "path": [path] * len(records),
        "offset": [offset for offset, _ in records],
        "record_type": [fields.get("warc-type") for fields in headers],
        "record_id": [fields.get("warc-record-id") for fields in headers],
        "target_uri": [fields.get("warc-target-uri") for fields in headers],
        "headers": headers,
        "payload": [record.payload for _, record in records],
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
