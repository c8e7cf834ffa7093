"""Write pages to WARC files, deduplicating identical payloads with revisit records."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.llm.rows import Columns, chunk_sized_batches, map_chunks
from ratefold.llm.warc_folder import ArchiveManifest, require_no_archive, write_archive
from ratefold.llm.warc_format import BLANK_LINE, encode_record, escape_header_value
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import stage

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
GZIP_MEMBER_TERMINATOR = b"\x00"

# The base-32 alphabets of Spark's `conv` and of RFC 4648.
SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    max_records_per_file: int = 10_000,
) -> ArchiveManifest:
    """Write one WARC record per row to a subdirectory of `path`, named in the returned manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as the `response`, and the others as `revisit` records that refer to it.

    Null HTML is written as an empty payload. A null id or URL omits that header, and null ids sort
    lowest. Rows with the same id and payload produce duplicate records of the same type. Empty
    input produces an empty archive, and other columns are ignored regardless of their names. A very
    large page is still a single record and needs several times its size in memory.

    Output goes through Spark's writer, so any storage is supported and failed tasks are retried.
    `path` must not contain a committed archive. An interrupted write is never read and can be
    safely rerun.
    """
    require_no_archive(pages.sparkSession, path)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        payload.alias("payload"),
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.sha1(payload).alias("sha1"),
    )
    groups = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    digest_counts = groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    duplicates = stage(digest_counts.where("n > 1"))
    is_revisit = F.expr("n IS NOT NULL AND NOT page_id <=> original")
    annotated_df = lookup(
        hashed_df, duplicates, "sha1", key_counts=duplicates.rows
    ).select(
        "payload",
        "url",
        F.col("page_id").cast("string"),
        _hex_to_base32(F.col("sha1")).alias("digest"),
        F.when(is_revisit, F.col("original").cast("string")).alias("original"),
    )

    line_sep, suffix = (
        (GZIP_MEMBER_TERMINATOR, ".warc.gz") if compress else (BLANK_LINE, ".warc")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            encoded = (
                _encode_page_record(page, timestamp, compress)
                for page in batch.to_pylist()
            )
            yield {"record": [record[: -len(line_sep)] for record in encoded]}

    records = map_chunks(annotated_df, "record binary", encode)
    with chunk_sized_batches(pages.sparkSession):
        manifest = write_archive(records, path, line_sep, suffix, max_records_per_file)
    duplicates.release()
    return manifest


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the revisit records from `read_warc` against the responses they refer to.

    Returns one row per response or revisit, with `page_id`, `record_type`, the full payload's
    `payload_bytes` and `payload_digest`, and, for a revisit, the response's page id in `refers_to`.

    Sizes and digests are computed from the stored payloads, never taken from headers. They are null
    for a revisit whose response is missing. Page ids are strings, as in the archive.
    """
    summaries = stage(
        records.where("record_type IN ('response', 'revisit')").select(
            F.col("headers")[PAGE_ID_HEADER.lower()].alias("page_id"),
            "record_type",
            "record_id",
            F.col("headers")["warc-refers-to"].alias("original_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
        )
    ).rows.withColumn("payload_digest", _hex_to_base32(F.col("sha1")))
    stat_cols = ["payload_bytes", "payload_digest"]
    responses = summaries.where("record_type = 'response'")
    revisits = summaries.where("record_type = 'revisit'").drop(*stat_cols)
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *stat_cols
    )
    ref_ids = revisits.select("original_id").distinct()
    originals = originals.dropDuplicates(["original_id"]).join(
        ref_ids, "original_id", "left_semi"
    )
    resolved = lookup(revisits, stage(originals), "original_id")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", *stat_cols, "record_type", "refers_to"
    )


def _encode_page_record(page: dict, timestamp: str, compress: bool) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": escape_header_value(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_HEADER: escape_header_value(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(page["original"], page["digest"])
    header = HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    record = encode_record(
        headers, header if is_revisit else header + page["payload"], compress
    )
    if compress and not record.endswith(GZIP_MEMBER_TERMINATOR):
        # The text writer ends every row with the same separator. A very large record can end in
        # a different byte, so append a small metadata record that has the expected terminator.
        metadata_headers = {
            "WARC-Type": "metadata",
            "WARC-Record-ID": _make_record_id(
                page["page_id"], f"note/{page['digest']}"
            ),
            "WARC-Date": timestamp,
            "WARC-Refers-To": headers["WARC-Record-ID"],
        }
        record += encode_record(metadata_headers, b"", compress)
    return record


def _make_record_id(page_id: str | None, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{page_id}').urn}>"


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to base 32, mapping every ten hex digits to eight characters."""
    groups = (F.conv(F.substring(sha1_hex, pos, 10), 16, 32) for pos in (1, 11, 21, 31))
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, SPARK_BASE32_DIGITS, BASE32_DIGITS)
