import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ratefold.llm import queries
from ratefold.llm.warc_format import encode_record
from ratefold.llm.warc_reader import scan_candidate_links, read_warc
from ratefold.llm.warc_writer import resolve_revisits, write_warc
from ratefold.sources.files import Folder
from ratefold.sources.tables import create_small_df
from tests.llm import made_up

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_id: str, block: bytes = b"", compress: bool = False) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, compress
    )


def digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("compress", [True, False])
def test_records_nested_in_payloads_are_rejected_as_false_positives(
    spark, tmp_path, compress
):
    inner = record("inner", b"x" * 40, compress) * 6
    outer = [record(f"outer {n}", inner if n % 3 else b"") for n in range(12)]
    # Compression level 0 leaves the nested gzip members visible to the scanner.
    members = [gzip.compress(encoded, 0) for encoded in outer] if compress else outer
    (tmp_path / ("a.warc.gz" if compress else "a.warc")).write_bytes(b"".join(members))

    candidates = scan_candidate_links(spark, str(tmp_path), 150).rows.collect()
    assert sum(len(row.offsets) for row in candidates) == 12 + 8 * 6
    records = read_warc(spark, str(tmp_path), 150).orderBy("offset").collect()
    assert [row.record_id for row in records] == [f"outer {n}" for n in range(12)]
    assert [row.offset for row in records] == [
        sum(map(len, members[:n])) for n in range(12)
    ]
    assert records[1].payload == inner


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")]
    write_warc(
        create_small_df(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    records = (
        resolve_revisits(read_warc(spark, str(tmp_path))).orderBy("page_id").collect()
    )
    assert [row.refers_to for row in records] == [None, None, "4", None]
    with pytest.raises(FileExistsError):
        write_warc(create_small_df(spark, rows, PAGE_SCHEMA), str(tmp_path))


def test_truncated_record_raises_unless_allow_damage_is_set(spark, tmp_path):
    # Simulate corruption by truncating the last record.
    (tmp_path / "cut.warc").write_bytes(record("whole") + record("cut", b"abcdef")[:-7])
    with pytest.raises(ValueError, match=f"offset {len(record('whole'))}"):
        read_warc(spark, str(tmp_path))
    records = read_warc(spark, str(tmp_path), allow_damage=True).collect()
    assert [row.record_id for row in records] == ["whole"]


def test_empty_input_and_empty_files_return_no_records(spark, tmp_path):
    assert (
        write_warc(create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path)).n_bytes == 0
    )
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "empty.warc").touch()
    assert read_warc(spark, str(tmp_path / "other")).collect() == []


def test_large_page_round_trips(spark, tmp_path):
    long_page = made_up.prose(1, 10_000) * 240
    pages_df = create_small_df(
        spark, [(1, None, long_page), (2, None, "next")], PAGE_SCHEMA
    ).coalesce(1)
    write_warc(pages_df, str(tmp_path))
    records = (
        resolve_revisits(read_warc(spark, str(tmp_path))).orderBy("page_id").collect()
    )
    assert [row[1:3] for row in records] == [digest(long_page), digest("next")]
    assert records[0].payload_bytes > 16 << 20


def test_interrupted_write_is_unreadable_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    pages_df = create_small_df(
        spark, [(n, None, f"page {n}") for n in range(4)], PAGE_SCHEMA
    ).coalesce(2)
    original_publish = Folder.publish

    def fail_on_second_part(folder, temp_file, name):
        if name.startswith("part-00001"):
            raise OSError("stopped")
        original_publish(folder, temp_file, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish", fail_on_second_part)
        write_warc(pages_df, str(tmp_path))
    (first_part,) = tmp_path.glob("*/part-*.warc.gz")
    for folder in (tmp_path, first_part.parent):
        with pytest.raises(FileNotFoundError, match="never finished"):
            read_warc(spark, str(folder))

    write_result = write_warc(pages_df, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 4
    (tmp_path / write_result.folder / "part-00001.warc.gz").write_bytes(b"")
    with pytest.raises(ValueError, match="but is now"):
        read_warc(spark, str(tmp_path))


def test_supports_hadoop_only_filesystem(spark, sample_dir, tmp_path, monkeypatch):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.archives.link./mounted", tmp_path.as_uri())
    mount_uri = "viewfs://archives/mounted"
    monkeypatch.setattr(
        "ratefold.sources.scratch._shared_folder", lambda _: f"{mount_uri}/scratch"
    )
    actual = queries.archived_pages(spark, sample_dir).orderBy("page_id").collect()
    pages = (
        spark.read.parquet(f"{sample_dir}/pages.parquet").orderBy("page_id").collect()
    )
    assert [row[:3] for row in actual] == [
        (page.page_id, *digest(page.html)) for page in pages
    ]

    # The nested records and the truncation are synthetic.
    outer = b"".join(record(f"outer {n}", record("inner") * n) for n in range(6))
    (tmp_path / "cut.warc").write_bytes(outer + record("cut")[:-3])
    records = read_warc(
        spark, f"{mount_uri}/cut.warc", 300, allow_damage=True
    ).collect()
    assert [row.record_id for row in records] == [f"outer {n}" for n in range(6)]
    with pytest.raises(PythonException, match=f"offset {len(outer)}"):
        read_warc(spark, mount_uri).collect()
