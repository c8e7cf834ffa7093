"""Atomic commits for a directory of WARC files, on any file system that Spark supports.

Each write attempt uses its own subdirectory, and a commit marker written last identifies the
successful one. An interrupted attempt is therefore never read and never conflicts with a retry.
"""

import functools
import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ratefold.session import run_concurrently
from ratefold.sources.files import Folder

ARCHIVE_FILES = "*.{warc,warc.gz}"
COMMIT_MARKER = "_COMPLETE.json"
ATTEMPT_PREFIX = "warc-files-"
# Output of Spark's text writer in an attempt directory, before the files are renamed.
PART_FILES = "part-*-c[0-9]*.txt"
UNCOMMITTED_FILES = f"{{{ATTEMPT_PREFIX}*,{PART_FILES},_temporary}}"


@dataclass(frozen=True)
class ArchiveManifest:
    """The subdirectory of a committed archive, with its file count and size at commit time."""

    folder: str
    n_files: int
    n_bytes: int


def write_archive(
    records: DataFrame,
    path: str,
    line_sep: bytes,
    suffix: str,
    max_records_per_file: int,
) -> ArchiveManifest:
    """Write each row's bytes, followed by the ASCII `line_sep`, using Spark's text writer."""
    spark = records.sparkSession
    attempt_dir = f"{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
    folder = Folder(spark, f"{path}/{attempt_dir}")
    writer = records.select(records[0].cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(folder.create(), compression="none", lineSep=line_sep.decode("ascii"))

    part_files = folder.names(PART_FILES)
    final_names = (f"part-{index:05d}{suffix}" for index in range(len(part_files)))
    renames = zip(part_files, final_names, strict=True)
    run_concurrently(
        spark, (functools.partial(folder.publish, *rename) for rename in renames)
    )
    manifest = _build_manifest(spark, path, attempt_dir)
    Folder(spark, path).publish_text(COMMIT_MARKER, json.dumps(asdict(manifest)))
    return manifest


def require_no_archive(spark: SparkSession, path: str) -> None:
    folder = Folder(spark, path)
    if folder.has(COMMIT_MARKER) or folder.last_name(ARCHIVE_FILES):
        raise FileExistsError(f"{path} already holds an archive")


def resolve_archive_path(spark: SparkSession, path: str, allow_damage: bool) -> str:
    """Return the archive's data directory, which is `path` itself if another tool wrote it."""
    folder = Folder(spark, path)
    if not folder.has(COMMIT_MARKER):
        if folder.last_name(UNCOMMITTED_FILES):
            raise FileNotFoundError(f"The archive at {path} was never finished")
        return path
    expected = ArchiveManifest(**json.loads(folder.read_text(COMMIT_MARKER)))
    if (
        not allow_damage
        and (actual := _build_manifest(spark, path, expected.folder)) != expected
    ):
        raise ValueError(
            f"The archive at {path} was finished as {expected}, but is now {actual}"
        )
    return f"{path}/{expected.folder}"


def _build_manifest(spark: SparkSession, path: str, subdir: str) -> ArchiveManifest:
    folder = Folder(spark, f"{path}/{subdir}")
    return ArchiveManifest(
        subdir, len(folder.names(ARCHIVE_FILES)), folder.n_bytes(ARCHIVE_FILES)
    )
