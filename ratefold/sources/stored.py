"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new subfolder and is then committed by a small, numbered manifest. Readers use
the latest manifest, so they never see a partial write. Manifest size does not grow with the number
of writes. Nothing is overwritten or deleted: `unused_folders` lists what a cleanup job may remove.
Concurrent writers to the same table are not supported.
"""

import functools
import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratefold.operators.lookup import join_null_safe
from ratefold.operators.materialize import cached, materialize_with_metrics
from ratefold.sources.files import Folder

BUCKETS_SETTING = "spark.ratefold.keyBuckets"
DEFAULT_BUCKETS = 16

BUCKET = "key_bucket"
VERSION = "_version"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 means the table has not been written yet.

    An unkeyed table consists of the `folder` of every version from `first_version` onward. So does
    a change log, which has `keys`. A bucketed table also has `buckets`, which maps each bucket to
    the single folder that holds it, or to None if the bucket is empty.
    """

    version: int = 0
    folder: str = ""
    n_written: int = 0
    first_version: int = 1
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    buckets: list[str | None] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned table with atomic replace and append. It can read any stored table layout.

    Extra keyword arguments to a write are committed with the data and exposed as `properties`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests = Folder(spark, f"{path}/_manifests")
        self._newest_seen: int | None = None

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for `version` (default: latest)."""
        version = version or self._newest_version()
        if not version:
            return Manifest()
        record = json.loads(self._manifests.read_text(_manifest_name(version)))
        if record.pop("layers", None):
            raise ValueError(
                f"{self.path} has the former layered format and must be built anew"
            )
        return Manifest(**record)

    def exists(self) -> bool:
        return self._newest_version() > 0

    @property
    def properties(self) -> dict[str, Any]:
        return self.manifest().properties

    def data_folders(self, version: int | None = None) -> list[str]:
        """List the Parquet folders that make up `version` (default: latest)."""
        manifest = self.manifest(version)
        if manifest.buckets:
            names = sorted(set(filter(None, manifest.buckets)))
        else:
            versions = range(manifest.first_version, manifest.version + 1)
            names = [self.manifest(v).folder for v in versions]
        return [f"{self.path}/{name}" for name in names]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of `version` (default: latest). Later writes don't affect it."""
        manifest = self.manifest(version)
        if manifest.version == 0:
            raise FileNotFoundError(f"No finished table at {self.path}")
        if manifest.buckets:
            return self._read_buckets(manifest, range(len(manifest.buckets)))
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        paths = self.data_folders(manifest.version)
        if manifest.partition_by:
            return functools.reduce(DataFrame.unionByName, map(reader.parquet, paths))
        rows = reader.parquet(*paths)
        if manifest.keys and len(paths) > 1:
            value_columns = rows.drop(*manifest.keys).columns
            latest_values = (
                F.max_by(name, VERSION).alias(name) for name in value_columns
            )
            rows = (
                rows.groupBy(*manifest.keys).agg(*latest_values).select(*rows.columns)
            )
        return rows.drop(VERSION) if manifest.keys else rows

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **properties: Any
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return the new snapshot."""
        version = self._newest_version()
        base = Manifest(
            version, first_version=version + 1, partition_by=list(partition_by)
        )
        return self.read(self._publish(self._write(rows, base, properties)))

    def append(self, rows: DataFrame, **properties: Any) -> None:
        manifest = self.manifest()
        if manifest.keys:
            raise ValueError(f"{self.path} has keys, so rows must be upserted")
        self._publish(self._write(rows, manifest, properties))

    def compact(self) -> None:
        """Rewrite the table into a single folder for faster reads, keeping its partitioning."""
        manifest = self.manifest()
        self.replace(self.read(), manifest.partition_by, **manifest.properties)

    def unused_folders(self) -> list[str]:
        """What only older versions, and writes that never finished, have left behind."""
        latest_version = self._newest_version()
        used = set(self.data_folders(latest_version))
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names("v[0-9]*-*")
            if f"{self.path}/{name}" not in used
            and int(name[1:].split("-")[0]) <= latest_version
        ]

    def _newest_version(self) -> int:
        """Return the latest version, listing manifests once and then probing for newer ones."""
        if self._newest_seen is None:
            name = self._manifests.last_name("*.json") or "0"
            self._newest_seen = int(name.removesuffix(".json"))
        while self._manifests.has(_manifest_name(self._newest_seen + 1)):
            self._newest_seen += 1
        return self._newest_seen

    def _write(
        self, rows: DataFrame, base: Manifest, properties: dict[str, Any]
    ) -> Manifest:
        """Write `rows` to a new folder and return an uncommitted manifest adding it to `base`."""
        folder = f"v{base.version + 1}-{uuid.uuid4().hex[:12]}"

        def write_parquet(df: DataFrame) -> DataFrame:
            partition_columns = [BUCKET] if base.buckets else base.partition_by
            df.write.partitionBy(*partition_columns).parquet(f"{self.path}/{folder}")
            return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

        output_df = rows
        if base.buckets:
            output_df = rows.withColumn(BUCKET, _bucket_expr(base)).hint(
                "rebalance", BUCKET
            )
        n_written = materialize_with_metrics(output_df, write_parquet).n_rows
        written_buckets = set(
            Folder(self.spark, f"{self.path}/{folder}").names(f"{BUCKET}=*")
        )
        return replace(
            base,
            version=base.version + 1,
            folder=folder,
            n_written=n_written,
            schema=rows.schema.jsonValue(),
            buckets=[
                folder if f"{BUCKET}={bucket}" in written_buckets else previous_folder
                for bucket, previous_folder in enumerate(base.buckets)
            ],
            properties=base.properties | properties,
        )

    def _publish(self, manifest: Manifest) -> int:
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        return manifest.version

    def _read_buckets(self, manifest: Manifest, buckets: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        folders = manifest.buckets
        paths = [
            f"{self.path}/{folders[b]}/{BUCKET}={b}" for b in buckets if folders[b]
        ]
        if not paths:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*nulls)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable(StoredTable):
    """A copy-on-write table with one row per key, hash-partitioned into `n_buckets` buckets.

    An upsert rewrites the affected buckets to a new folder; the others are neither read nor
    rewritten. This suits small tables and read-heavy tables with infrequent merges. The bucket
    count is fixed when the table is first written or replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        n_buckets: int | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._n_buckets = n_buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **properties: Any
    ) -> DataFrame:
        if partition_by:
            raise ValueError("A keyed table is partitioned by its keys")
        base = Manifest(
            self._newest_version(), keys=self.keys, buckets=[None] * self._n_buckets
        )
        return self.read(self._publish(self._write(rows, base, properties)))

    def upsert(self, changes: DataFrame, **properties: Any) -> None:
        """Update or insert rows. `changes` must have at most one row per key."""
        if not self.exists():
            self.replace(changes, **properties)
            return
        with cached(changes) as batch:
            existing = self.read_buckets_of(batch.rows)
            changed_keys = batch.rows.select(*self.keys)
            unchanged = join_null_safe(existing, changed_keys, self.keys, "left_anti")
            merged = batch.rows.unionByName(unchanged)
            self._publish(self._write(merged, self.manifest(), properties))

    def append(self, rows: DataFrame, **properties: Any) -> None:
        self.upsert(rows, **properties)

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `rows` hash to."""
        manifest = self.manifest()
        buckets = rows.select(_bucket_expr(manifest)).distinct().collect()
        return self._read_buckets(manifest, (bucket for (bucket,) in buckets))


class ChangeLog(StoredTable):
    """A merge-on-read table with one row per key, stored as a log of upserted rows.

    An upsert writes only the changed rows and reads no existing data, which suits streaming
    micro-batches. Until the next `compact`, reads use one aggregation to get each key's latest row.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **properties: Any
    ) -> DataFrame:
        if partition_by:
            raise ValueError("A log of changes is partitioned by its writes")
        version = self._newest_version()
        return self.read(
            self._log(rows, Manifest(version, first_version=version + 1), properties)
        )

    def upsert(self, changes: DataFrame, **properties: Any) -> None:
        """Update or insert rows. `changes` must have at most one row per key."""
        base = self.manifest()
        if base.version and (base.buckets or base.keys != self.keys):
            raise ValueError(f"{self.path} is no log of changes by {self.keys}")
        self._log(changes, base, properties)

    def append(self, rows: DataFrame, **properties: Any) -> None:
        self.upsert(rows, **properties)

    def _log(self, rows: DataFrame, base: Manifest, properties: dict[str, Any]) -> int:
        versioned_df = rows.withColumn(VERSION, F.lit(base.version + 1))
        return self._publish(
            self._write(versioned_df, replace(base, keys=self.keys), properties)
        )


def _bucket_expr(manifest: Manifest) -> Column:
    return F.pmod(F.xxhash64(*manifest.keys), F.lit(len(manifest.buckets)))


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
