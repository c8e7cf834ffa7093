"""Manage the named output tables of a job, reusing completed ones when the job restarts."""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.session import run_concurrently
from ratefold.sources.scratch import new_scratch_path
from ratefold.sources.stored import StoredTable

Builder = Callable[[], DataFrame]


@dataclass(frozen=True)
class Outputs:
    """A job's output directory. Tables written with the same input `fingerprint` are reused.

    Without a fingerprint, every table is rebuilt and overwritten.
    """

    spark: SparkSession
    folder: str
    fingerprint: str | None = None

    @classmethod
    def resumable(
        cls, spark: SparkSession, folder: str, *input_paths: str
    ) -> "Outputs":
        return cls(
            spark,
            folder,
            " ".join(_compute_fingerprint(spark, path) for path in input_paths),
        )

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Outputs":
        """Return outputs in `folder`, defaulting to a new scratch directory scoped to this run."""
        return cls(spark, folder or new_scratch_path(spark, "outputs"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(name))

    def is_finished(self, name: str) -> bool:
        stored_fingerprint = self.table(name).properties.get("fingerprint")
        return self.fingerprint is not None and stored_fingerprint == self.fingerprint

    def write(
        self, name: str, build: Builder, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored table, calling `build` to write it only if it cannot be reused."""
        if self.is_finished(name):
            return self.table(name).read()
        return self.table(name).replace(
            build(), partition_by, fingerprint=self.fingerprint
        )

    def write_all(self, builders: Mapping[str, Builder]) -> dict[str, DataFrame]:
        """Run `write` concurrently for several independent tables."""
        jobs = [
            functools.partial(self.write, name, build)
            for name, build in builders.items()
        ]
        return dict(zip(builders, run_concurrently(self.spark, jobs)))


def _compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading them."""
    files = spark.read.format("binaryFile").load(path)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files.agg(F.count("*"), digest).first())
