"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

from ratefold.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the run ends."""
    return (
        f"{_get_run_folder(spark, _shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"
    )


class ScratchFolder:
    """A scratch subfolder that the caller can delete before the run ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "staged")

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Set a checkpoint directory if the session has none, so `DataFrame.checkpoint` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))


def _shared_folder(spark: SparkSession) -> str:
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@functools.lru_cache(maxsize=16)
def _get_run_folder(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).new_temporary_child("ratefold")
