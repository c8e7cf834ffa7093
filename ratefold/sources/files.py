"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> str:
        """Create the folder if it doesn't exist and return its fully qualified path."""
        self._fs.mkdirs(self._path)
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names matching a glob pattern, in sorted order."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob pattern without fetching the rest from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def n_bytes(self, pattern: str) -> int:
        """Return the total size in bytes of the files matching a glob pattern."""
        return sum(
            match.getLen() for match in self._fs.globStatus(self._child(pattern)) or []
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. The file must not already exist."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary file to `name`, which must not already exist."""
        target = self._child(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"{target} was written by another job")

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._fs.makeQualified(self._child(f"{prefix}-{uuid.uuid4().hex}"))
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)
