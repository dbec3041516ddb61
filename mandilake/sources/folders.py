"""Hadoop FileSystem wrappers for operations that PySpark does not expose, on any storage the cluster can access."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def canonical(self) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def last_match(self) -> str | None:
        """Expand this path as a glob and return the lexicographically last match, or None if nothing matches."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def matches(self) -> list[str]:
        """Expand this path as a glob and return all matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def head(self, size: int) -> bytes:
        """Read the first ``size`` bytes of the file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readNBytes(size))

    def read_text(self) -> str:
        """Read a small UTF-8 text file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, text: str) -> bool:
        """Create a small text file atomically. Return False if the path already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        return not self._files.exists(self._path) and self._files.rename(
            temp_path, self._path
        )


class UniqueFolder(SharedPath):
    """A uniquely named directory under ``parent``. Exclusive ownership makes it the only path type safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class TemporaryFolder(UniqueFolder):
    """A new directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "mandilake-")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
