"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(content)


class TemporaryFolder(HadoopPath):
    """A new folder that is deleted on application exit unless removed earlier. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
