"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system (HDFS, object store or local disk)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._self = self._to_path(path)
        self._fs = self._self.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._self).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a URI, for non-Hadoop libraries."""
        return self._fs.makeQualified(self._self).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Check whether the named file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern, in alphabetical order."""
        matches = self._fs.globStatus(self._child(pattern)) or ()
        return [status.getPath().getName() for status in matches]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _child(self, name: str):
        return self._to_path(self._self, name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/billwright-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._self)
        self._fs.deleteOnExit(self._self)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.cancelDeleteOnExit(self._self)
        self._fs.delete(self._self, True)
