"""Small-file operations on any Hadoop-compatible file system accessible to the Spark session."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Directory:
    """A directory accessed with the same Hadoop configuration and credentials as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self.spark = spark
        root = self._path_type(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def locate(self, rel_path: str) -> str:
        """Return the fully qualified URI of a path relative to this directory."""
        return f"{self.uri}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(rel_path))

    def names(self, rel_path: str) -> list[str]:
        """Return a subdirectory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists(rel_path):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(rel_path))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read(self, rel_path: str) -> bytes:
        """Read the entire contents of a small file."""
        stream = self._fs.open(self._path(rel_path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, rel_path: str, content: bytes) -> bool:
        """Create a file atomically. Return False if the path already exists."""
        target = self._path(rel_path)
        temp_path = self._path_type(target.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.exists(target) and self._fs.rename(temp_path, target):
            return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(target):
            raise OSError(f"could not create {self.locate(rel_path)}")
        return False

    def put(self, source: str, rel_path: str) -> None:
        """Move a file on the same file system to `rel_path`, overwriting any existing file."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        target = self._path(rel_path)
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        self._fs.mkdirs(target.getParent())
        file_context = hadoop.FileContext.getFileContext(
            target.toUri(), self._fs.getConf()
        )
        file_context.rename(self._path_type(source), target, options)

    def _path(self, rel_path: str) -> JavaObject:
        return self._path_type(self.locate(rel_path))


class TemporaryDirectory(Directory):
    """A new, uniquely named directory that is deleted no later than application exit.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/forgesight-{uuid4().hex}")
        self._created = self._path_type(self.uri)
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def __enter__(self) -> TemporaryDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Recursively delete the directory that this object created."""
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)
