"""File utilities for any file system that Spark is configured to use."""

import uuid
from functools import cache
from typing import Self

import pyarrow.fs
from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession

from halfspace.functions.shipping import runs_on_executors


@runs_on_executors
def resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a :meth:`HadoopPath.uri` to a PyArrow file system and path, for use on executors."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@cache
def _get_hadoop_path_class(jvm: JVMView) -> JavaClass:
    return getattr(jvm, "org.apache.hadoop.fs.Path")


class HadoopPath:
    """A local or remote path, resolved the same way as in Spark's built-in readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = _get_hadoop_path_class(spark._jvm)
        self._path = self._new_path(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self.uri()}")

    def move_to(self, target: Self) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"{self.uri()} cannot be moved to {target.uri()}")

    def remove_at_exit(self) -> None:
        """Delete this directory on JVM shutdown. Use only for directories created by the current run."""
        self._file_system.deleteOnExit(self._path)
