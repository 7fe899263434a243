"""Directory operations for any Hadoop-compatible file system."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory that may not exist yet. Names are relative to it, and no method deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains ``name``."""
        return self._files.exists(self._child(name))

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``OSError`` if ``new_name`` exists or the rename fails."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.uri}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, name: str) -> JavaObject:
        return self._path_type(self._path, name)


def first_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path that matches a glob, including hidden paths, or None."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return matches[0].getPath().toString() if matches else None
