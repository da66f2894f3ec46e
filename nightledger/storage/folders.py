"""Folder operations on any Hadoop filesystem that Spark is configured to access."""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import SparkSession

# Folders created by this run. Only these and their contents may be deleted.
_CREATED_IN_THIS_RUN: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder that may not exist yet. Its methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(f"{self.uri}/{name}"))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a Hadoop glob, fetched from the JVM as a single string."""
        statuses = self._files.globStatus(
            self._path_of(f"{escape_glob(self.uri)}/{pattern}")
        )
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        serialized_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{serialized_paths[1:-1]}".split(f",{self.uri}/")[1:])

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(
            self._path_of(f"{self.uri}/{name}")
        ).getLength()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._path_of(f"{self.uri}/{name}"), self._path_of(f"{self.uri}/{new_name}")
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.uri}")

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._path_of(f"{self.uri}/{name}"))

    def make_own(self, name: str) -> None:
        """Create a new folder and register it so that this run can delete it with :meth:`remove_own`."""
        if self.has(name):
            raise FileExistsError(f"{self.uri}/{name}")
        self.make(name)
        _CREATED_IN_THIS_RUN.add(f"{self.uri}/{name}")

    def remove_own(self, name: str) -> bool:
        """Delete a folder only if this run created it or one of its ancestors. Return whether it was deleted."""
        target_uri = f"{self.uri}/{name}"
        if _CREATED_IN_THIS_RUN.isdisjoint(
            accumulate(target_uri.split("/"), "{}/{}".format)
        ):
            return False
        _CREATED_IN_THIS_RUN.discard(target_uri)
        return self._files.delete(self._path_of(target_uri), True)
