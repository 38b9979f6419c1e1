"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system identified by its URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def locate(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    @property
    def uri(self) -> str:
        """Fully qualified path, including the scheme, in the format returned by ``glob``."""
        fs, hadoop_path = self.locate()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, hadoop_path = self.locate()
        return fs.exists(hadoop_path)

    def size(self) -> int:
        """Return the total size of all files under this path, in bytes."""
        fs, hadoop_path = self.locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        fs, hadoop_path = self.locate()
        fs.mkdirs(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        fs, hadoop_path = (self / pattern).locate()
        return self._paths(fs.globStatus(hadoop_path))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, using a single list call."""
        fs, hadoop_path = self.locate()
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
        return [path.rpartition("/")[2] for path in self._paths(statuses)]

    def _paths(self, statuses: Any) -> list[str]:
        """Convert file statuses to sorted path strings.

        The paths are concatenated in the JVM to avoid one Py4J call per path.
        """
        if not statuses:
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        array_utils = getattr(self.spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        joined_paths = array_utils.toString(paths)[1:-1]
        scheme = re.escape(joined_paths.partition("/")[0])
        return sorted(re.split(f",(?={scheme}/)", joined_paths))

    def write_text(self, name: str, text: str) -> str:
        """Write a small text file and return its path. Fail if the file already exists."""
        file = self / name
        fs, hadoop_path = file.locate()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return file.path
