"""File and directory utilities that use the same Hadoop file system as Spark."""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Metadata operations on the file system that holds ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._glob_filter = jvm.org.apache.hadoop.fs.GlobFilter
        self._paths_of = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        self._as_sequence = jvm.scala.Predef.genericWrapArray
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def sizes(self, directory: str, pattern: str) -> list[int]:
        """Return the size in bytes of each file in a directory that matches a glob pattern."""
        statuses = self._fs.listStatus(
            self._path(directory), self._glob_filter(pattern)
        )
        return [status.getLen() for status in statuses]

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        paths = self._paths_of(self._fs.listStatus(self._path(directory)))
        # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
        listing = self._as_sequence(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist, but its parent must."""
        destination = self._path(target)
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def write_json(self, path: str, value: Any) -> None:
        """Create a small JSON file atomically."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path))) as stream:
            stream.write(json.dumps(value).encode())
        self.move(temp_path, path)

    def read_json(self, path: str) -> Any:
        with closing(self._fs.open(self._path(path))) as stream:
            return json.loads(stream.readAllBytes())

    @contextmanager
    def own_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a temporary directory and delete it if the block succeeds.

        The directory is kept on failure because recovery may need its contents.
        """
        temp_dir = f"{parent_dir}/{uuid4().hex}"
        self.make_folder(temp_dir)
        yield temp_dir
        self._fs.delete(self._path(temp_dir), True)
