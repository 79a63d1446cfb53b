"""File operations for tables on any file system that Spark supports."""

import re
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats `path` literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._arrays = getattr(self._gateway.jvm, "org.apache.commons.lang3.ArrayUtils")
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path
        self._system = self._path(location).getFileSystem(self._conf)

    def is_mounted(self) -> bool:
        """Return whether this is the local file system, including network mounts."""
        return self._system.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            path.rpartition("/")[2]
            for path in self._paths(self._system.listStatus(self._path(folder)))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        return self._paths(self._system.globStatus(self._path(pattern)))

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._system.open(self._path(path))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as file:
            file.write(bytearray(text.encode()))

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at `path`."""
        if not self.exists(path):
            return 0
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete `path`. Use only on paths created by this run."""
        self._system.delete(self._path(path), True)

    def claim(self, source: str, target: str) -> bool:
        """Atomically rename `source` to `target`. Return False if `target` already exists."""
        self.make_folder(target.rpartition("/")[0])
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._conf
        )
        no_overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            context.rename(self._path(source), self._path(target), no_overwrite)
        except Py4JJavaError:
            if self.exists(target) and self.exists(source):
                return False
            raise
        return True

    def _paths(self, file_statuses) -> list[str]:
        """Return the paths in a FileStatus array, fetched in bulk to avoid a JVM call per entry."""
        joined_paths = self._arrays.toString(
            self._hadoop.FileUtil.stat2Paths(file_statuses)
        )[1:-1]
        return re.split(r",(?=[\w+.-]+:/)", joined_paths) if joined_paths else []
