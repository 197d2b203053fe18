"""File operations not covered by Spark's readers and writers, for any Hadoop file system."""

import copy
from contextlib import AbstractContextManager, closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(path)
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._hadoop_path(self._path, name)
        return child

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        parent = copy.copy(self)
        parent._path = self._path.getParent()
        return parent

    def size(self) -> int:
        """Return the total size in bytes of all files at this path, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._files.create(self._path).close()

    def created(self) -> AbstractContextManager:
        """Create a file and return a context manager for its binary output stream."""
        return closing(self._files.create(self._path))

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Intended for small files."""
        with self.created() as stream:
            stream.write(content)

    def read(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def names(self, hidden: bool = False) -> list[str]:
        """Return sorted entry names, including those Spark ignores only if ``hidden`` is set."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on a directory the caller just wrote."""
        self._files.delete(self._path, True)
