"""Hadoop file system helpers for the few small operations that Spark has no API for."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def beside(self, label: str) -> "Location":
        """Return a unique sibling location named ``<name>.<label>-<random id>``."""
        return Location(self.spark, f"{self}.{label}-{uuid.uuid4().hex[:12]}")

    def uri(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def files(self) -> dict[str, int]:
        """Recursively list the URI and size of every file at this path or glob, including hidden files."""
        sizes = {}
        stack = list(self._files.globStatus(self._path) or ())
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack.extend(self._files.listStatus(status.getPath()))
            else:
                sizes[status.getPath().toString()] = status.getLen()
        return sizes

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_file = self.beside("writing")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary output directory that replaces ``path`` once the write succeeds.

    An interrupted write leaves ``path`` unchanged, and a job may read the path that it is
    replacing. Nothing is deleted: the previous output is retained as ``<path>.replaced-<id>``.
    """
    target = Location(spark, path)
    temp_dir = target.beside("writing")
    yield str(temp_dir)
    complete_pending_replace(spark, path)
    if target.exists():
        temp_dir.rename(_staging_location(target))
        complete_pending_replace(spark, path)
    else:
        temp_dir.rename(target)


def complete_pending_replace(spark: SparkSession, path: str) -> None:
    """Promote any staged output to ``path``, for example to recover from a crash between the two renames."""
    target = Location(spark, path)
    if _staging_location(target).exists():
        if target.exists():
            target.rename(target.beside("replaced"))
        _staging_location(target).rename(target)


def _staging_location(target: Location) -> Location:
    return Location(target.spark, f"{target}.stowline-next")
