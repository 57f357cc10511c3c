"""Directory and small-file utilities for Hadoop file systems: local, HDFS or object stores."""

import bisect
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark import SparkContext
from pyspark.sql import DataFrameWriter, SparkSession


@cache
def _java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


class Location:
    """A path or URI, with file system operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._context = spark.sparkContext

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def sibling(self, name: str) -> "Location":
        """Return the location of `name` in the same parent directory."""
        return Location(self.spark, self._path.getParent().toString() or ".") / name

    def qualified(self) -> str:
        """Return the fully qualified URI, with the file system scheme that Spark would use."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this location."""
        return self._file_system.exists(self._path)

    def find(self, pattern: str, *extra_patterns: str) -> list[str]:
        """Return the sorted relative paths matching the globs, which must have the same depth."""
        glob = (
            "{" + ",".join((pattern, *extra_patterns)) + "}"
            if extra_patterns
            else pattern
        )
        matches = self._file_system.globStatus((self / glob)._path)
        if not matches:
            return []
        # Concatenate in the JVM: fetching the paths one by one takes longer than listing them.
        paths = _java_class(self._context, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        lines = (
            _java_class(self._context, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in lines.split("\n"))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Fails if the target exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. Fails if it exists."""
        self.create_file(text.encode())

    def create_file(self, content: bytes) -> None:
        """Atomically create a small file. Fails if it exists."""
        temp_file = self.sibling(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_folder(self, writer: DataFrameWriter) -> "OwnFolder":
        """Atomically create this directory from a Spark write. Fails if it exists."""
        with staging_folder(self.sibling("_staging")) as staging:
            writer.save((staging / "rows").uri)
            return staging.release("rows", self)

    @cached_property
    def _path(self):
        return _java_class(self._context, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Location):
    """A directory created by this process, and the only location type that can be deleted."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def release(self, name: str, target: Location) -> "OwnFolder":
        """Move one of this directory's entries to its final location."""
        (self / name).move_to(target)
        return OwnFolder(self.spark, target)


@contextmanager
def staging_folder(prefix: Location) -> Iterator[OwnFolder]:
    """Yield a uniquely named staging directory and delete it, with any contents, on exit."""
    folder = OwnFolder(prefix.spark, f"{prefix}-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        folder.remove()


def find_last_sequence_number(path_for: Callable[[int], Location]) -> int:
    """Return the last number of a 1-based sequence, or 0 if it is empty.

    Uses exponential search to avoid a directory listing.
    """
    upper = 1
    while path_for(upper).exists():
        upper *= 2
    candidates = range(upper // 2 + 1, upper)
    return upper // 2 + bisect.bisect_left(
        candidates, True, key=lambda n: not path_for(n).exists()
    )
