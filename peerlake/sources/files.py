"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of this folder's entries that match a glob pattern."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(status.getPath().getName() for status in matches)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when the file or the folder's files are rewritten."""
        return f"{self}:{self.size()}:{self._fs.getFileStatus(self._path).getModificationTime()}"

    def move_to(self, path: str) -> None:
        """Move the file or folder to `path`, which must not exist."""
        destination = Location(self._spark, path)
        self._fs.mkdirs(destination._path.getParent())
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise FileExistsError(str(destination))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))


@contextmanager
def replacing_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging folder that replaces `<parent>/<name>` if the block succeeds.

    Readers of that path never see partial output. The previous output is archived under
    `<parent>/_superseded`, and incomplete staging folders remain under `<parent>/_drafts`.
    """
    target = Location(spark, f"{parent}/{name}")
    unique_name = f"{name}-{uuid.uuid4().hex[:12]}"
    if Location(spark, f"{parent}/_versions").exists():
        raise FileExistsError(
            f"{parent} is a store; give this output a folder of its own"
        )
    staging = Location(spark, f"{parent}/_drafts/{unique_name}")
    yield str(staging)
    if target.exists():
        target.move_to(f"{parent}/_superseded/{unique_name}")
    staging.move_to(str(target))


class TemporaryFolder(Location):
    """A context manager for a uniquely named folder under `parent` that is deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def __enter__(self) -> str:
        return str(self)

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._path, True)
