"""Utilities for small metadata files on any file system that Spark supports."""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any, BinaryIO

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder, skipping those Spark ignores."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def uri_path(self) -> str:
        """Return the folder's absolute path, percent-encoded as in Spark's file metadata."""
        return self._fs.makeQualified(self._child("")).toUri().getRawPath()

    def qualified_path(self) -> str:
        """Return the folder's absolute path with its scheme and authority."""
        return self._fs.makeQualified(self._child("")).toString()

    def parent_and_name(self) -> tuple[Folder, str]:
        parent, _, name = self.qualified_path().rpartition("/")
        return Folder(self._spark, parent), name

    def modified_at(self, name: str) -> datetime:
        epoch_millis = self._fs.getFileStatus(self._child(name)).getModificationTime()
        return datetime.fromtimestamp(epoch_millis / 1000, timezone.utc)

    def open(self, name: str) -> BinaryIO:
        """Open a file for a few small random-access reads. Leave full reads to the executors."""
        length = self._fs.getFileStatus(self._child(name)).getLen()
        return _SeekableStream(self._fs.open(self._child(name)), length)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        pending_name = new_pending_name()
        stream = self._fs.create(self._child(pending_name), False)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()
        self.reveal(pending_name, name)

    def reveal(self, pending_name: str, name: str) -> None:
        """Commit a completed, hidden entry by renaming it. Fail if the target already exists."""
        if self.exists(name) or not self._fs.rename(
            self._child(pending_name), self._child(name)
        ):
            raise FileExistsError(
                f"could not publish {self.path}/{name}: the name is taken"
            )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class _SeekableStream(io.BufferedIOBase):
    def __init__(self, stream, length: int) -> None:
        self._stream = stream
        self._length = length
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._length)[whence]
        if position < 0:
            raise OSError("can't seek before the start of a file")
        self._position = position
        return position

    def read(self, size: int | None = -1) -> bytes:
        remaining = max(self._length - self._position, 0)
        size = remaining if size is None or size < 0 else min(size, remaining)
        if not size:
            return b""
        self._stream.seek(self._position)
        self._position += size
        return bytes(self._stream.readNBytes(size))

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a temporary folder that is deleted on exit. Fail if the path already exists."""
    folder = Folder(spark, path)
    if folder.exists() or not folder._fs.mkdirs(folder._child("")):
        raise FileExistsError(f"could not make {path} as a new folder")
    try:
        yield folder.path
    finally:
        folder._fs.delete(folder._child(""), True)


def new_pending_name() -> str:
    """Return a unique temporary name that Spark's readers and :meth:`Folder.names` skip."""
    return f"_pending-{uuid.uuid4().hex}"
