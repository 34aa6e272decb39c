"""Folders and small metadata files on any file system accessible to the Spark session."""

import json
import uuid
from functools import cached_property
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def plain_location(uri: str) -> str:
    """Normalize a URI reported by Spark to ``scheme://host/path`` without percent-encoding."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class Folder:
    """A folder accessed via Hadoop's FileSystem, with the session's credentials and URI schemes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _as_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._as_path(self.path).getFileSystem(hadoop_conf)

    @cached_property
    def location(self) -> str:
        """The fully qualified path, independent of the process and working directory."""
        qualified = self._system.makeQualified(self._as_path(self.path))
        return plain_location(qualified.toUri().toString())

    def child(self, name: str) -> str:
        """Return a child path, guarding against path traversal in registry-supplied names."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} can't be used as a file or folder name")
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """List non-hidden entries. A missing folder is treated as empty; other errors propagate."""
        folder = self._as_path(self.path)
        if not self._system.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        return self._system.exists(self._as_path(self.child(name)))

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._as_path(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write a new JSON file. An existing file is never overwritten."""
        temp_path = self._as_path(self.child(f".{uuid.uuid4().hex}.draft"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._as_path(self.child(name))
        ):
            raise FileExistsError(f"{self.child(name)} was written by another run")


class RunOwnedFolder(Folder):
    """A uniquely named folder owned by this run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, Folder(spark, parent).child(self.name))

    def discard(self) -> None:
        self._system.delete(self._as_path(self.path), True)


class NumberedFiles:
    """An append-only sequence of JSON files, numbered consecutively from 1."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def last_number(self) -> int:
        """Return the highest file number, or 0 if none. Binary search avoids listing every file."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        if not low and self._folder.names():
            raise FileNotFoundError(
                f"{self._folder.child(self._name(1))} has gone missing"
            )
        return low

    def read(self, number: int) -> Any:
        return self._folder.read_json(self._name(number))

    def publish(self, number: int, content: Any) -> None:
        self._folder.publish_json(self._name(number), content)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
