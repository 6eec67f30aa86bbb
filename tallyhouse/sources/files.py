"""Folder listing, renames and small metadata files on any file system that Spark can read and write."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from typing import Self

from pyspark.sql import SparkSession

from tallyhouse.session import get_shared_folder


class Folder:
    """A folder accessed through Hadoop's ``FileSystem`` API. Used only for metadata, never for row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._to_path(self.path))

    def files(self, pattern: str = "*") -> dict[str, int]:
        """Return the sizes of the non-hidden files that match a glob, keyed by path relative to this folder."""
        sizes = {}
        for status in (
            self._fs.globStatus(self._to_path(f"{self.path}/{pattern}")) or ()
        ):
            name = status.getPath().toString().removeprefix(f"{self.path}/")
            if not name.rpartition("/")[2].startswith(("_", ".")) and status.isFile():
                sizes[name] = status.getLen()
        return sizes

    def subfolders(self, pattern: str) -> list[str]:
        """Return the sorted names of the immediate subfolders that match a glob."""
        entries = self._fs.globStatus(self._to_path(f"{self.path}/{pattern}")) or ()
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._inside(name))

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._to_path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.take_in(temp_path, name):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def take_in(self, source: str, name: str) -> bool:
        """Move a file or folder on the same file system to ``name``, unless that exists. Return whether it moved."""
        if self.holds(name):
            return False
        if "/" in name:
            self._fs.mkdirs(self._inside(name).getParent())
        if not self._fs.rename(self._to_path(source), self._inside(name)):
            raise OSError(f"could not move {source} to {self.path}/{name}")
        return True

    def _inside(self, name: str):
        return self._to_path(f"{self.path}/{name}")


class WrittenFileRegistry:
    """Tracks the files written by this process. These are the only stored files that the library ever deletes."""

    def __init__(self) -> None:
        self._folders: dict[str, Folder] = {}

    def add(self, folder: Folder, pattern: str) -> dict[str, int]:
        """Register new files and return their sizes by full path. The glob ``pattern`` must contain a unique name."""
        sizes = {
            f"{folder.path}/{name}": size
            for name, size in folder.files(pattern).items()
        }
        self._folders.update(dict.fromkeys(sizes, folder))
        return sizes

    def remove_among(self, paths: Collection[str]) -> list[str]:
        """Delete the registered files in ``paths`` and return the remaining paths."""
        registered_paths = self._folders.keys() & paths
        for path in registered_paths:
            folder = self._folders.pop(path)
            folder._fs.delete(folder._to_path(path), False)
        return sorted(set(paths) - registered_paths)


written_file_registry = WrittenFileRegistry()


class ScratchFolder(Folder):
    """A uniquely named temporary folder for one step's intermediate files, deleted when the ``with`` block exits.

    It is located under ``parent``, which defaults to the shared folder.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark, f"{parent or get_shared_folder(spark)}/_scratch-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._to_path(self.path), True)
