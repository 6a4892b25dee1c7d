"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

GLOB_CHARACTERS = re.compile(r"[\\{}\[\]*?]")


class StorageUsage(NamedTuple):
    """File count and total size of a directory, including subdirectories."""

    files: int
    bytes: int


class StoragePath:
    """A path on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> StoragePath:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot name a folder inside {self}.")
        return StoragePath(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.location.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        parent_dir, separator, _ = self.location.rpartition("/")
        return StoragePath(self.spark, parent_dir if separator else ".")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return GLOB_CHARACTERS.sub(r"\\\g<0>", self.location)

    def absolute(self) -> StoragePath:
        """Return the fully qualified path with its scheme, as in Spark's file listings."""
        qualified = self._file_system.makeQualified(self._hadoop_path)
        return StoragePath(self.spark, qualified.toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> Iterator[str]:
        """Iterate over the names of direct children. Empty if the directory does not exist."""
        return (entry.getPath().getName() for entry in self._entries())

    def folders(self) -> list[StoragePath]:
        """List the immediate subdirectories, sorted by name."""
        names = (
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )
        return [self / name for name in sorted(names)]

    def usage(self) -> StorageUsage:
        """Return the file count and total size, or zeros if the directory does not exist."""
        if not self.exists():
            return StorageUsage(0, 0)
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not move {self} to {target}.")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories created by the current run."""
        if not self._file_system.delete(self._hadoop_path, True):
            raise OSError(f"Could not remove {self}.")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file by writing and renaming a temporary file."""
        temp_path = self.parent / f"{self.name}.draft"
        temp_path.write_text(text)
        temp_path.move_to(self)

    def _entries(self):
        return self._file_system.listStatus(self._hadoop_path) if self.exists() else []

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
