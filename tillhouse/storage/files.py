"""Utilities for small metadata files on any file system Spark uses: HDFS, object store or local.

PySpark has no file system API, so all calls to Hadoop's JVM client are isolated in this module.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A fully qualified file or directory URI. `location / name` returns a child path."""

    path: str
    _file_system: JavaObject

    @staticmethod
    def of(spark: SparkSession, path: str) -> Location:
        """Resolve a path as Spark's readers and writers would."""
        hadoop_path = _hadoop_path(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return Location(file_system.makeQualified(hadoop_path).toString(), file_system)

    def __truediv__(self, name: str) -> Location:
        return Location(f"{self.path}/{name}", self._file_system)

    def exists(self) -> bool:
        return self._file_system.exists(_hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(_hadoop_path(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(_hadoop_path(self.path)).getLength()

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds, according to the file system's clock."""
        return (
            self._file_system.getFileStatus(
                _hadoop_path(self.path)
            ).getModificationTime()
            / 1000
        )

    def read_text(self) -> str:
        stream = self._file_system.open(_hadoop_path(self.path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(_hadoop_path(self.path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`. The target must not exist, but its parent must."""
        if not self._file_system.rename(
            _hadoop_path(self.path), _hadoop_path(target.path)
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_into(self, target: Location) -> None:
        """Merge this directory's files and partition directories into `target`.

        Existing target files are never overwritten. Each file is always in either the source or
        the target, so an interrupted move can be completed by retrying it.
        """
        if self.exists() and not target.exists():
            self._file_system.mkdirs(_hadoop_path(target.path).getParent())
            self.move_to(target)
            return
        self._file_system.mkdirs(_hadoop_path(target.path))
        existing_names = set(target.names())
        for name in self.names():
            if name not in existing_names:
                (self / name).move_to(target / name)
            elif "=" in name:
                (self / name).move_into(target / name)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subdirectory with the given prefix."""
        path = f"{self.path}/{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(_hadoop_path(path))
        return OwnedFolder(path, self._file_system)


class OwnedFolder(Location):
    """A directory created by `new_folder` in this run. Only these paths support deletion."""

    def remove(self) -> None:
        self._file_system.delete(_hadoop_path(self.path), True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(_hadoop_path(self.path))


def _hadoop_path(path: str) -> JavaObject:
    return _java_class("org.apache.hadoop.fs.Path")(path)


@cache
def _java_class(class_name: str) -> JavaClass:
    return getattr(SparkContext._jvm, class_name)
