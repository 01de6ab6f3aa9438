"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder on HDFS, an object store or a local disk, accessed through Hadoop."""

    def __init__(self, spark: SparkSession, *parts: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(*parts)
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self._spark, self._text, child)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._file_system.getContentSummary(self._path).getFileCount()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = HadoopPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        if target.exists():
            raise FileExistsError(str(target))
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a unique subfolder path. The folder is not created until the first write."""
        return ManagedFolder(self._spark, self._text, f"{prefix}-{uuid.uuid4().hex}")


class ManagedFolder(HadoopPath):
    """A folder allocated by ``new_folder`` in this run. Only this path type supports deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._file_system.deleteOnExit(self._path)
