"""File operations not covered by DataFrame readers and writers, for any file system Spark supports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self._resolve()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def folder_names(self) -> list[str]:
        file_system, path = self._resolve()
        children = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(
            child.getPath().getName() for child in children if child.isDirectory()
        )

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file. An existing file is never overwritten."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Move this file to `target`, which must not already exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise FileExistsError(target.path)

    def make_empty_folder(self) -> None:
        """Create this directory. If it already exists, it must be empty."""
        file_system, path = self._resolve()
        if file_system.exists(path) and len(file_system.listStatus(path)):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create this directory, which must not already exist, and mark it for deletion on application exit.

        Returns a cleanup function that deletes it early.
        """
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

        def cleanup() -> None:
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)

        return cleanup
