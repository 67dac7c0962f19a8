"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(raw_path)
        self.path: str = self._path.toString()

    def child(self, name: str) -> Folder:
        """Return the subfolder called ``name``."""
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, if any, without fetching the rest from the JVM."""
        matches = self._files.globStatus(self._hadoop_path(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a string listing the path, size and modification time of every file in or under the named entries."""
        pending = list(
            self._files.globStatus(
                self._hadoop_path(self._path, f"{{{','.join(names)}}}")
            )
            or ()
        )
        lines = []
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._files.listStatus(status.getPath())
            else:
                lines.append(
                    f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
                )
        return "\n".join(sorted(lines))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it.

        Raises:
            FileExistsError: the target already exists. The existing file is left unchanged.
        """
        temp_path = self._hadoop_path(self._path, f"_pending-{uuid4().hex}")
        target_path = self._hadoop_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted when its ``with`` block exits or, at the latest, on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder immediately. DataFrames that were read from it can no longer be computed."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
