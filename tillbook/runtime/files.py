"""Path utilities for any file system Spark is configured to use (HDFS, object store, local disk)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from tillbook.errors import TableExistsError


@dataclass(frozen=True)
class SharedPath:
    """A file or folder accessible from every node in the cluster."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, including scheme and authority, which resolves identically on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._entries()]

    def entry_count(self) -> int:
        return len(self._file_system.listStatus(self._path)) if self.exists() else 0

    def matching_files(self) -> Iterator[str]:
        """Expand the path as a glob and yield each file's URI, recursing into matching folders."""
        pending = list(self._file_system.globStatus(self._path) or [])
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending.extend(self._file_system.listStatus(status.getPath()))
            else:
                yield status.getPath().toUri().toString()

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._entries()
        }

    def _entries(self) -> list:
        return list(self._file_system.listStatus(self._path)) if self.exists() else []

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file, creating any missing parent folders."""
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(content)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remove(self) -> None:
        """Delete the path recursively. Use only for lock files and staging folders created by this run."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the Spark application exits."""
        self._file_system.deleteOnExit(self._path)


def validate_overwrite_path(spark: SparkSession, folder: str) -> str:
    """Check that overwriting ``folder`` would only replace previous Spark output, and return the path.

    Spark's overwrite mode clears its target, so a mistyped path could delete unrelated files.
    """
    names = SharedPath(spark, folder).names()
    unexpected = [
        name
        for name in names
        if not name.lstrip(".").startswith(("part-", "_SUCCESS", "_temporary"))
    ]
    if unexpected:
        raise TableExistsError(
            f"{folder} holds {min(unexpected)}, which is not part of an earlier output"
        )
    return folder
