"""File operations for managing table metadata on any file system Spark can write to."""

import json
import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every session."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path)) as stream:
            stream.write(bytearray(text.encode()))
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another job")

    def delete(self, folder: str) -> None:
        """Delete a folder recursively."""
        self._system.delete(self._path(folder), True)
        self._system.cancelDeleteOnExit(self._path(folder))

    def delete_on_exit(self, folder: str) -> None:
        """Schedule a folder for deletion when the application exits."""
        self._system.deleteOnExit(self._path(folder))


class Manifest:
    """A small, atomically updated JSON record that tracks the current Parquet folders.

    Each version is a new numbered file, so a write fails if another writer has already committed that version.
    ``record`` is the latest version as of opening or saving, and is empty until version ``number`` 1 is saved.
    """

    def __init__(self, fs: FileSystem, folder: str) -> None:
        self._files = fs
        self.folder = folder
        version_files = fs.names(folder)
        self.number = (
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )
        self.record: dict = self.read(self.number) if version_files else {}

    def read(self, version: int) -> dict:
        """Read the given version. Versions start at 1."""
        return json.loads(self._files.read_text(self._path(version)))

    def save(self, record: dict) -> None:
        """Commit ``record`` as the next version."""
        self._files.create_text(self._path(self.number + 1), json.dumps(record))
        self.number += 1
        self.record = record

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012}.json"
