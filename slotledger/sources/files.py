"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so a path may be on any file system that the cluster can read.
Only paths and small JSON metadata files are handled here, never table data.
"""

import json
import re
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

# Metadata files that Spark, Hadoop, exports and file managers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_export\.json|\.DS_Store|\..*\.crc")
# Spark silently skips hidden and ._COPYING_ files, and Hadoop cannot open names with a colon.
_UNREADABLE_NAME_PATTERN = re.compile(r"\A[._]|\._COPYING_\Z|:")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark reads a path like ``feed[1].csv`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def unreadable(self, path: str) -> Iterator[str]:
        """Yield paths at or below ``path`` that Spark cannot read, excluding metadata files."""
        name = path.rpartition("/")[2]
        if _UNREADABLE_NAME_PATTERN.search(name):
            if not _METADATA_FILE_PATTERN.fullmatch(name):
                yield path
        elif self._fs.isDirectory(self._path(path)):
            for entry in self._fs.listStatus(self._path(path)):
                name = entry.getPath().getName()
                if _UNREADABLE_NAME_PATTERN.search(name) or entry.isDirectory():
                    yield from self.unreadable(f"{path}/{name}")

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write ``content`` to a new JSON file; fail if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; raise ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Only for scratch folders that the caller has created."""
        self._fs.delete(self._path(folder), True)
