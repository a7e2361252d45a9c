"""A minimal wrapper around the Hadoop FileSystem API for the file operations that the jobs need."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

_PATH_LIST_SEPARATOR = re.compile(r",(?=[a-z][a-z0-9+.-]*:/)")


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    @property
    def qualified(self) -> str:
        """The fully qualified path, including scheme and authority, so every component resolves it the same way."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def ensure_folder(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes if this is a single file, else None."""
        return (
            self._files.getFileStatus(self._path).getLen()
            if self._files.isFile(self._path)
            else None
        )

    def total_size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> float:
        """Return the modification time in epoch seconds."""
        return self._files.getFileStatus(self._path).getModificationTime() / 1000

    def set_modified(self, epoch_seconds: float) -> None:
        self._files.setTimes(self._path, round(epoch_seconds * 1000), -1)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def names(self, prefix: str = "") -> list[str]:
        """List the directory entries that start with `prefix`. The list is empty if the path does not exist."""
        if not self.exists():
            return []
        # Fetch all entries as one string, because each JVM call costs about as much as the listing itself.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        names = (
            path.rpartition("/")[2]
            for path in _PATH_LIST_SEPARATOR.split(listing)
            if path
        )
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named `<prefix><number>`, in ascending order."""
        return sorted(int(name.removeprefix(prefix)) for name in self.names(prefix))

    def publish_as(self, target: Location) -> None:
        """Atomically rename this directory to `target`, so readers never see partial output."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories that the caller created in this run."""
        self._files.delete(self._path, True)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)
