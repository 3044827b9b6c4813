"""Basic file operations on any file system that Spark supports."""

import os

from pyspark.sql import SparkSession

from frostlane.errors import StoreError


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_path = self._canonical()
        other_path = other._canonical()
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str, staging: "Location") -> None:
        """Create this file atomically by writing to `staging` and renaming it; never overwrites."""
        stream = self._fs.create(staging._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(staging._path, self._path):
            raise StoreError(f"{self.uri} was created by another writer")

    def _canonical(self) -> str:
        uri = self._path.toUri()
        if uri.getScheme() == "file":
            return os.path.realpath(uri.getPath()).rstrip("/") + "/"
        return self.uri.rstrip("/") + "/"


class ManagedFolder(Location):
    """A directory with a unique random name. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{os.urandom(8).hex()}"
        super().__init__(spark, f"{parent_dir}/{self.name}")

    def rename(self, target: Location) -> None:
        """Move the completed directory to its final path; never overwrites."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise StoreError(f"{target.uri} was created by another writer")

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._fs.delete(self._path, True)
