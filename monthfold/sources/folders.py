"""Folders on any file system that Spark supports: local disk, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder that can be listed and written to, but not deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        entries = self._matching(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising FileExistsError if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising FileExistsError if `new_name` already exists."""
        if self._files.exists(self._entry(new_name)):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matching(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []


class OwnedFolder(Folder):
    """An exclusively owned folder with a unique random name; the only kind safe to delete."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        # deleteOnExit only registers paths that already exist.
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
