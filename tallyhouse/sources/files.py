"""File utilities built on the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self.uri: str = self._root.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temp file. Fail if it already exists."""
        temp_path = self._path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path(self._root, name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another process")

    def hand_over(self, name: str, target: "Folder") -> None:
        """Atomically move a file to another folder on the same file system."""
        if not self._files.rename(
            self._path(self._root, name), self._path(target._root, name)
        ):
            raise OSError(f"{self.uri}/{name} could not be moved to {target.uri}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)
