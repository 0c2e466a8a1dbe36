"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system, resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether a direct child with this name exists."""
        return self._fs.exists(self._as_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._as_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raises ``FileExistsError`` if the target already exists."""
        source, target = (
            self._as_path(self._path, filename) for filename in (name, new_name)
        )
        if self.holds(new_name) or not self._fs.rename(source, target):
            raise FileExistsError(target.toString())


class TemporaryFolder(Folder):
    """A new, uniquely named folder in ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/chatloom-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        self.path = self._fs.makeQualified(self._path).toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
