"""Helpers for any file system that Spark can read, built on the Hadoop FileSystem API."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._entry("."))

    def address(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of the folder or named subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        target = self._entry(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._entry(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file via a temporary name so readers never see a partial write. The target must not exist."""
        temp_name = f"_draft-{uuid4().hex}"
        with closing(self._files.create(self._entry(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)

    def _entry(self, name: str):
        return self._hadoop_path(self.path, name)


class TemporaryFolder(Folder):
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillroll-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
