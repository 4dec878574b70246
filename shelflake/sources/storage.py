"""File operations on any supported file system, using Spark's Hadoop FileSystem client."""

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    bytes: int


class Folder:
    """A folder in shared storage. Entry names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._at(""))

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or an entry under it, exists."""
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._at(""))

    def usage(self, name: str = "") -> StorageUsage:
        """Return the number of files under an entry and their total size in bytes."""
        if not self.exists(name):
            return StorageUsage(0, 0)
        summary = self._files.getContentSummary(self._at(name))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def data_files(self, prefix: str = "") -> Iterator[str]:
        """Recursively yield the relative paths of all files that Spark would read."""
        if not self.exists(prefix):
            return
        for status in self._files.listStatus(self._at(prefix)):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self.data_files(f"{prefix}{name}/")
            else:
                yield prefix + name

    def subfolders(self, name: str = "", depth: int = 1) -> list[str]:
        """List the relative paths of the folders exactly ``depth`` levels below an entry."""
        paths = [name]
        for _ in range(depth):
            paths = [
                f"{parent}/{status.getPath().getName()}".lstrip("/")
                for parent in paths
                for status in self._files.listStatus(self._at(parent))
                if status.isDirectory()
            ]
        return paths

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"_drafts/{uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Move an entry to the full path ``destination``, which must not already exist."""
        target = self._hadoop_path(destination)
        if self._files.exists(target):
            raise FileExistsError(destination)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"could not move {self.path}/{name} to {destination}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted when the application exits.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, join_path(parent, f"{label}-{uuid4().hex}"))
        self.create()
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._at(""), True)
        self._files.cancelDeleteOnExit(self._at(""))


def join_path(root: str, prefix: str) -> str:
    """Join ``root`` and ``prefix`` with a single slash and no trailing slash."""
    return f"{str(root).rstrip('/')}/{prefix.strip('/')}".rstrip("/")
