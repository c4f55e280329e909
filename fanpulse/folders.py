"""File system operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = hadoop.Path
        self._file_util = hadoop.FileUtil
        self._fs = self._path_class(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(self._path_class(path))

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._root.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._root).isDirectory()

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._root.depth()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, sorted by name."""
        levels = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return ["/".join(path.split("/")[-levels:]) for path in paths]

    def find_last(self, pattern: str) -> str | None:
        """Return the name of the last direct child that matches a glob pattern, or None."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each top-level file that matches a glob pattern."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._glob(pattern)
            if status.isFile()
        }

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        self.write_new_bytes(name, text.encode())

    def write_new_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.uri()}")

    def copy_to(self, name: str, target: Self, new_name: str) -> None:
        """Copy a file to another folder atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}"
        source_path = self._child(name)
        temp_path = target._child(temp_name)
        self._file_util.copy(
            self._fs, source_path, target._fs, temp_path, False, self._fs.getConf()
        )
        target.rename(temp_name, new_name)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri())
        self.create()
        self._fs.deleteOnExit(self._root)

    def remove_temporary(self) -> None:
        """Immediately delete a folder created by `create_temporary`. Raise PermissionError for any other folder."""
        if not self._fs.cancelDeleteOnExit(self._root):
            raise PermissionError(
                f"{self.uri()} is no temporary folder of this application"
            )
        self._fs.delete(self._root, True)
