"""Lightweight file operations on the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import errno
import os
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry ``name`` within it, exists."""
        return self._fs.exists(self._path(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path("")):
            raise OSError(f"Cannot create {self.uri}")

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [self._name(path) for path in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None`` if there is no match."""
        paths = self._glob(pattern)
        return self._name(paths[-1]) if paths else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if it already exists.

        If two jobs race to create the same file, one fails on HDFS and on local file systems that support hard links.
        On other file systems, both may succeed.
        """
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        is_committed = self._claim(temp_path, target_path)
        self._fs.delete(temp_path, False)
        if not is_committed:
            raise FileExistsError(
                f"{self.uri}/{name} was written by another job in the meantime"
            )

    def move_in(self, source_path: str, name: str) -> None:
        """Move a file or folder into this folder by renaming it. Both must be on the same file system."""
        if not self._fs.rename(self._path_class(source_path), self._path(name)):
            raise OSError(f"Cannot move {source_path} to {self.uri}/{name}")

    def _claim(self, temp_path, target_path) -> bool:
        """Commit the temporary file to ``target_path`` unless the target exists, and return whether it succeeded."""
        if self.uri.startswith("file:"):
            # A local rename overwrites an existing target, whereas creating a hard link fails.
            try:
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            except FileExistsError:
                return False
            except OSError as error:
                if error.errno not in (errno.EPERM, errno.ENOTSUP, errno.ENOSYS):
                    raise
            else:
                return True
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def _name(self, path) -> str:
        return path.toString()[len(self.uri) + 1 :]

    def _glob(self, pattern: str):
        escaped_root = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.uri)
        statuses = self._fs.globStatus(self._path_class(f"{escaped_root}/{pattern}"))
        return self._hadoop.FileUtil.stat2Paths(statuses) if statuses else []
