"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``root``. It never deletes, and overwrites only pointer files."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_local = self._fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def matches(self, folder: str, pattern: str) -> Sequence:
        """Return the Hadoop ``FileStatus`` of each path under ``folder`` that matches a glob pattern."""
        return (
            self._fs.globStatus(
                self._path(re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + "/" + pattern)
            )
            or []
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a pointer file atomically, so that readers see either the old or the new content.

        Uses a plain rename without a checksum file locally, and Hadoop's overwriting rename on other file systems.
        """
        fs = self._fs.getRawFileSystem() if self._is_local else self._fs
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._is_local:
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target_path, options
            )
        elif not fs.rename(temp_path, target_path):
            raise OSError(f"could not write {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
