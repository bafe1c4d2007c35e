"""Utilities for small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import Any

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder of small, write-once text files. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, which resolves to the same location in any process."""
        return self._root.toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._publish(temp_path, final_path):
            raise FileExistsError(final_path.toString())

    def create_folder(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Create a subfolder by calling ``write_fn`` on a temporary path, then renaming it."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        if not self._files.exists(final_path):
            write_fn(temp_path.toString())
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())

    def subfolders(self, depth: int) -> list[str]:
        """Return the full paths of the ``key=value`` partition folders at the given depth."""
        if not depth:
            return [self.path]
        statuses = self._files.globStatus(
            self._new_path(literal_path(self.path) + "/*=*" * depth)
        )
        return [status.getPath().toString() for status in statuses or ()]

    def _publish(self, temp_path: Any, final_path: Any) -> bool:
        """Publish a temporary file at its final path without overwriting. Return True on success.

        A local rename could overwrite a concurrent writer's file, so a hard link is used where
        supported. Object stores have neither hard links nor atomic renames, so they are protected
        only by the existence check.
        """
        if self.path.startswith("file:"):
            with suppress(OSError):
                os.link(temp_path.toUri().getPath(), final_path.toUri().getPath())
                return True
        return not self._files.exists(final_path) and self._files.rename(
            temp_path, final_path
        )

    def _child(self, name: str) -> Any:
        return self._new_path(self._root, name)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder's ``uri`` to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
