"""File operations for any file system that Spark can read."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Container, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_FILES_PER_THREAD = 16
_MAX_THREADS = 32


@dataclass(frozen=True)
class SharedPath:
    """A path on the cluster's file system, accessed through the same Hadoop FileSystem API that Spark uses."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        """The parent directory."""
        return SharedPath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_on_local_disk(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories that the caller created."""
        self._files.delete(self._path, True)

    def matches_from_last(self, pattern: str) -> Iterator[SharedPath]:
        """Yield the paths that match a glob under this directory, in descending name order."""
        for status in reversed(self._glob(pattern)):
            yield SharedPath(self.spark, status.getPath().toString())

    def sizes(self, pattern: str, skip: Container[str] = ()) -> dict[str, int]:
        """Map file names matching a glob to sizes in bytes. Names in ``skip`` are omitted without a JVM call."""
        if not (statuses := self._glob(pattern)):
            return {}
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return {
            name: statuses[index].getLen()
            for index, name in enumerate(names)
            if name not in skip
        }

    def move_matches(self, pattern: str, target_dir: SharedPath) -> None:
        """Move the files that match a glob to ``target_dir``, preserving their relative paths."""
        statuses = self._glob(pattern)
        depth = pattern.count("/") + 1

        def move_file(index: int) -> None:
            source = statuses[index].getPath()
            destination = (
                target_dir / "/".join(source.toString().split("/")[-depth:])
            )._path
            if depth > 1:
                self._files.mkdirs(destination.getParent())
            self._rename(source, destination)

        _for_each_file(len(statuses), move_file)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Create this JSON file atomically by writing a temporary file and renaming it."""
        temp_path = (self.parent / f"_draft-{uuid.uuid4().hex}")._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self._rename(temp_path, self._path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _glob(self, pattern: str):
        escaped_path = SharedPath(
            self.spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)
        )
        return self._files.globStatus((escaped_path / pattern)._path) or []

    def _rename(self, source, destination) -> None:
        if not self._files.rename(source, destination):
            raise OSError(
                f"could not move {source.toString()} to {destination.toString()}"
            )


def _for_each_file(n_files: int, action: Callable[[int], None]) -> None:
    """Call ``action`` for each file index. The calls are I/O-bound, so use a thread pool when there are many."""
    if n_files <= _FILES_PER_THREAD:
        for index in range(n_files):
            action(index)
    else:
        with ThreadPoolExecutor(
            min(n_files // _FILES_PER_THREAD + 1, _MAX_THREADS)
        ) as pool:
            list(pool.map(action, range(n_files)))
