"""File system operations that Spark's readers and writers don't provide, for any Hadoop URI."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Extracts the name and size from the string form of a Hadoop FileStatus.
_FILE_STATUS_PATTERN = re.compile(r"/([^/]*); isDirectory=(?:true|false; length=(\d+))")


class FileEntry(NamedTuple):
    """File metadata. ``name`` is the path relative to the listed directory."""

    name: str
    size: int
    modified_millis: int


class Folder:
    """A path on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def existing(self) -> "Folder":
        """Return this directory, or raise if it is missing so that a mistyped path isn't treated as empty."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self

    def qualified(self) -> str:
        """Return the fully qualified URI, in the form Spark uses to report file paths."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def numbers(self) -> list[int]:
        """Return the numeric subdirectory names as integers in ascending order."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Fetch the listing as one string so that it takes a single Py4J call regardless of size.
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(children)
        return sorted(
            map(int, re.findall(rf"{re.escape(path.getName())}/(\d+)[,}}]", listing))
        )

    def overlooked_files(
        self, should_ignore: Callable[[str], bool], in_hidden_dir: bool = False
    ) -> Iterator[FileEntry]:
        """Recursively yield files that Spark's readers skip: empty, hidden or inside a hidden directory.

        Files and directories whose name satisfies ``should_ignore`` are excluded. Directories are listed
        one at a time, and only candidate entries are fetched from the JVM.
        """
        fs, path = self._resolve()
        statuses = fs.listStatus(path)
        parsed_statuses = _FILE_STATUS_PATTERN.findall(
            self._java("org.apache.commons.lang3.ArrayUtils").toString(statuses)
        )
        indices = range(len(statuses))
        if len(parsed_statuses) == len(indices) and not in_hidden_dir:
            indices = [
                index
                for index, (name, size) in enumerate(parsed_statuses)
                if _is_hidden(name) or size in ("", "0")
            ]
        for status in map(statuses.__getitem__, indices):
            if should_ignore(name := status.getPath().getName()):
                continue
            hidden = in_hidden_dir or _is_hidden(name)
            if status.isDirectory():
                nested_files = (self / name).overlooked_files(should_ignore, hidden)
                yield from (
                    entry._replace(name=f"{name}/{entry.name}")
                    for entry in nested_files
                )
            elif hidden or not status.getLen():
                yield FileEntry(name, status.getLen(), status.getModificationTime())

    def copy_to(self, target: "Folder") -> None:
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            *self._resolve(),
            *target._resolve(),
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def rename_to(self, target: "Folder") -> bool:
        fs, path = self._resolve()
        return fs.rename(path, target._resolve()[1])

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a unique hidden staging directory that is deleted on exit unless it has been renamed."""
        staging_dir = self / f"_drafts/{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            fs, path = staging_dir._resolve()
            fs.delete(path, True)

    def read_note(self, name: str) -> dict:
        """Read and parse a small JSON file in this directory."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Write a small JSON file to this directory."""
        self.write_file(name, json.dumps(content).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically write a small file to this directory."""
        temp_file = self / f"{name}.partial"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not temp_file.rename_to(self / name):
            raise OSError(f"Could not write {self.path}/{name}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_"))
