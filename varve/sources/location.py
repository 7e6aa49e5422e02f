"""Paths and basic file operations on any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

MAX_LINE_BYTES = 1 << 20

_READ_CHUNK_BYTES = 8192


class Location:
    """A file or directory path, for listing, moving and small text I/O. Row data goes through Spark."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def n_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[Location]:
        """List the directory's entries sorted by name, excluding those Spark treats as hidden."""
        return [self / name for name in sorted(self._visible_names())]

    def any_child(self) -> Location | None:
        """Return an arbitrary visible entry, or None, without fetching every entry's name."""
        return next((self / name for name in self._visible_names()), None)

    def partitions(self, column: str) -> dict[str, Location]:
        """Return the ``<column>=<value>`` partition directories, keyed by value."""
        prefix = f"{column}="
        return {
            child.name.removeprefix(prefix): child
            for child in self.children()
            if child.name.startswith(prefix)
        }

    def scanned_path(self) -> str:
        """Return this file's path as Spark reports it in ``_metadata.file_path``."""
        qualified = Location(self.spark, self._fs.makeQualified(self._path).toString())
        return qualified._path.toUri().toString()

    def text(self) -> str:
        """Read the full contents of a small file written by ``create``."""
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def first_line(self) -> str:
        """Return the text before the first CR or LF, without a byte order mark.

        The result is empty if no line ends within ``MAX_LINE_BYTES``, so large files are never fully read.
        """
        head, eol = b"", None
        with closing(self._fs.open(self._path)) as stream:
            while (
                not eol
                and len(head) < MAX_LINE_BYTES
                and (chunk := stream.readNBytes(_READ_CHUNK_BYTES))
            ):
                head += chunk
                eol = re.search(rb"[\r\n]", head)
        return head[: eol.start()].decode("utf-8-sig", errors="replace") if eol else ""

    def create(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            error_cls = FileExistsError if target.exists() else OSError
            raise error_cls(f"could not move {self} to {target}")

    def _visible_names(self) -> Iterator[str]:
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class FreshFolder(Location):
    """A uniquely named directory created by this run. No other kind of location supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
