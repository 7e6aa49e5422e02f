"""Versioned storage with atomic commits across multiple tables.

Data directories are immutable, except for erasure. Each version is a small JSON manifest listing the
directories of every table, and creating the manifest commits the version. Readers never see a partial
version, and an interrupted writer leaves only unreferenced directories.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from varve.errors import CommitConflict, UnknownVersion
from varve.sources.frames import to_ddl
from varve.sources.location import FreshFolder, Location
from varve.sources.tables import FullRefreshTable

# Compact a table once its patches reach this count, or this fraction of the base part's size.
MAX_PATCHES = 30
MAX_PATCH_RATIO = 0.2
# Retain data for this many versions, so a commit does not remove files a slow reader still needs.
RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class Part:
    """A data directory and the schema it was written with."""

    folder: str
    schema: str
    n_bytes: int


Tables = Mapping[str, Sequence[Part]]


@dataclass(frozen=True)
class Version:
    """The manifest for one commit: the parts of every table and the writer's commit metadata."""

    number: int
    tables: Tables
    note: Mapping


class VersionedStore:
    """Manages the version manifests and data directories under one location."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location
        self._staged: dict[str, FreshFolder] = {}

    def latest(self) -> Version | None:
        number = self._last_number()
        return self.version(number) if number else None

    def version(self, number: int) -> Version:
        file = self._file(number)
        if not file.exists():
            raise UnknownVersion(f"{self.location} has no version {number}")
        manifest = json.loads(file.text())
        tables = {
            name: [Part(**part) for part in parts]
            for name, parts in manifest["tables"].items()
        }
        return Version(number, tables, manifest["note"])

    def versions(self) -> list[Version]:
        return [self.version(number + 1) for number in range(self._last_number())]

    def read(self, parts: Sequence[Part]) -> DataFrame:
        paths = [(self.location / "data" / part.folder).uri for part in parts]
        return self.spark.read.schema(parts[-1].schema).parquet(*paths)

    def stage(self, df: DataFrame) -> Part:
        """Write a part that stays invisible to readers until a committed version references it."""
        folder = FreshFolder(self.location / "data", "part=rows")
        df.write.mode("append").parquet(folder.uri)
        self._staged[folder.name] = folder
        return Part(folder.name, to_ddl(dict(df.dtypes)), folder.n_bytes())

    def stage_upsert(
        self,
        parts: Sequence[Part],
        updates: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> list[Part]:
        """Stage an upsert and return the table's parts. ``deduplicate`` selects the latest row per key.

        Rewriting a large table for every small batch is too expensive, so batches are appended as
        patches after the base part and compacted only once they reach a count or size threshold.
        """
        patches = parts[1:]
        patch_bytes = sum(patch.n_bytes for patch in patches)
        if patches and (
            len(patches) >= MAX_PATCHES
            or patch_bytes >= MAX_PATCH_RATIO * parts[0].n_bytes
        ):
            return [self.stage(deduplicate(self.read(parts).unionByName(updates)))]
        return [*parts, self.stage(deduplicate(updates))]

    def read_upserted(
        self, parts: Sequence[Part], deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table written by ``stage_upsert``, merging any patches on read."""
        return deduplicate(self.read(parts)) if parts[1:] else self.read(parts)

    def commit(
        self, parent: Version | None, tables: Tables, **metadata: object
    ) -> Version:
        """Commit the version after ``parent``, raising ``CommitConflict`` if it already exists."""
        version = Version(parent.number + 1 if parent else 1, tables, metadata)
        try:
            self._file(version.number).create(json.dumps(asdict(version)))
        except FileExistsError:
            raise CommitConflict(
                f"{self.location} already has version {version.number}"
            ) from None
        return version

    def all_data(self) -> list[FullRefreshTable]:
        """Return every non-empty data directory as a table, whether or not a version references it."""
        folders = [
            folder
            for folder in (self.location / "data").children()
            if folder.any_child()
        ]
        return [
            FullRefreshTable(folder, dict(self.spark.read.parquet(folder.uri).dtypes))
            for folder in folders
        ]

    def superseded(self, n_versions: int = RETAINED_VERSIONS) -> list[Location]:
        """List data directories unreferenced by the last ``n_versions`` versions. Call between commits."""
        referenced = self._used_folders(n_versions)
        return [
            folder
            for folder in (self.location / "data").children()
            if folder.name not in referenced
        ]

    def discard_superseded(self) -> None:
        """Delete the ``superseded`` directories staged by this instance, never those of earlier runs."""
        for name in self._staged.keys() - self._used_folders(RETAINED_VERSIONS):
            self._staged.pop(name).remove()

    def _used_folders(self, n_versions: int) -> set[str]:
        recent = map(self.version, range(1, self._last_number() + 1)[-n_versions:])
        return {
            part.folder
            for version in recent
            for parts in version.tables.values()
            for part in parts
        }

    def _file(self, number: int) -> Location:
        return self.location / "versions" / f"{number:010d}.json"

    def _last_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, and a stream creates too many manifests to list.
        """
        bound = 1
        while self._file(bound).exists():
            bound *= 2
        return bisect_left(
            range(1, bound), True, bound // 2, key=lambda n: not self._file(n).exists()
        )
