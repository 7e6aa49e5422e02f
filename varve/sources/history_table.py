"""A change history table whose state can be read without scanning every partition."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from varve.days import ONE_DAY, parse_day
from varve.sources.frames import Schema
from varve.sources.location import Location
from varve.sources.tables import DayPartitionedTable, FullRefreshTable


class HistoryTable(DayPartitionedTable):
    """A ``DayPartitionedTable`` with a snapshot of the rows needed to compute state from a given day on.

    The snapshot is a cache, never the source of truth. It is invalidated before any partition it
    covers is rewritten, so it cannot become stale or retain erased values.
    """

    def __init__(
        self, location: Location, schema: Schema, snapshot: Location, **options
    ):
        super().__init__(location, schema, **options)
        self._snapshot = FullRefreshTable(snapshot, schema)
        # Commit marker, written after the rows and deleted with them. A snapshot without it is ignored.
        self._snapshot_day = snapshot / "_day"

    def snapshot_day(self) -> date | None:
        return (
            parse_day(self._snapshot_day.text())
            if self._snapshot_day.exists()
            else None
        )

    def read_for_state(self, day: date = date.max) -> DataFrame:
        """Return enough history to compute the state as of ``day``, using the snapshot if possible."""
        snapshot_day = self.snapshot_day()
        if snapshot_day is None or day < snapshot_day:
            return self.read(until=day)
        if day == snapshot_day:
            return self._snapshot.read()
        return self._snapshot.read().unionByName(self.read(snapshot_day + ONE_DAY, day))

    def store_snapshot(self, df: DataFrame, day: date) -> None:
        """Store ``df`` as the snapshot as of ``day``. It may be derived from the previous snapshot."""
        self._snapshot.replace(df)
        self._snapshot_day.create(str(day))

    def _before_writing(self, days: Collection[date]) -> None:
        snapshot_day = self.snapshot_day()
        if snapshot_day is not None and min(days, default=date.min) <= snapshot_day:
            self._snapshot.clear()
