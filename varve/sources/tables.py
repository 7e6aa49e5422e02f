"""Parquet tables with a declared schema, either fully refreshed or partitioned by day."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from varve.concurrency import map_concurrently
from varve.days import parse_day
from varve.functions.calendar import on_days
from varve.sources.frames import Schema, conform_to_schema, to_ddl, create_empty_df
from varve.sources.location import Location


def collect_distinct_days(rows: DataFrame) -> list[date]:
    """Return the sorted distinct ``ds`` values. Safe to collect, as there is only one row per day."""
    return sorted(row.ds for row in rows.select("ds").distinct().collect())


class FullRefreshTable:
    """A Parquet directory named ``<column>=<value>`` that each run fully overwrites."""

    def __init__(self, location: Location, schema: Schema):
        self.location = location
        self.schema = schema

    def read(self) -> DataFrame:
        spark = self.location.spark
        if not self.location.exists():
            return create_empty_df(spark, self.schema)
        return spark.read.schema(to_ddl(self.schema)).parquet(self.location.uri)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table as a partition of its parent directory, so a failed run loses no data."""
        column, _, value = self.location.name.partition("=")
        old_file = self.location.any_child()
        output_df = conform_to_schema(rows, self.schema).withColumn(column, lit(value))
        _replace_partitions(output_df, column, self.location.parent)
        if not self.location.exists() or (old_file and old_file.exists()):
            self.clear()

    def clear(self) -> None:
        _write_empty_table(self.location, self.schema)


class DayPartitionedTable:
    """A table with one ``ds=<day>`` partition per day, read and overwritten by partition.

    Args:
        location: the table's root directory.
        schema: the table's columns, with ``ds`` last. Columns missing from a file are read as null.
        base: read-only initial rows. A stored partition overrides the base rows for the same day,
            so a job can run on existing data without copying or modifying it.
        complete: transform that adds derived columns to written rows and to the base.
        keeps_empty_days: also write empty partitions, to distinguish an empty day from a missing one.
    """

    def __init__(
        self,
        location: Location,
        schema: Schema,
        *,
        base: DataFrame | None = None,
        complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        keeps_empty_days: bool = False,
    ):
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self._base = None if base is None else conform_to_schema(complete(base), schema)
        self._base_days: list[date] | None = None
        self._complete = complete
        self._keeps_empty_days = keeps_empty_days

    def days(self) -> list[date]:
        if self._base_days is None:
            self._base_days = (
                [] if self._base is None else collect_distinct_days(self._base)
            )
        return sorted({*self._stored_days(), *self._base_days})

    def last_day(self) -> date | None:
        return max(self.days(), default=None)

    def stamps(self) -> dict[date, str]:
        """Return a hash of each day's file names. Names are never reused, so every write changes it."""
        listings = {
            day: "/".join(file.name for file in self._folder(day).children())
            for day in self.days()
        }
        return {
            day: blake2b(names.encode(), digest_size=8).hexdigest()
            for day, names in listings.items()
        }

    def has_day(self, day: date) -> bool:
        if self._folder(day).exists():
            return True
        return (
            self._base is not None and not self._base.filter(on_days([day])).isEmpty()
        )

    def existed_before(self, day: date) -> bool:
        """Return whether the table has a partition earlier than ``day``. Always true if it has a base."""
        return self._base is not None or any(
            stored_day < day for stored_day in self._stored_days()
        )

    def read(self, since: date = date.min, until: date = date.max) -> DataFrame:
        """Read an inclusive date range, without listing files in partitions outside it."""
        days = [day for day in self._stored_days() if since <= day <= until]
        if self._base is None or self._base_is_known_to_lack(since, until):
            return self._read_stored(days)
        base = self._base.filter(~on_days(days))
        if (since, until) != (date.min, date.max):
            base = base.filter(f"ds BETWEEN DATE '{since}' AND DATE '{until}'")
        return base.unionByName(self._read_stored(days)) if days else base

    def read_days(self, days: Collection[date]) -> DataFrame:
        if not days:
            return create_empty_df(self.spark, self.schema)
        return self.read(min(days), max(days)).filter(on_days(days))

    def replace_days(
        self, rows: DataFrame, days: Collection[date] = (), *, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``days``.

        A failed run loses no data, and ``rows`` may be derived from the partitions being overwritten.

        Args:
            days: all days to overwrite, if known in advance.
            rebalance: shuffle the rows into a few evenly sized files per day. Not needed for rows
                read directly from a day's files.
        """
        self._before_writing(days)
        old_files = {
            day: self._folder(day).any_child()
            for day in set(days) & set(self._stored_days())
        }
        if rebalance:
            rows = (
                rows.hint("rebalance")
                if len(days) == 1
                else rows.hint("rebalance", col("ds"))
            )
        _replace_partitions(self._stored_form(rows), "ds", self.location)

        empty_days = {
            day for day, old_file in old_files.items() if old_file and old_file.exists()
        }
        if self._keeps_empty_days:
            empty_days |= set(days) - set(self._stored_days())
        data_schema = {
            name: sql_type for name, sql_type in self.schema.items() if name != "ds"
        }
        map_concurrently(
            self.spark,
            lambda day: _write_empty_table(self._folder(day), data_schema),
            empty_days,
        )

    def append(self, rows: DataFrame) -> None:
        self._before_writing(())
        self._stored_form(rows).write.parquet(
            self.location.uri, mode="append", partitionBy="ds"
        )

    def _before_writing(self, days: Collection[date]) -> None:
        """Pre-write hook for subclasses. If ``days`` is empty, the write may affect any partition."""

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(self._complete(rows), self.schema)

    def _read_stored(self, days: Collection[date]) -> DataFrame:
        if not days:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.location.uri
        )
        return reader.parquet(*[self._folder(day).uri for day in days])

    def _folder(self, day: date) -> Location:
        return self.location / f"ds={day}"

    def _stored_days(self) -> list[date]:
        return [parse_day(day) for day in self.location.partitions("ds")]

    def _base_is_known_to_lack(self, since: date, until: date) -> bool:
        return self._base_days is not None and not any(
            since <= day <= until for day in self._base_days
        )


def _replace_partitions(rows: DataFrame, partition_column: str, root: Location) -> None:
    """Write with dynamic partition overwrite, which swaps in staged files only if the whole job succeeds.

    Partitions that receive no rows are left untouched. File names are never reused, so callers can
    detect such a partition by checking whether one of its old files still exists.
    """
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(root.uri, mode="overwrite", partitionBy=partition_column)


def _write_empty_table(folder: Location, schema: Schema) -> None:
    create_empty_df(folder.spark, schema).write.parquet(folder.uri, mode="overwrite")
