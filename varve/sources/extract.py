"""Read an extract: a point-in-time copy of a lake, stored as flat, read-only Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.entities import Entity
from varve.sources.delivery_log import DeliveryLog
from varve.sources.frames import Schema, to_ddl, history_schema, load_schema
from varve.sources.lake import Lake
from varve.sources.location import Location
from varve.sources.scratch import ScratchFolder

_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "ds": "date",
    "arrived_at": "timestamp_ntz",
    "header_line": "string",
}
_LINES_SCHEMA = {"line_id": "bigint", "file_id": "bigint", "line": "string"}


class Extract:
    """Reader for ``<entity>_loads``, ``<entity>_history``, ``landing_files`` and ``landing_lines``.

    ``folder`` may also be a lake root, in which case loads come from bronze and histories from silver.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, folder)
        is_lake = any((self._folder / layer).exists() for layer in ("bronze", "silver"))
        self._lake = Lake(spark, folder) if is_lake else None

    def loads(self, entity: Entity) -> DataFrame:
        if self._lake:
            return self._lake.bronze(entity).read().select(*load_schema(entity))
        return self.table(f"{entity.name}_loads", load_schema(entity))

    def history(self, entity: Entity) -> DataFrame:
        if self._lake:
            return self._lake.silver(entity).read().select(*history_schema(entity))
        return self.table(f"{entity.name}_history", history_schema(entity))

    def history_for_state(self, entity: Entity, day: date = date.max) -> DataFrame:
        """Return enough history to compute the state as of ``day``, using a lake's snapshot if possible."""
        if self._lake:
            return (
                self._lake.silver(entity)
                .read_for_state(day)
                .select(*history_schema(entity))
            )
        return self.history(entity)

    def delivery_log(self) -> DeliveryLog:
        return DeliveryLog(
            self.table("landing_files", _FILES_SCHEMA),
            self.table("landing_lines", _LINES_SCHEMA),
        )

    def table(self, name: str, schema: Schema | None = None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema)) if schema else self.spark.read
        return reader.parquet((self._folder / f"{name}.parquet").uri)

    def trial_lake(self, *, loads: bool = False, history: bool = False) -> Lake:
        """Create a scratch lake for running jobs without modifying the extract.

        Set ``loads`` to seed bronze from the extract and ``history`` to seed silver. The seed data
        is read in place, not copied; only job output is stored.
        """
        return Lake(
            self.spark,
            ScratchFolder(self.spark, "lake").uri,
            bronze_base=self.loads if loads else None,
            silver_base=self.history if history else None,
        )
