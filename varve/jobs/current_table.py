"""A materialized table of the current row per key, maintained incrementally from the history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from varve.days import ONE_DAY, Day, parse_day
from varve.entities import Entity
from varve.operators.skew import one_per
from varve.operators.state import LIVE_CONDITION, last_versions
from varve.sources.frames import conform_to_schema, create_empty_df
from varve.sources.lake import Lake


class CurrentTable:
    """A versioned table holding the current row for each key.

    Each merge commits a new version, so an interrupted merge leaves the table unchanged. A merge writes
    only its own batch, as a patch. Deleted keys are kept as tombstones with null attributes and are
    filtered out on read.
    """

    def __init__(self, lake: Lake, entity: Entity | str):
        self._entity = lake.entity(entity)
        self._silver = lake.silver(self._entity)
        self._store = lake.store(f"{self._entity.name}_current")
        metadata_schema = {"ds_first": "date", "ds": "date", "last_action": "string"}
        self._schema = {**self._entity.schema, **metadata_schema}
        self._newest = partial(one_per, key=self._entity.key, highest=["ds"])

    def read(self) -> DataFrame:
        version = self._store.latest()
        if version is None:
            return create_empty_df(self._store.spark, self._schema)
        current_df = self._store.read_upserted(version.tables["current"], self._newest)
        return current_df.filter("last_action != 'delete'")

    def merge_until(self, day: Day) -> bool:
        """Merge the silver days after the last batch through ``day``. Return False if already merged."""
        day = parse_day(day)
        parent = self._store.latest()
        since = parse_day(parent.note["until"]) + ONE_DAY if parent else date.min
        if day < since:
            return False
        latest_df = last_versions(self._silver.read(since, day), self._entity)
        if parent is None:
            initial_df = latest_df.filter(LIVE_CONDITION).withColumn(
                "last_action", lit("initial")
            )
            parts = [self._store.stage(conform_to_schema(initial_df, self._schema))]
        else:
            patch_df = conform_to_schema(
                _build_patch(self.read(), latest_df, self._entity), self._schema
            )
            parts = self._store.stage_upsert(
                parent.tables["current"], patch_df, self._newest
            )
        self._store.commit(parent, {"current": parts}, until=str(day))
        self._store.discard_superseded()
        return True


def _build_patch(
    current_df: DataFrame, batch_df: DataFrame, entity: Entity
) -> DataFrame:
    """Add ``last_action`` to the batch rows. Reads only key and metadata columns from the current table."""
    existing_keys_df = current_df.select(
        *entity.key, lit("update").alias("last_action")
    )
    attribute_columns = {
        name: when(expr(LIVE_CONDITION), col(name)) for name in entity.attributes
    }
    action = expr(f"IF({LIVE_CONDITION}, coalesce(last_action, 'insert'), 'delete')")
    return batch_df.join(existing_keys_df, entity.key, "left").withColumns(
        {**attribute_columns, "last_action": action}
    )
