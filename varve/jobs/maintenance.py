"""Maintenance jobs that reduce storage and speed up reads while preserving results for retained days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from varve.days import ONE_DAY, Day, parse_day
from varve.entities import Entity
from varve.operators.history import (
    compact_versions,
    repair_history,
    find_redundant_versions,
)
from varve.operators.state import (
    current_rows,
    get_state_defining_rows,
    key_not_null_condition,
)
from varve.sources.lake import Lake
from varve.sources.scratch import written_out
from varve.sources.tables import collect_distinct_days


def take_snapshot(lake: Lake, entity: Entity | str, day: Day) -> None:
    """Snapshot the state as of ``day``, so later merges and reports can skip the partitions up to it."""
    entity, day = lake.entity(entity), parse_day(day)
    silver = lake.silver(entity)
    silver.store_snapshot(
        get_state_defining_rows(silver.read_for_state(day), entity), day
    )


def compact(lake: Lake, entity: Entity | str) -> None:
    """Remove duplicate, superseded and no-op changes from silver.

    Rows with null keys are quarantined first, and only partitions that lose rows are rewritten. The
    old partitions are kept until all new ones are complete. Any mix of old and new partitions yields
    the same states, so the job is safe to interrupt at any point.
    """
    entity = lake.entity(entity)
    silver = lake.silver(entity)
    null_keys_df = _quarantine_null_keys(lake, entity)
    with written_out(find_redundant_versions(silver.read(), entity)) as redundant_df:
        if days := collect_distinct_days(
            redundant_df.select("ds").union(null_keys_df.select("ds"))
        ):
            silver.replace_days(
                compact_versions(silver.read_days(days), entity, redundant_df), days
            )


def repair(lake: Lake, entity: Entity | str, cutoff: Day = date.min) -> None:
    """Deduplicate silver to one row per key and day, and recompute the first-seen and deletion dates.

    Attribute values are unchanged for every day. Like ``compact``, the job is safe to interrupt.

    Args:
        cutoff: the cutoff of an earlier ``expire`` run, so that keys added on expired days keep their
            first-seen date.
    """
    entity = lake.entity(entity)
    silver = lake.silver(entity)
    _quarantine_null_keys(lake, entity)
    silver.replace_days(
        repair_history(silver.read(), entity, parse_day(cutoff)), silver.days()
    )


def expire(lake: Lake, entity: Entity | str, cutoff: Day) -> None:
    """Delete history before ``cutoff``, keeping only the rows still current at the start of that day.

    Partitions from ``cutoff`` onward are neither read nor written.
    """
    entity, cutoff = lake.entity(entity), parse_day(cutoff)
    silver = lake.silver(entity)
    retained_df = current_rows(silver.read(until=cutoff - ONE_DAY), entity)
    silver.replace_days(retained_df, [day for day in silver.days() if day < cutoff])


def consolidate(lake: Lake, entity: Entity | str, day: Day) -> None:
    """Compact the small files left by streaming ingestion in a completed bronze partition."""
    bronze = lake.bronze(lake.entity(entity))
    day = parse_day(day)
    if bronze.has_day(day):
        bronze.replace_days(bronze.read_days([day]), [day])


def _quarantine_null_keys(lake: Lake, entity: Entity) -> DataFrame:
    null_keys_df = (
        lake.silver(entity).read().filter(f"NOT {key_not_null_condition(entity)}")
    )
    lake.quarantined_history(entity).replace_days(
        null_keys_df.withColumn("reason", lit("null_id"))
    )
    return null_keys_df
