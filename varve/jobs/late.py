"""Two strategies for handling a late-arriving load, dated before the latest day in silver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from varve.days import ONE_DAY, Day, parse_day
from varve.entities import Entity
from varve.errors import MissingLoad
from varve.functions.calendar import on_days
from varve.jobs.catch_up import get_completed_days
from varve.operators import changes
from varve.sources.lake import Lake
from varve.sources.scratch import materialize


def merge_guarded(lake: Lake, entity: Entity | str, day: Day) -> DataFrame:
    """Apply a late load's updates to keys that have no newer version, without inserting or deleting keys.

    Returns every differing row with its ``verdict``, including stale rows.
    """
    entity, day = lake.entity(entity), parse_day(day)
    silver = lake.silver(entity)
    load_df = lake.bronze(entity).read_days([day])
    classified_df = materialize(
        changes.classify_late_updates(silver.read_for_state(), load_df, entity, day)
    )

    metadata_columns = {"ds": lit(day), "change_kind": lit("modified")}
    updates_df = classified_df.filter("verdict = 'applied'").withColumns(
        metadata_columns
    )
    unchanged_df = silver.read_days([day]).join(updates_df, entity.key, "left_anti")
    _mark_pending(lake, entity, day)
    silver.replace_days(unchanged_df.unionByName(updates_df, allowMissingColumns=True))
    return classified_df


def splice_day(
    lake: Lake, entity: Entity | str, day: Day, *, always_revert: bool = False
) -> list[date]:
    """Backfill a missed day into silver without changing the state as of any other day.

    Rewrites that day's partition and the next one, which reverts to the previously stored state, and
    returns the days written. The operation is idempotent.

    Args:
        always_revert: write the next day even if silver has not reached it.
    """
    entity, day = lake.entity(entity), parse_day(day)
    bronze = lake.bronze(entity)
    silver = lake.silver(entity)
    if not bronze.has_day(day):
        raise MissingLoad(f"bronze has no {entity.name} load for {day}")
    days = (
        [day, day + ONE_DAY]
        if always_revert or (silver.last_day() or day) > day
        else [day]
    )
    history_df = silver.read_for_state(day - ONE_DAY).unionByName(
        silver.read_days(days)
    )
    backfilled_df = changes.backfill_load(
        history_df, bronze.read_days([day]), entity, day
    )
    _mark_pending(lake, entity, *days)
    silver.replace_days(backfilled_df.filter(on_days(days)), days)
    return days


def _mark_pending(lake: Lake, entity: Entity, *days: date) -> None:
    """Mark any of ``days`` after the last completed silver day as unfinished.

    Otherwise a catch-up would skip the pending loads up to those days.
    """
    last_completed_day = max(get_completed_days(lake, entity), default=date.min)
    for day in days:
        if day > last_completed_day:
            lake.ledger(entity).start(day)
