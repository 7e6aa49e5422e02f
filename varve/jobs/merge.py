"""Merge bronze full loads into silver as change records."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from varve.concurrency import run_concurrently
from varve.days import ONE_DAY, Day, parse_day, parse_range
from varve.entities import Entity
from varve.errors import MissingLoad, OutOfOrderLoad
from varve.functions.calendar import on_days
from varve.jobs.comparison import LoadDiff, ChangeCounts, compared
from varve.jobs.holds import MAX_MISSING_RATIO, get_held_days, hold_back
from varve.jobs.maintenance import take_snapshot
from varve.operators import changes, delta, keys
from varve.operators.state import get_state_as_of
from varve.sources.lake import Lake
from varve.sources.scratch import written_out

# Take a new snapshot once this many daily partitions have accumulated since the last one.
DAYS_PER_SNAPSHOT = 30


def merge_day(
    lake: Lake, entity: Entity | str, day: Day, *, backdated: bool = False
) -> None:
    """Diff a day's bronze load against the prior silver state and write the changes to that day's partition.

    An entity's first load is written to silver unchanged. In later loads, rows with null keys are
    quarantined, but duplicate keys are not deduplicated. The target partition is never read, so a rerun
    overwrites it cleanly and a failed rerun leaves it intact. Merging a held day releases its hold.

    Args:
        backdated: allow a day before the latest in silver, even though this changes the state that
            later days were diffed against. See ``varve.jobs.late`` for safer alternatives.
    """
    day = parse_day(day)
    entity = lake.entity(entity).on(day)
    bronze = lake.bronze(entity)
    silver = lake.silver(entity)
    if not bronze.has_day(day):
        raise MissingLoad(f"bronze has no {entity.name} load for {day}")
    if not backdated and (silver.last_day() or day) > day:
        raise OutOfOrderLoad(f"silver already holds {entity.name} days after {day}")

    lake.ledger(entity).release(day)
    load = bronze.read_days([day])
    if not silver.existed_before(day):
        silver.replace_days(
            load.withColumn("change_kind", lit("added")), [day], rebalance=False
        )
        return
    history = silver.read_for_state(day - ONE_DAY)
    with written_out(delta.diff_with_ties(history, load, entity)) as diff_df:
        changes_df = delta.compute_changes_with_ties(
            history, load, entity, day, diff_df
        )
        _write_day(
            lake,
            entity,
            day,
            changes_df,
            keys.get_null_key_rows(load, entity).hint("rebalance"),
        )


def merge_checked_day(
    lake: Lake, entity: Entity, day: date, *, guard: bool = False
) -> bool:
    """Like ``merge_day``, but keep only the last row per key and quarantine the rest.

    Also refreshes the snapshot periodically, so the cost of a merge does not grow with the history.

    Args:
        guard: if the load deletes more than 20% of the keys, put it on hold and return False.
    """
    with _diff_day(lake, entity.on(day), day) as comparison:
        return _write_diff(lake, entity.on(day), day, comparison, guard)


def merge_day_with_counts(
    lake: Lake, entity: Entity, day: date, *, guard: bool = False
) -> ChangeCounts | None:
    """Like ``merge_checked_day``, but return change counts for the ledger, or None if the load is held."""
    with _diff_day(lake, entity.on(day), day) as comparison:
        write_changes = partial(
            _write_diff, lake, entity.on(day), day, comparison, guard
        )
        merged, counts = run_concurrently(lake.spark, write_changes, comparison.counts)
    return counts if merged else None


def rebuild_history(
    lake: Lake, entity: Entity | str, first_day: Day | None = None
) -> None:
    """Rebuild the silver history from the bronze loads in a single pass instead of day by day.

    Held loads are treated as never delivered.

    Args:
        first_day: keep the silver partitions before this day and rebuild from their final state. Use
            this to apply a corrected past load or remove a bad one. Required if silver starts
            earlier than bronze, to prevent accidental loss of history.
    """
    entity = lake.entity(entity)
    bronze = lake.bronze(entity)
    silver = lake.silver(entity)
    start, _ = parse_range(first_day, None)
    bronze_days, silver_days = (
        [day for day in table.days() if day >= start] for table in (bronze, silver)
    )
    if (
        first_day is None
        and silver_days
        and silver_days[0] < min(bronze_days, default=date.max)
    ):
        raise MissingLoad(
            f"bronze does not go back to {silver_days[0]} as silver does; name the first day"
        )
    days = sorted(set(bronze_days) - get_held_days(lake, entity, bronze_days))
    loads, load_days = bronze.read_days(days), days
    if first_day is not None:
        loads = loads.unionByName(
            read_snapshot_as_load(lake, entity, start - ONE_DAY),
            allowMissingColumns=True,
        )
        load_days = [start - ONE_DAY, *days]
    with written_out(
        changes.detect_fingerprint_changes(loads, entity, load_days).filter(
            on_days(days)
        )
    ) as diff_df:
        changes_df = changes.resolve_fingerprint_changes(loads, diff_df, entity)
        silver.replace_days(changes.to_history_rows(changes_df), {*days, *silver_days})


def read_snapshot_as_load(lake: Lake, entity: Entity, day: date) -> DataFrame:
    """Return the silver state as of ``day``, shaped like that day's load plus ``ds_first``."""
    state = get_state_as_of(lake.silver(entity).read_for_state(day), entity)
    return state.select(
        "row_id", *entity.columns, "row_hash", "ds_first", lit(day).alias("ds")
    )


def _diff_day(
    lake: Lake, entity: Entity, day: date
) -> AbstractContextManager[LoadDiff]:
    silver = lake.silver(entity)
    previous_day = day - ONE_DAY
    snapshot_day = silver.snapshot_day() or date.min
    if (
        sum(snapshot_day < silver_day < day for silver_day in silver.days())
        >= DAYS_PER_SNAPSHOT
    ):
        take_snapshot(lake, entity, previous_day)
    history = (
        silver.read_for_state(previous_day) if silver.existed_before(day) else None
    )
    return compared(history, lake.bronze(entity).read_days([day]), entity, day)


def _write_diff(
    lake: Lake, entity: Entity, day: date, comparison: LoadDiff, guard: bool
) -> bool:
    if guard and (counts := comparison.counts()).deletes_more_than(MAX_MISSING_RATIO):
        hold_back(lake, entity, day, counts.n_deleted)
        return False
    lake.ledger(entity).release(day)
    _write_day(lake, entity, day, comparison.changed, comparison.set_aside)
    return True


def _write_day(
    lake: Lake, entity: Entity, day: date, changes_df: DataFrame, rejected_df: DataFrame
) -> None:
    run_concurrently(
        lake.spark,
        lambda: lake.silver(entity).replace_days(changes_df, [day], rebalance=False),
        lambda: lake.quarantined_rows(entity).replace_days(
            rejected_df, [day], rebalance=False
        ),
    )
