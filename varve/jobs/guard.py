"""Completeness checks that hold back truncated loads.

A key missing from a full load is treated as deleted, so a truncated file looks like a mass deletion.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, lit, when

from varve.days import ONE_DAY, Day, parse_range
from varve.entities import Entity
from varve.functions.calendar import previous_load_day
from varve.jobs.holds import MAX_MISSING_RATIO, hold_back
from varve.jobs.merge import rebuild_history, read_snapshot_as_load
from varve.operators.keys import summarize_key_presence
from varve.sources.lake import Lake
from varve.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class CompletenessResult:
    """The result of comparing a load with its baseline, the last accepted load before it."""

    ds: date
    n_ids: int
    baseline_ds: date | None = None
    n_missing: int | None = None
    missing_share: float | None = None
    accepted: bool = True


def rebuild_from_sound_loads(
    lake: Lake,
    entity: Entity | str,
    first_day: Day | None = None,
    max_missing: Fraction = MAX_MISSING_RATIO,
) -> list[CompletenessResult]:
    """Check the bronze loads for completeness and rebuild silver from only the accepted ones.

    Rejected loads are recorded as held back, so later catch-ups and rebuilds skip them.

    Args:
        first_day: leave silver unchanged before this day and use that state as the initial baseline.
    """
    entity = lake.entity(entity)
    if first_day is None:
        results = check_load_completeness(
            lake.bronze(entity).read(), entity, lake.bronze(entity).days(), max_missing
        )
    else:
        results = check_completeness_against_silver(
            lake, entity, first_day, None, max_missing
        )
    for result in results:
        if result.accepted:
            lake.ledger(entity).release(result.ds)
        else:
            hold_back(lake, entity, result.ds, result.n_missing)
    rebuild_history(lake, entity, first_day)
    return results


def check_completeness_against_silver(
    lake: Lake,
    entity: Entity,
    first_day: Day,
    last_day: Day | None = None,
    max_missing: Fraction = MAX_MISSING_RATIO,
) -> list[CompletenessResult]:
    """Check a range of loads for completeness, using the preceding silver state as the initial baseline."""
    first, last = parse_range(first_day, last_day)
    bronze = lake.bronze(entity)
    baseline_day = first - ONE_DAY
    days = [day for day in bronze.days() if first <= day <= last]
    loads_df = bronze.read_days(days).unionByName(
        read_snapshot_as_load(lake, entity, baseline_day), allowMissingColumns=True
    )
    return check_load_completeness(
        loads_df, entity, [baseline_day, *days], max_missing
    )[1:]


def check_load_completeness(
    loads_df: DataFrame,
    entity: Entity,
    days: Sequence[date],
    max_missing: Fraction = MAX_MISSING_RATIO,
) -> list[CompletenessResult]:
    """Accept each load whose fraction of missing baseline keys is at most ``max_missing``.

    Each result depends on the previous ones, but the loads are scanned only once. All comparisons use
    a key presence summary, with one aggregation for consecutive loads and one more per run of rejections.
    """
    with ScratchFolder(loads_df.sparkSession, "guard") as scratch:
        presence_df = scratch.keep(summarize_key_presence(loads_df, entity))
        previous_load_overlaps = _count_key_overlaps(
            presence_df, previous_load_day(days)
        )
        results: list[CompletenessResult] = []
        baseline, overlaps = None, previous_load_overlaps
        for day in sorted(days):
            result = _evaluate_completeness(
                day, *overlaps.get(day, (0, 0)), baseline, max_missing
            )
            results.append(result)
            if result.accepted:
                baseline, overlaps = result, previous_load_overlaps
            elif overlaps is previous_load_overlaps:
                overlaps = _count_key_overlaps(presence_df, lit(baseline.ds))
        return results


def _evaluate_completeness(
    day: date,
    n_ids: int,
    n_shared: int,
    baseline: CompletenessResult | None,
    max_missing: Fraction,
) -> CompletenessResult:
    if baseline is None:
        return CompletenessResult(day, n_ids)
    n_missing = baseline.n_ids - n_shared
    missing_ratio = Fraction(n_missing, baseline.n_ids or 1)
    return CompletenessResult(
        day,
        n_ids,
        baseline.ds,
        n_missing,
        float(missing_ratio),
        missing_ratio <= max_missing,
    )


def _count_key_overlaps(
    presence_df: DataFrame, baseline_day: Column
) -> dict[date, tuple[int, int]]:
    """Return each load day's key count and the number of those keys also present on ``baseline_day``."""
    shared_count = when(array_contains("days", baseline_day), col("n_keys")).otherwise(
        0
    )
    by_day = presence_df.withColumn("ds", explode("days")).groupBy("ds")
    return {
        day: (n_keys, n_shared)
        for day, n_keys, n_shared in by_day.agg(
            F.sum("n_keys"), F.sum(shared_count)
        ).collect()
    }
