"""Build the gold report of department salaries against budgets from silver."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from varve.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from varve.days import ONE_DAY, Day, parse_day
from varve.entities import Entity
from varve.hr import DEPARTMENT, DOMAIN, EMPLOYEE
from varve.operators.budgets import department_stats
from varve.operators.state import current_rows, get_state_defining_rows
from varve.sources.lake import Lake
from varve.sources.scratch import ScratchFolder
from varve.sources.tables import DayPartitionedTable, FullRefreshTable

log = logging.getLogger(__name__)

ENTITIES = (EMPLOYEE, DEPARTMENT)

REPORT_SCHEMA = {
    "department_id": "string",
    "name": "string",
    "total_salary": "double",
    "budget": "double",
    "salary_pct_budget": "double",
}


def current_report_table(lake: Lake) -> FullRefreshTable:
    """Return the gold table that holds the latest report."""
    return FullRefreshTable(lake.gold(DOMAIN, "department_stats"), REPORT_SCHEMA)


def dated_reports_table(lake: Lake) -> DayPartitionedTable:
    """Return the gold table of reports partitioned by day."""
    return DayPartitionedTable(
        lake.gold(DOMAIN, "department_stats_by_day"), {**REPORT_SCHEMA, "ds": "date"}
    )


def publish(lake: Lake, run_day: Day) -> None:
    """Rebuild the current report from all silver days. ``run_day`` is only used for logging."""
    log.info("publishing the department report for the run of %s", parse_day(run_day))
    current_report_table(lake).replace(_build_report(lake, date.max))


def publish_as_of(lake: Lake, day: Day) -> None:
    """Write the point-in-time report for ``day`` to its partition. Later days do not affect it."""
    day = parse_day(day)
    _write_dated_report(lake, _build_report(lake, day), day)


def publish_due_reports(lake: Lake, merged: Mapping[str, Collection[date]]) -> None:
    """Write each due report to its day's partition and publish the latest as the current report.

    Both entities must be in silver for a day, or its report would mix data from two days. Such a day is
    due if it was just merged or is newer than every stored report, which catches up after an interrupted run.

    Args:
        merged: the days that were just merged, by entity name.
    """
    ready_days = sorted(
        set.intersection(*[set(lake.silver(entity).days()) for entity in ENTITIES])
    )
    last_report_day = dated_reports_table(lake).last_day()
    overdue_days = (
        ready_days[-1:]
        if last_report_day is None
        else [day for day in ready_days if day > last_report_day]
    )
    merged_days = {day for entity in ENTITIES for day in merged.get(entity.name, ())}
    if due_days := sorted(merged_days.intersection(ready_days).union(overdue_days)):
        _backfill_reports(lake, due_days[:-1])
        publish_daily_report(lake, due_days[-1])


def publish_daily_report(lake: Lake, day: date) -> None:
    """Overwrite the current report with the report for ``day``, then copy it to that day's partition."""
    current_table = current_report_table(lake)
    current_table.replace(_build_report(lake, day))
    _write_dated_report(lake, current_table.read(), day)


def report_from(histories: Iterable[DataFrame]) -> DataFrame:
    """Build the report from the current rows of each history, given in ``ENTITIES`` order."""
    return department_stats(*map(current_rows, histories, ENTITIES))


def _build_report(lake: Lake, day: date) -> DataFrame:
    return report_from(lake.silver(entity).read_for_state(day) for entity in ENTITIES)


def _write_dated_report(lake: Lake, report: DataFrame, day: date) -> None:
    dated_reports_table(lake).replace_days(
        report.withColumn("ds", lit(day)), [day], rebalance=False
    )


def _backfill_reports(lake: Lake, days: Sequence[date]) -> None:
    """Write the reports for ``days`` in batches. The days must be in ascending order.

    The silver snapshot may be newer than these days, so the state is checkpointed between batches. This
    keeps the cost linear in the number of days; reading the full history for each day would be quadratic.
    """
    checkpoints: dict[Entity, tuple[date, DataFrame]] = {}

    def read_history(entity: Entity, day: date) -> DataFrame:
        if entity not in checkpoints:
            return lake.silver(entity).read_for_state(day)
        checkpoint_day, state = checkpoints[entity]
        return state.unionByName(
            lake.silver(entity).read(checkpoint_day + ONE_DAY, day)
        )

    def write_report(day: date) -> None:
        _write_dated_report(
            lake, report_from(read_history(entity, day) for entity in ENTITIES), day
        )

    with ScratchFolder(lake.spark, "reports") as scratch:
        for batch_index, batch in enumerate(batched(days, MAX_CONCURRENT_JOBS)):
            for entity in ENTITIES if batch_index else ():
                checkpoints[entity] = batch[0], scratch.keep(
                    get_state_defining_rows(read_history(entity, batch[0]), entity)
                )
            map_concurrently(lake.spark, write_report, batch)
