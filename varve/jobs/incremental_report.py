"""Update the gold report incrementally from new history rows, without rescanning the full history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from varve.concurrency import run_concurrently
from varve.days import ONE_DAY, Day, parse_day
from varve.entities import Entity
from varve.errors import OutOfOrderLoad
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.operators import budgets
from varve.operators.state import (
    LIVE_CONDITION,
    compute_current_rows_delta,
    latest_rows,
)
from varve.sources.lake import Lake
from varve.sources.versioned import Part, Tables, Version, VersionedStore

# The history columns that the report depends on.
INPUT_COLUMNS = {
    EMPLOYEE: ["employee_id", "department", "salary", "ds_deleted", "ds"],
    DEPARTMENT: ["department_id", "name", "budget", "ds_deleted", "ds"],
}


class IncrementalReport:
    """The report as of a given day. Each run commits one version, including the state for the next run."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._store = lake.store("department_stats_incremental")

    def read(self, version: Version) -> DataFrame:
        return self._store.read(version.tables["report"])

    def advance_to(self, day: Day) -> Version:
        """Update the report through ``day``. Only the first call reads the full history."""
        day = parse_day(day)
        parent = self._store.latest()
        since = parse_day(parent.note["ds"]) + ONE_DAY if parent else date.min
        if day < since:
            if parent.note["ds"] == str(day):
                return parent
            raise OutOfOrderLoad(f"the report is already at {parent.note['ds']}")

        changes = {
            entity: self._lake.silver(entity).read(since, day)
            for entity in INPUT_COLUMNS
        }
        tables = stage_changes(self._store, parent.tables if parent else {}, changes)
        report_part = self._store.stage(build_staged_report(self._store, tables))
        version = self._store.commit(
            parent, {**tables, "report": [report_part]}, ds=str(day)
        )
        self._store.discard_superseded()
        return version


def stage_changes(
    store: VersionedStore, tables: Tables, changes: Mapping[Entity, DataFrame]
) -> Tables:
    """Apply ``changes`` and stage each entity's latest rows and the payroll per department name.

    Changes may arrive out of order: tombstones are retained so that an older row cannot restore a
    deleted key. The payroll is adjusted using only the employees in ``changes``.
    """
    changes = {
        entity: changes[entity].select(columns)
        for entity, columns in INPUT_COLUMNS.items()
    }

    def upsert(entity: Entity) -> list[Part]:
        deduplicate = partial(latest_rows, entity=entity)
        return store.stage_upsert(
            tables.get(entity.name, []), changes[entity], deduplicate
        )

    def update_payroll() -> list[Part]:
        employee_delta_df = compute_current_rows_delta(
            store.read(tables["employee"]), changes[EMPLOYEE], EMPLOYEE
        )
        combined_df = store.read(tables["payroll"]).unionByName(
            budgets.compute_payroll_delta(employee_delta_df)
        )
        return [store.stage(budgets.sum_payrolls(combined_df))]

    upserts = [partial(upsert, entity) for entity in (EMPLOYEE, DEPARTMENT)]
    if tables:
        employee_parts, department_parts, payroll_parts = run_concurrently(
            store.spark, *upserts, update_payroll
        )
    else:
        employee_parts, department_parts = run_concurrently(store.spark, *upserts)
        payroll_parts = [
            store.stage(
                budgets.aggregate_payroll(
                    store.read(employee_parts).filter(LIVE_CONDITION)
                )
            )
        ]
    return {
        "employee": employee_parts,
        "department": department_parts,
        "payroll": payroll_parts,
    }


def build_staged_report(store: VersionedStore, tables: Tables) -> DataFrame:
    """Build the gold report from the tables staged by ``stage_changes``."""
    departments_df = store.read_upserted(
        tables["department"], partial(latest_rows, entity=DEPARTMENT)
    )
    report_df = budgets.compare_to_budget(
        store.read(tables["payroll"]), departments_df.filter(LIVE_CONDITION)
    )
    return report_df.select("department_id", *budgets.REPORT_COLUMNS)
