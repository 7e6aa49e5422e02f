"""Streaming jobs that consume change records from entity history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from varve.concurrency import run_concurrently
from varve.entities import Entity
from varve.hr import DEPARTMENT, DOMAIN, EMPLOYEE
from varve.jobs.incremental_report import (
    INPUT_COLUMNS,
    stage_changes,
    build_staged_report,
)
from varve.jobs.reports import current_report_table
from varve.operators.state import (
    LIVE_CONDITION,
    last_versions,
    filter_by_keys,
    get_version_transitions,
)
from varve.sources.frames import conform_to_schema, history_schema, create_empty_df
from varve.sources.lake import Lake
from varve.sources.tables import FullRefreshTable
from varve.sources.versioned import Tables
from varve.streaming.runner import TableStream


class ServingTable(TableStream):
    """Maintains an entity's current state from change records that may arrive out of order.

    Tombstones are retained in storage and filtered out on read, so an older, late-arriving record
    cannot restore a deleted key.
    """

    def __init__(self, lake: Lake, entity: Entity | str):
        self._entity = lake.entity(entity)
        self._schema = history_schema(self._entity)
        self._newest = partial(last_versions, entity=self._entity)
        super().__init__(lake, f"{self._entity.name}_serving")

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        if parts := self.committed().get("versions"):
            versions = self.store.read_upserted(parts, self._newest)
        else:
            versions = create_empty_df(self.lake.spark, self._schema)
        return versions.filter(LIVE_CONDITION).select(
            *self._entity.columns, "ds_first", "ds"
        )

    def advance(self, tables: Tables, batch: DataFrame, batch_id: int) -> Tables:
        updates = conform_to_schema(batch, self._schema)
        return {
            "versions": self.store.stage_upsert(
                tables.get("versions", []), updates, self._newest
            )
        }


class LiveReport(TableStream):
    """Refreshes the gold report from employee and department changes that may arrive out of order."""

    def __init__(self, lake: Lake):
        super().__init__(lake, "department_stats_live")

    @staticmethod
    def combine(employees: DataFrame, departments: DataFrame) -> DataFrame:
        """Union both entities into a single stream for ``start``, so they share a checkpoint."""
        tagged_dfs = [
            df.select(lit(entity.name).alias("entity"), *INPUT_COLUMNS[entity])
            for entity, df in ((EMPLOYEE, employees), (DEPARTMENT, departments))
        ]
        return tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the batch and publish the report.

        Replayed batches publish too, since a failure may have occurred between commit and publish.
        """
        super().apply_batch(batch, batch_id)
        tables = self.committed()
        if not any(
            self.store.read(tables[entity.name]).isEmpty() for entity in INPUT_COLUMNS
        ):
            current_report_table(self.lake).replace(
                build_staged_report(self.store, tables)
            )

    def advance(self, tables: Tables, batch: DataFrame, batch_id: int) -> Tables:
        changes = {
            entity: batch.filter(col("entity") == entity.name)
            for entity in INPUT_COLUMNS
        }
        return stage_changes(self.store, tables, changes)


class SalaryAlerts(TableStream):
    """Emits alerts for salary changes exceeding ``percent``. Expects complete days in ascending order.

    Each batch writes its alerts to its own gold partition before committing the updated salary state.
    A replayed batch overwrites that partition, so alerts are neither lost nor duplicated.
    """

    INPUT = {
        "row_id": "bigint",
        "employee_id": "string",
        "salary": "decimal(18,2)",
        "ds_deleted": "date",
        "ds": "date",
    }
    _ALERTS = {
        "employee_id": "string",
        "ds": "date",
        "previous_ds": "date",
        "old_salary": "decimal(18,2)",
        "new_salary": "decimal(18,2)",
    }

    def __init__(self, lake: Lake, percent: int = 25):
        super().__init__(lake, "salary_alerts")
        self._percent = percent
        self._folder = lake.gold(DOMAIN, "salary_alerts")

    def read(self) -> DataFrame:
        """Read all alerts emitted so far."""
        return FullRefreshTable(self._folder, self._ALERTS).read().select(*self._ALERTS)

    def advance(self, tables: Tables, batch: DataFrame, batch_id: int) -> Tables:
        updates = conform_to_schema(batch, self.INPUT)
        state_parts = tables.get("salaries", [])
        versions = updates.withColumn("is_new", lit(True))
        if state_parts:
            previous_versions = filter_by_keys(
                self.store.read(state_parts), updates, EMPLOYEE
            )
            versions = versions.unionByName(
                previous_versions.withColumn("is_new", lit(False))
            )
        alerts = (
            get_version_transitions(versions, EMPLOYEE, "ds", "salary")
            .withColumnsRenamed(
                {"previous_salary": "old_salary", "salary": "new_salary"}
            )
            .filter("is_new AND live AND was_live")
            .filter(
                f"abs(new_salary - old_salary) * 100 > abs(old_salary) * {self._percent}"
            )
        )
        alerts_table = FullRefreshTable(
            self._folder / f"batch={batch_id}", self._ALERTS
        )
        updated_parts, _ = run_concurrently(
            self.lake.spark,
            lambda: self.store.stage_upsert(
                state_parts, updates, partial(last_versions, entity=EMPLOYEE)
            ),
            lambda: alerts_table.replace(alerts.hint("rebalance")),
        )
        return {"salaries": updated_parts}
