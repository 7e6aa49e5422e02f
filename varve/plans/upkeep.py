"""Queries for maintaining a stored history and publishing it to downstream consumers."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from varve.days import Day, parse_day
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.jobs import maintenance, privacy
from varve.jobs.current_table import CurrentTable
from varve.jobs.export import export_day
from varve.jobs.rehearse import RECIPES
from varve.jobs.transactions import PinnedVersion, TransactionalLake
from varve.operators.privacy import measure_reidentification_risk
from varve.operators.state import get_state_as_of
from varve.operators.synthetic import simulate_changes
from varve.plans.columns import history_columns
from varve.sources.extract import Extract
from varve.sources.lake import Lake
from varve.sources.scratch import ScratchFolder


def current_table_upsert(
    spark: SparkSession, data_dir: str, first_batch: Day = "2024-09-30"
) -> DataFrame:
    """Build a table of current employees as of ``first_batch``, then upsert later changes by month."""
    lake = Extract(spark, data_dir).trial_lake(history=True)
    table = CurrentTable(lake, "employee")
    table.merge_until(first_batch)
    pending_days = [
        day for day in lake.silver(EMPLOYEE).days() if day > parse_day(first_batch)
    ]
    month_ends = {
        day.replace(day=monthrange(day.year, day.month)[1]) for day in pending_days
    }
    for month_end in sorted(month_ends):
        table.merge_until(month_end)
    return table.read()


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the employee history by removing duplicate, superseded and no-op changes."""
    lake = Extract(spark, data_dir).trial_lake(history=True)
    maintenance.compact(lake, "employee")
    return lake.silver(EMPLOYEE).read().select("row_id", *history_columns(EMPLOYEE))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the employee history to satisfy the invariants checked by the integrity audit."""
    lake = Extract(spark, data_dir).trial_lake(history=True)
    maintenance.repair(lake, "employee")
    return lake.silver(EMPLOYEE).read().select("row_id", *history_columns(EMPLOYEE))


def history_retention(
    spark: SparkSession, data_dir: str, cutoff: Day = "2024-07-01"
) -> DataFrame:
    """Expire employee history before ``cutoff``, preserving point-in-time queries from then on."""
    lake = _lake_with_history_copy(spark, data_dir)
    maintenance.expire(lake, "employee", cutoff)
    return lake.silver(EMPLOYEE).read().select("row_id", *history_columns(EMPLOYEE))


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the employee history with its PII columns hashed."""
    lake = Extract(spark, data_dir).trial_lake(history=True)
    privacy.publish_masked(lake, "employee")
    return privacy.masked_history_table(lake, EMPLOYEE).read()


def reidentification_risk(
    spark: SparkSession, data_dir: str, crowd: int = 5
) -> DataFrame:
    """Count the current employees who could be re-identified from the unmasked columns."""
    employees_df = get_state_as_of(
        Extract(spark, data_dir).history_for_state(EMPLOYEE), EMPLOYEE
    )
    return measure_reidentification_risk(employees_df, EMPLOYEE, crowd)


def erase_leavers_pii(
    spark: SparkSession, data_dir: str, day: Day = "2024-12-27"
) -> DataFrame:
    """Erase former employees' PII after the retention period, keeping their rows for reporting."""
    lake = _lake_with_history_copy(spark, data_dir)
    privacy.erase_leavers(lake, "employee", day)
    silver_df = lake.silver(EMPLOYEE).read().fillna({"erased": False})
    return silver_df.select("row_id", *history_columns(EMPLOYEE), "erased")


def full_load_csv_export(
    spark: SparkSession, data_dir: str, day: Day = "2024-06-30"
) -> DataFrame:
    """Recreate a past day's employee CSV file from the history and return each ID with its line."""
    lake = Extract(spark, data_dir).trial_lake(history=True)
    return export_day(
        lake,
        "employee",
        day,
        (ScratchFolder(spark, "export") / EMPLOYEE.file_pattern).uri,
    )


def evolve_snapshot(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Generate a synthetic test load by simulating ``days`` days of changes to the current employees.

    New hires inherit their department and title from an existing employee so that reports include them.
    """
    simulation_config = replace(
        RECIPES[EMPLOYEE.name], inherited=["job_title", "department"]
    )
    employees_df = get_state_as_of(
        Extract(spark, data_dir).history_for_state(EMPLOYEE), EMPLOYEE
    )
    return simulate_changes(employees_df, EMPLOYEE, simulation_config, days)


def transactional_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each pending day's silver and gold as one atomic version, blocking mass deletions.

    The last day is then rolled back and recommitted to exercise recovery. Returns one row per version,
    with the totals visible to a reader of that version.
    """
    lake = TransactionalLake(
        Extract(spark, data_dir).trial_lake(loads=True, history=True)
    )
    lake.commit_pending()
    if (latest_version := lake.pin().version.number) > 1:
        lake.roll_back(latest_version - 1)
        lake.commit_pending()
    return reduce(
        DataFrame.unionByName, [_version_totals(pinned) for pinned in lake.versions()]
    )


def _version_totals(pinned: PinnedVersion) -> DataFrame:
    return pinned.report().select(
        lit(pinned.version.number).alias("version"),
        lit(pinned.action).alias("action"),
        lit(pinned.day).cast("date").alias("ds"),
        lit(pinned.progress[EMPLOYEE].n_live).cast("bigint").alias("n_employees"),
        lit(pinned.progress[DEPARTMENT].n_live).cast("bigint").alias("n_departments"),
        count("*").alias("n_report_rows"),
        F.sum(col("total_salary").cast("decimal(28,2)"))
        .cast("double")
        .alias("total_salary"),
    )


def _lake_with_history_copy(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with a physical copy of the history, for jobs that purge data from its files."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    lake.silver(EMPLOYEE).replace_days(extract.history(EMPLOYEE))
    return lake
