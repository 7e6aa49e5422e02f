"""Queries over the change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from varve.days import Day, parse_day
from varve.hr import DEPARTMENT, EMPLOYEE, REGISTRY
from varve.operators import changes, history, state
from varve.operators.reshape import union_entities
from varve.plans.columns import history_columns, state_columns
from varve.sources.extract import Extract


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current employee rows."""
    employees = Extract(spark, data_dir).history_for_state(EMPLOYEE)
    return state.current_rows(employees, EMPLOYEE).select(*state_columns(EMPLOYEE))


def state_as_of(
    spark: SparkSession, data_dir: str, day: Day = "2024-06-30"
) -> DataFrame:
    """Return a snapshot of the employee table as of ``day``."""
    employees = Extract(spark, data_dir).history_for_state(EMPLOYEE, parse_day(day))
    return state.current_rows(employees, EMPLOYEE, parse_day(day)).select(
        *state_columns(EMPLOYEE)
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows and tie count for every department, including deleted ones."""
    latest = state.latest_rows_with_ties(
        Extract(spark, data_dir).history(DEPARTMENT), DEPARTMENT
    )
    return latest.select(*history_columns(DEPARTMENT), "n_tied", "n_change_days")


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee history as an SCD Type 2 dimension, with a validity period for each version."""
    periods = state.get_validity_periods(
        Extract(spark, data_dir).history(EMPLOYEE), EMPLOYEE
    )
    is_current = isnull("valid_to").alias("is_current")
    return periods.select(
        *EMPLOYEE.columns, "ds_first", "valid_from", "valid_to", is_current
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily changes by kind for every entity, with the resulting number of live ids."""
    extract = Extract(spark, data_dir)
    return union_entities(
        REGISTRY, lambda entity: history.change_counts(extract.history(entity), entity)
    )


def key_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee id's lifespans in the source. Reappearing after a deletion starts a new one."""
    return history.get_key_lifespans(
        Extract(spark, data_dir).history(EMPLOYEE), EMPLOYEE
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of employee changes, with the date and old and new values."""
    return history.get_column_changes(
        Extract(spark, data_dir).history(EMPLOYEE), EMPLOYEE
    )


def change_noise(
    spark: SparkSession, data_dir: str, undone_within_days: int = 7
) -> DataFrame:
    """Count cosmetic and quickly reverted updates for each employee column."""
    return history.change_noise(
        Extract(spark, data_dir).history(EMPLOYEE), EMPLOYEE, undone_within_days
    )


def net_changes(
    spark: SparkSession,
    data_dir: str,
    earlier: Day = "2024-03-31",
    later: Day = "2024-09-30",
) -> DataFrame:
    """Return the net changes to the employee table between two days."""
    employees = Extract(spark, data_dir).history(EMPLOYEE)
    return changes.net_changes(
        employees, EMPLOYEE, parse_day(earlier), parse_day(later)
    )


def tracked_column_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of non-PII columns. Changes to PII alone do not create a new version."""
    tracked_columns = [
        name for name in EMPLOYEE.attributes if name not in EMPLOYEE.personal
    ]
    return history.spans(
        Extract(spark, data_dir).history(EMPLOYEE), EMPLOYEE, tracked_columns
    )
