"""Entity resolution for employees and departments with changed or duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.hr import DEPARTMENT, EMPLOYEE
from varve.operators import identity
from varve.operators.state import current_rows, get_state_as_of
from varve.sources.extract import Extract


def rekeyed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day delete and insert pairs that represent the same employee under a new id."""
    return identity.find_rekeyed_ids(Extract(spark, data_dir).history(EMPLOYEE))


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable person id to employee ids linked by shared emails or phone numbers."""
    return identity.resolve_person_ids(Extract(spark, data_dir).history(EMPLOYEE))


def department_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track departments across name and id changes to map outdated names to current ones."""
    return identity.build_department_lineage(
        Extract(spark, data_dir).history(DEPARTMENT)
    )


def department_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelt or outdated department names that exclude employees from the report."""
    extract = Extract(spark, data_dir)
    employees = current_rows(extract.history_for_state(EMPLOYEE), EMPLOYEE)
    return identity.suggest_name_repairs(employees, extract.history(DEPARTMENT))


def near_duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates among current employees, whose salaries are double-counted in the report."""
    return identity.find_near_duplicate_employees(
        get_state_as_of(Extract(spark, data_dir).history_for_state(EMPLOYEE), EMPLOYEE)
    )
