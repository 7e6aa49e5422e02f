"""Data quality checks for the daily loads and the change history."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from varve.concurrency import map_concurrently
from varve.hr import EMPLOYEE, REGISTRY
from varve.jobs import guard, quality
from varve.operators import audits, keys, profiles
from varve.operators.reshape import union_entities
from varve.operators.state import filter_history_until
from varve.sources.extract import Extract
from varve.sources.frames import from_records
from varve.sources.tables import collect_distinct_days

SALARY_BAND = 5000


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the declared data quality rules on every load of every entity."""
    lake = Extract(spark, data_dir).trial_lake(loads=True)
    map_concurrently(spark, lambda entity: quality.check_loads(lake, entity), REGISTRY)
    results_df = union_entities(
        REGISTRY, lambda entity: quality.rule_results_table(lake, entity).read()
    )
    return results_df.select(
        "entity", "ds", "rule_name", "column_name", "n_rows", "n_failed", "passed"
    )


def load_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per load whose department is missing from the department load as of that day."""
    lake = Extract(spark, data_dir).trial_lake(loads=True)
    quality.check_references(lake, "employee")
    results_df = quality.reference_results_table(lake, EMPLOYEE).read()
    return results_df.select("ds", *results_df.drop("ds").columns)


def constraint_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column constraints from earlier loads and report which ones the latest load violates."""
    lake = Extract(spark, data_dir).trial_lake(loads=True)
    result_dfs = map_concurrently(
        spark, lambda entity: quality.check_learned_rules(lake, entity), REGISTRY
    )
    return union_entities(REGISTRY, dict(zip(REGISTRY, result_dfs)).get)


def load_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null employee ids and exact or conflicting duplicates, and select the row to keep."""
    return quality.check_keys(
        Extract(spark, data_dir).trial_lake(loads=True), "employee"
    )


def deletion_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject employee loads that exceed the deletion threshold and return each load's check result."""
    lake = Extract(spark, data_dir).trial_lake(loads=True)
    schema = {
        "ds": "date",
        "n_ids": "bigint",
        "baseline_ds": "date",
        "n_missing": "bigint",
        "missing_share": "double",
        "accepted": "boolean",
    }
    return from_records(
        spark, map(asdict, guard.rebuild_from_sound_loads(lake, "employee")), schema
    )


def null_key_delta_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deletes and inserts between consecutive loads, with and without filtering out null ids."""
    loads_df = Extract(spark, data_dir).loads(EMPLOYEE)
    return keys.audit_null_key_deltas(
        loads_df, EMPLOYEE, collect_distinct_days(loads_df)
    )


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load availability, staleness and report readiness for each entity and day."""
    extract = Extract(spark, data_dir)
    loads_df = union_entities(
        REGISTRY, lambda entity: extract.loads(entity).select("ds")
    )
    return profiles.load_calendar(loads_df, [entity.name for entity in REGISTRY])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's completeness, cardinality, top value count and lengths per employee load."""
    return profiles.column_profile(Extract(spark, data_dir).loads(EMPLOYEE), EMPLOYEE)


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in department, job title and salary between consecutive loads."""
    loads_df = Extract(spark, data_dir).loads(EMPLOYEE)
    categories = {
        "department": col("department"),
        "job_title": col("job_title"),
        "salary": floor(col("salary") / SALARY_BAND),
    }
    return profiles.measure_drift(loads_df, categories, collect_distinct_days(loads_df))


def row_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all employee load rows by row hash to find identical rows across days."""
    return profiles.group_by_content(Extract(spark, data_dir).loads(EMPLOYEE), EMPLOYEE)


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the employee change history that violate its integrity rules."""
    return audits.find_integrity_violations(
        Extract(spark, data_dir).history(EMPLOYEE), EMPLOYEE
    )


def state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the employee history with each load up to its last day and return the mismatched ids."""
    extract = Extract(spark, data_dir)
    history_df = extract.history(EMPLOYEE)
    loads_df = extract.loads(EMPLOYEE)
    last_day = history_df.agg(F.max("ds")).first()[0] or date.min
    covered_days = collect_distinct_days(filter_history_until(loads_df, last_day))
    return audits.reconcile(history_df, loads_df, EMPLOYEE, covered_days)


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which silver received an unusually high or low volume of live rows or tombstones."""
    extract = Extract(spark, data_dir)
    history_df = union_entities(
        REGISTRY, lambda entity: extract.history(entity).select("ds", "ds_deleted")
    )
    return profiles.detect_volume_anomalies(history_df)
