"""Queries that build the silver change history from bronze loads."""

from __future__ import annotations

from collections import Counter
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.days import Day, parse_day
from varve.entities import Entity
from varve.errors import MissingLoad
from varve.functions.calendar import on_days
from varve.hr import EMPLOYEE, REGISTRY
from varve.jobs import late
from varve.jobs.catch_up import catch_up, catch_up_all
from varve.jobs.merge import merge_day, rebuild_history
from varve.operators.changes import diff_consecutive_loads
from varve.operators.reshape import union_entities
from varve.operators.state import versions
from varve.plans.columns import history_columns
from varve.sources.extract import Extract
from varve.sources.stamps import with_row_hash
from varve.sources.tables import collect_distinct_days

PERSON = EMPLOYEE.amended(
    employee_id={"key": False},
    first_name={"key": True},
    last_name={"key": True},
    hire_date={"key": True},
)


def silver_first_load(
    spark: SparkSession, data_dir: str, day: Day = "2024-12-28"
) -> DataFrame:
    """Initialize the employee history by writing the day's load unchanged to an empty silver table."""
    lake = Extract(spark, data_dir).trial_lake(loads=True)
    with suppress(MissingLoad):
        merge_day(lake, "employee", day)
    return lake.silver(EMPLOYEE).read().select(*history_columns(EMPLOYEE))


def bronze_to_silver(
    spark: SparkSession, data_dir: str, day: Day = "2024-12-28"
) -> DataFrame:
    """Diff a day's employee load against the history and write the deleted, added and modified rows."""
    lake = Extract(spark, data_dir).trial_lake(loads=True, history=True)
    written_days = []
    with suppress(MissingLoad):
        merge_day(lake, "employee", day, backdated=True)
        written_days.append(parse_day(day))
    return (
        lake.silver(EMPLOYEE)
        .read_days(written_days)
        .select(*history_columns(EMPLOYEE), "change_kind")
    )


def silver_rerun_day(
    spark: SparkSession, data_dir: str, day: Day = "2024-12-27"
) -> DataFrame:
    """Reprocess an already merged day with its corrected load and return the full history."""
    lake = Extract(spark, data_dir).trial_lake(loads=True, history=True)
    silver = lake.silver(EMPLOYEE)
    silver.replace_days(silver.read_days([parse_day(day)]))
    with suppress(MissingLoad):
        merge_day(lake, "employee", day, backdated=True)
    return silver.read().select(*history_columns(EMPLOYEE))


def silver_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending employee loads in date order and return the new history rows."""
    lake = Extract(spark, data_dir).trial_lake(loads=True, history=True)
    merged_df = lake.silver(EMPLOYEE).read_days(catch_up(lake, "employee"))
    return merged_df.select(*history_columns(EMPLOYEE), "change_kind")


def catch_up_resume(spark: SparkSession, data_dir: str, stop_on: int = 3) -> DataFrame:
    """Interrupt each entity's catch-up partway through a day, resume it and return the ledger."""
    lake = Extract(spark, data_dir).trial_lake(loads=True, history=True)
    days_written: Counter[Entity] = Counter()

    def inject_failure(entity: Entity, day: date) -> None:
        days_written[entity] += 1
        if days_written[entity] == stop_on:
            raise InterruptedError(f"{entity.name} stopped during {day}")

    with suppress(InterruptedError):
        catch_up_all(lake, inspect=inject_failure)
    catch_up_all(lake)
    return union_entities(REGISTRY, lambda entity: lake.ledger(entity).read())


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full employee history from all stored loads in one pass."""
    lake = Extract(spark, data_dir).trial_lake(loads=True)
    rebuild_history(lake, "employee")
    return lake.silver(EMPLOYEE).read().select(*history_columns(EMPLOYEE))


def history_replay(
    spark: SparkSession, data_dir: str, first_day: Day = "2024-12-27"
) -> DataFrame:
    """Rebuild the employee history from a corrected day onward in one pass and return the rewritten rows."""
    lake = Extract(spark, data_dir).trial_lake(loads=True, history=True)
    rebuild_history(lake, "employee", first_day)
    rewritten_df = lake.silver(EMPLOYEE).read(since=parse_day(first_day))
    return rewritten_df.select(*history_columns(EMPLOYEE), "change_kind")


def late_load_guard(
    spark: SparkSession, data_dir: str, day: Day = "2024-12-23"
) -> DataFrame:
    """Merge a late-arriving load without overwriting newer versions and return each row's verdict."""
    lake = Extract(spark, data_dir).trial_lake(loads=True, history=True)
    verdicts_df = late.merge_guarded(lake, "employee", day)
    return verdicts_df.select(*EMPLOYEE.columns, "ds_first", "current_ds", "verdict")


def late_load_splice(
    spark: SparkSession, data_dir: str, day: Day = "2024-12-23"
) -> DataFrame:
    """Backfill a missed day in the middle of the history and return the two rewritten partitions."""
    lake = Extract(spark, data_dir).trial_lake(loads=True, history=True)
    rewritten_days = []
    with suppress(MissingLoad):
        rewritten_days = late.splice_day(lake, "employee", day, always_revert=True)
    return (
        lake.silver(EMPLOYEE)
        .read_days(rewritten_days)
        .select(*EMPLOYEE.columns, "ds", "change_kind")
    )


def composite_key_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily changes using a composite key of first name, last name and hire date."""
    loads_df = Extract(spark, data_dir).loads(PERSON)
    days = collect_distinct_days(loads_df)
    hashed_df = with_row_hash(loads_df, PERSON).select(
        *PERSON.key, "employee_id", "row_hash", "row_id", "ds"
    )
    changes_df = diff_consecutive_loads(
        versions(hashed_df, PERSON).drop("row_id"), PERSON, days, ["row_hash"]
    )
    return changes_df.filter(on_days(days[1:])).select(
        "last_name",
        "first_name",
        "hire_date",
        "ds",
        "change_kind",
        col("old.employee_id").alias("old_employee_id"),
        col("new.employee_id").alias("new_employee_id"),
    )
