"""End-to-end pipelines from landing files to the silver and gold layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.concurrency import map_concurrently
from varve.days import ONE_DAY
from varve.entities import Entity, Field
from varve.hr import APPLICATION, DEPARTMENT, EMPLOYEE, REGISTRY
from varve.jobs import reports
from varve.jobs.chain import run_landed_days
from varve.jobs.ingest import ingest, get_latest_per_day, filter_valid_deliveries
from varve.jobs.merge import rebuild_history
from varve.operators.audits import find_false_deletions
from varve.operators.reshape import union_entities
from varve.plans.columns import history_columns
from varve.sources.extract import Extract


def employee_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for every landed employee file on an empty lake and return the history."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    log = extract.delivery_log()
    log.replay(lake.landing(APPLICATION), log.deliveries(EMPLOYEE))
    run_landed_days(lake, ["employee"], report=False)
    return lake.silver(EMPLOYEE).read().select(*history_columns(EMPLOYEE))


def department_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline incrementally on the existing department history and return the new rows."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake(history=True)
    log = extract.delivery_log()
    log.replay(lake.landing(APPLICATION), log.deliveries(DEPARTMENT))
    silver = lake.silver(DEPARTMENT)
    first_new_day = (silver.last_day() or date.min) + ONE_DAY
    run_landed_days(lake, ["department"], first_new_day, report=False)
    return silver.read(since=first_new_day).select(*history_columns(DEPARTMENT))


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline and return the report for each day with deliveries for both entities."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    log = extract.delivery_log()
    log.replay(lake.landing(APPLICATION), log.deliveries())
    run_landed_days(lake)
    return reports.dated_reports_table(lake).read().select("ds", *reports.REPORT_SCHEMA)


def history_add_column(
    spark: SparkSession, data_dir: str, column: str = "cost_centre"
) -> DataFrame:
    """Add a column to the employee schema without rewriting old partitions or marking every row as modified."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    log = extract.delivery_log()
    loads = get_latest_per_day(
        filter_valid_deliveries(log.deliveries(EMPLOYEE), EMPLOYEE)
    )
    first_seen_day = min(
        (load.ds for load in loads if column in load.header), default=date.max
    )
    evolved_entity = EMPLOYEE.with_field(
        Field(column, optional=True, repeatable=True, since=first_seen_day)
    )
    run_landed_days(lake, [evolved_entity], source=log, report=False)
    return (
        lake.silver(evolved_entity)
        .read()
        .select("employee_id", "ds", "change_kind", column)
    )


def quarantine_false_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids marked as deleted only because their line was quarantined, with the first such line."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    log = extract.delivery_log()

    def build_history(entity: Entity) -> None:
        ingest(
            lake,
            entity,
            log,
            get_latest_per_day(filter_valid_deliveries(log.deliveries(entity), entity)),
        )
        rebuild_history(lake, entity)

    def audit_deletions(entity: Entity) -> DataFrame:
        return find_false_deletions(
            lake.silver(entity).read(), lake.quarantined_lines(entity).read(), entity
        )

    map_concurrently(spark, build_history, REGISTRY)
    return union_entities(REGISTRY, audit_deletions)
