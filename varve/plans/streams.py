"""Queries that replay an extract through the streaming jobs, restarting them between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.entities import Entity
from varve.hr import APPLICATION, DEPARTMENT, EMPLOYEE, REGISTRY
from varve.jobs.incremental_report import INPUT_COLUMNS
from varve.jobs.reports import current_report_table
from varve.operators.budgets import REPORT_COLUMNS
from varve.operators.reshape import union_entities
from varve.plans.columns import history_columns
from varve.sources.extract import Extract
from varve.streaming.changes import LiveReport, SalaryAlerts, ServingTable
from varve.streaming.file_drop import watch_landing
from varve.streaming.loads import (
    get_load_metrics_table,
    monitor_loads,
    stream_to_bronze,
)
from varve.streaming.replay import NUM_REPLAY_BATCHES, in_order_of_day, replay


def stream_file_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each new file from the landing zone into silver and return both entities' histories."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    delivery_log = extract.delivery_log()
    deliveries = delivery_log.deliveries()
    for batch_index in range(NUM_REPLAY_BATCHES):
        start, end = (
            len(deliveries) * i // NUM_REPLAY_BATCHES
            for i in (batch_index, batch_index + 1)
        )
        delivery_log.replay(lake.landing(APPLICATION), deliveries[start:end])
        watch_landing(lake, APPLICATION).awaitTermination()

    def read_changes(entity: Entity) -> DataFrame:
        entity_id = col(entity.key[0]).alias("entity_id")
        return (
            lake.silver(entity)
            .read()
            .select(entity_id, "ds", "change_kind", "ds_first")
        )

    return union_entities(REGISTRY, read_changes)


def stream_loads_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream employee load rows into bronze exactly once, despite retried writes and late data."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    replay([extract.loads(EMPLOYEE)], partial(stream_to_bronze, lake, "employee"))
    return lake.bronze(EMPLOYEE).read().select("row_id", *history_columns(EMPLOYEE))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running data quality metrics per load day and department as rows arrive."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    loads_df = extract.loads(EMPLOYEE).select(
        "employee_id", "department", "salary", "ds"
    )
    replay([loads_df], partial(monitor_loads, lake))
    metrics_df = get_load_metrics_table(lake).read()
    return metrics_df.select("ds", *metrics_df.drop("ds").columns)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table of current employees from out-of-order change rows."""
    extract = Extract(spark, data_dir)
    table = ServingTable(extract.trial_lake(), "employee")
    replay([extract.history(EMPLOYEE)], table.start)
    return table.read()


def stream_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold report continuously as employee and department changes arrive."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    report = LiveReport(lake)
    histories = [
        extract.history(e).select(INPUT_COLUMNS[e]) for e in (EMPLOYEE, DEPARTMENT)
    ]
    replay(
        histories,
        lambda employees, departments: report.start(
            report.combine(employees, departments)
        ),
    )
    return current_report_table(lake).read().select(*REPORT_COLUMNS)


def stream_salary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a day's changes raise or lower a salary by more than 25%."""
    extract = Extract(spark, data_dir)
    alerts = SalaryAlerts(extract.trial_lake())
    replay(
        [extract.history(EMPLOYEE).select(*alerts.INPUT)], alerts.start, in_order_of_day
    )
    return alerts.read()
