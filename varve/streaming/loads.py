"""Streaming jobs that ingest and monitor incoming load rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from varve.entities import Entity
from varve.hr import EMPLOYEE
from varve.operators.skew import lookup_join, one_per
from varve.sources.lake import Lake
from varve.sources.scratch import ScratchFolder
from varve.sources.tables import DayPartitionedTable, collect_distinct_days
from varve.streaming.runner import start

_METRICS_SCHEMA = {
    "department": "string",
    "n_rows": "bigint",
    "n_null_ids": "bigint",
    "n_null_salaries": "bigint",
    "n_out_of_range": "bigint",
    "total_salary": "double",
}


def stream_to_bronze(
    lake: Lake, entity: Entity | str, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append rows to bronze, deduplicating on ``ds`` and ``row_id`` however late a duplicate arrives.

    Each batch is anti-joined against the IDs already in bronze for its days and ID range, and Parquet
    statistics skip the remaining data. This needs no watermark or unbounded streaming state, and is
    idempotent for replayed or partially committed batches.
    """
    entity = lake.entity(entity)
    bronze = lake.bronze(entity)

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        dedup_keys = ["ds", "row_id"]
        days, min_id, max_id = batch.agg(
            collect_set("ds"), F.min("row_id"), F.max("row_id")
        ).first()
        existing = (
            bronze.read_days(days)
            .filter(col("row_id").between(min_id, max_id))
            .select(*dedup_keys)
        )
        bronze.append(
            one_per(batch, dedup_keys, ["row_id"]).join(
                existing, dedup_keys, "left_anti"
            )
        )

    return start(lake, f"{entity.name}_to_bronze", rows, apply_batch, every)


def get_load_metrics_table(lake: Lake) -> DayPartitionedTable:
    """Return the table where ``monitor_loads`` publishes its running totals."""
    return lake.quality(EMPLOYEE, "monitor", _METRICS_SCHEMA)


def monitor_loads(
    lake: Lake, employees: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert running totals per day and department into the load metrics table as rows arrive."""
    metrics = employees.groupBy("ds", "department").agg(
        count("*").alias("n_rows"),
        count_if(isnull("employee_id")).alias("n_null_ids"),
        count_if(isnull("salary")).alias("n_null_salaries"),
        count_if(~expr(EMPLOYEE.field("salary").plausible)).alias("n_out_of_range"),
        F.sum("salary").cast("double").alias("total_salary"),
    )
    metrics_table = get_load_metrics_table(lake)

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        # The batch contains running totals rather than increments, so the write is idempotent.
        with ScratchFolder(lake.spark, "monitor") as scratch:
            updates = scratch.keep(batch)
            existing = metrics_table.read_days(collect_distinct_days(updates))
            unchanged = lookup_join(
                existing, updates, ["ds", "department"], "left_anti"
            )
            metrics_table.replace_days(unchanged.unionByName(updates))

    return start(
        lake, "employee_load_monitor", metrics, apply_batch, every, output_mode="update"
    )
