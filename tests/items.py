"""A small test entity, with helpers for writing its rows to a lake and inspecting the results.

All names and contact data in the tests are synthetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from varve import Entity, Field, Lake
from varve.sources.frames import Schema, from_records
from varve.sources.tables import DayPartitionedTable

ITEM = Entity(
    "item",
    (Field("id", key=True), Field("owner", personal=True), Field("price", "money")),
)

CHANGE_COLUMNS = ["id", "owner", "change_kind", "ds_first", "ds"]

_DATE_COLUMN_TYPES = {"ds": "date", "ds_deleted": "date", "ds_first": "date"}


def day(number: int) -> date:
    return date(2023, 12, 31) + timedelta(days=number)


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples in schema order; omitted trailing columns are null."""
    return from_records(spark, [dict(zip(schema, row)) for row in rows], schema)


def loads(
    spark: SparkSession, entity: Entity, rows_by_day: Mapping[int, Iterable[Sequence]]
) -> DataFrame:
    """Build daily loads from entity rows keyed by day number, assigning row ids in input order."""
    rows = [
        (day(number), *row)
        for number, day_rows in rows_by_day.items()
        for row in day_rows
    ]
    schema = {"row_id": "bigint", "ds": "date", **entity.schema}
    return make_df(spark, schema, [(row_id, *row) for row_id, row in enumerate(rows)])


def history(spark: SparkSession, entity: Entity, rows: Iterable[Mapping]) -> DataFrame:
    """Build a history from ``live_row`` and ``tombstone_row`` records, assigning row ids in input order."""
    records = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    return from_records(
        spark, records, {"row_id": "bigint", **entity.schema, **_DATE_COLUMN_TYPES}
    )


def live_row(number: int, **values: object) -> dict:
    return {"ds": day(number), "ds_first": day(1), **values}


def tombstone_row(number: int, **values: object) -> dict:
    return live_row(number, ds_deleted=day(number), **values)


def write_bronze_loads(
    lake: Lake, rows_by_day: Mapping[int, Iterable[Sequence]], entity: Entity = ITEM
) -> None:
    days = [day(number) for number in rows_by_day]
    lake.bronze(entity).replace_days(
        loads(lake.spark, entity, rows_by_day), days, rebalance=False
    )


def write_silver_history(
    lake: Lake, rows: Iterable[Mapping], entity: Entity = ITEM
) -> None:
    lake.silver(entity).replace_days(history(lake.spark, entity, rows), rebalance=False)


def write_landing_file(
    lake: Lake,
    number: int,
    text: str,
    entity: Entity = ITEM,
    file_name: str | None = None,
) -> None:
    """Write a file to the landing zone for the given day number, as a source application would."""
    landing_zone = lake.landing(entity.application)
    upload = landing_zone.new_upload() / "upload.csv"
    Path(upload.uri).write_bytes(text.encode())
    landing_zone.drop(upload, file_name or entity.file_pattern, day(number))


def list_archived_files(lake: Lake, outcome: str) -> list[str]:
    """List the day partition and name of each landing file archived with the given outcome."""
    files = Path(lake.root).glob(f"archive/*/outcome={outcome}/*/ds=*/[!.]*")
    return sorted(f"{file.parent.name}/{file.name}" for file in files)


def list_data_files(table: DayPartitionedTable, *day_numbers: int) -> set[Path]:
    """Return the data files of the given day partitions (default: all). Spark never reuses a file name."""
    days = [day(number) for number in day_numbers] or ["*"]
    return {
        file
        for ds in days
        for file in Path(table.location.uri).glob(f"ds={ds}/*.parquet")
    }
