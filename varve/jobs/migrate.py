"""Migrate daily Parquet partitions that were written with inferred schemas.

Inferring types per partition causes schema drift: a column can be numeric on one day and a string on
the next, so Spark can no longer read the partitions as one table.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    make_date,
    monotonically_increasing_id,
    raise_error,
    when,
)

from varve.concurrency import map_concurrently
from varve.days import parse_day
from varve.errors import UnusablePath
from varve.sources.frames import Schema, conform_to_schema
from varve.sources.location import Location
from varve.sources.tables import DayPartitionedTable


def migrate(source: str, target: DayPartitionedTable) -> list[date]:
    """Copy every daily partition under ``source`` into a bronze or silver table, casting to its schema.

    Supports ``ds=`` and ``year=/month=/day=`` layouts. Each partition's schema is read from its files,
    and partitions with the same schema share a scan. Missing columns are filled with nulls. A value
    that cannot be cast fails the job before anything is overwritten. Returns the migrated days.
    """
    spark = target.spark
    root = Location(spark, source)
    if not root.exists():
        raise UnusablePath(f"{source} does not exist")
    partitions = _find_day_partitions(root)
    schemas = map_concurrently(
        spark,
        lambda folder: spark.read.load(folder.uri, "parquet", basePath=source).schema,
        partitions.values(),
    )
    uris_by_schema = defaultdict(list)
    for folder, schema in zip(partitions.values(), schemas):
        uris_by_schema[schema].append(folder.uri)

    source_dfs = [
        spark.read.load(uris, "parquet", schema, basePath=source)
        for schema, uris in uris_by_schema.items()
    ]
    if source_dfs:
        converted_dfs = [_cast_to_schema(df, target.schema) for df in source_dfs]
        target.replace_days(
            reduce(DataFrame.unionByName, converted_dfs), partitions, rebalance=False
        )
    return sorted(partitions)


def _find_day_partitions(root: Location) -> dict[date, Location]:
    ds_partitions = {
        parse_day(day): folder for day, folder in root.partitions("ds").items()
    }
    nested_partitions = {
        date(int(year), int(month), int(day)): folder
        for year, year_folder in root.partitions("year").items()
        for month, month_folder in year_folder.partitions("month").items()
        for day, folder in month_folder.partitions("day").items()
    }
    return {
        day: folder
        for day, folder in (ds_partitions or nested_partitions).items()
        if folder.children()
    }


def _cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    if "ds" not in df.columns:
        df = df.withColumn("ds", make_date("year", "month", "day"))
    if "row_id" not in df.columns:
        df = df.withColumn("row_id", monotonically_increasing_id())
    # A row hash computed over inferred types is invalid, so drop it and let the table recompute it.
    target_schema = {
        name: sql_type for name, sql_type in schema.items() if name != "row_hash"
    }
    casts = {
        name: _checked_cast(name, target_schema[name])
        for name, source_type in df.dtypes
        if target_schema.get(name, source_type) != source_type
    }
    return conform_to_schema(df.withColumns(casts), target_schema)


def _checked_cast(name: str, sql_type: str) -> Column:
    cast_error = raise_error(f"a stored value of {name} is not a {sql_type}")
    return when(isnotnull(name), coalesce(col(name).try_cast(sql_type), cast_error))
