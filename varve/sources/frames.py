"""Schemas as mappings of column name to Spark type, and helpers to build conforming DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from varve.entities import Entity

Schema = Mapping[str, str]


def load_schema(entity: Entity) -> Schema:
    """Return the load schema. ``row_id`` increases in write order; rows that share one are duplicates."""
    return {"row_id": "bigint", **entity.schema, "ds": "date"}


def history_schema(entity: Entity) -> Schema:
    """Return the history schema, with the key's start date, its deletion date if any, and the change date."""
    return {
        "row_id": "bigint",
        **entity.schema,
        "ds_first": "date",
        "ds_deleted": "date",
        "ds": "date",
    }


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, in order, filling missing columns with nulls."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted_columns.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        ]
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return conform_to_schema(spark.range(0), schema).limit(0)


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as per-day job metadata, without starting Python workers."""
    records_json = json.dumps(list(records), default=str)
    parsed = from_json(lit(records_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))
