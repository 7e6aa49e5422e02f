"""Header validation and type inference for delivered files, before ingestion.

The ``files`` and ``lines`` DataFrames both have ``header``, the array of column names in the file's
header row. ``widths`` holds the distinct lengths of those headers.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from varve.entities import Entity
from varve.functions.records import field_array, matches_field_patterns, split_fields
from varve.functions.values import matches_type_pattern


def check_headers(files: DataFrame, entities: Iterable[Entity]) -> DataFrame:
    """Validate each file's ``header`` and add its ``entity``, the validation results and a ``verdict``."""
    header_checks = [
        when(
            col("file_name").rlike(rf"\A{entity.file_regex}\z"),
            _validate_header(entity),
        )
        for entity in entities
    ]
    verdict = expr("""
        CASE WHEN entity IS NULL THEN 'unregistered'
             WHEN missing_columns = '' AND repeated_columns = '' THEN 'usable'
             ELSE 'refused' END""")
    checked_files = files.withColumn("_findings", coalesce(*header_checks))
    return checked_files.select(*files.columns, "_findings.*").withColumn(
        "verdict", verdict
    )


def count_lines(lines: DataFrame, widths: Collection[int]) -> DataFrame:
    """Count total lines (``n_lines``) and malformed lines (``n_misfits``) per ``file_id``."""
    return lines.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        count_if(~_matches_header_width(widths)).alias("n_misfits"),
    )


def infer_types(lines: DataFrame, widths: Collection[int]) -> DataFrame:
    """Infer the narrowest type that fits all values per ``file_id`` and ``column_no``, skipping empty columns."""
    text = col("text")
    max_width = max(widths, default=0)
    # The first and last byte identify most plain strings, which avoids running a regex on them.
    may_be_typed = expr(
        """
        text >= '-' AND text < ':' AND substr(CAST(text AS binary), -1) BETWEEN X'30' AND X'39'"""
    )
    value_type = (
        when(~may_be_typed, "string")
        .when(matches_type_pattern(text, "integer"), "integer")
        .when(matches_type_pattern(text, "date"), "date")
        .when(matches_type_pattern(text, "number"), "number")
        .otherwise("string")
    )
    narrowest_type = expr("""
        CASE WHEN every(form = 'integer') THEN 'integer'
             WHEN every(form IN ('integer', 'number')) THEN 'number'
             WHEN every(form = 'date') THEN 'date'
             ELSE 'string' END""")
    return (
        lines.filter(_matches_header_width(widths))
        .withColumn("fields", split_fields(col("line"), size("header"), max_width))
        .select(
            "file_id",
            posexplode(field_array("fields", max_width)).alias("position", "text"),
        )
        .filter("text IS NOT NULL")
        .withColumn("form", value_type)
        .groupBy("file_id", (col("position") + 1).alias("column_no"))
        .agg(count("*").alias("n_filled"), narrowest_type.alias("inferred_type"))
    )


def detect_type_drift(files: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """List every header column with its inferred type and whether that type differs between deliveries."""
    columns = files.select(
        "file_id", "file_name", posexplode("header").alias("position", "column_name")
    ).withColumn("column_no", col("position") + 1)
    column_window = Window.partitionBy("file_name", "column_name")
    has_drift = size(collect_set("inferred_type").over(column_window)) > 1
    return (
        columns.join(inferred_types, ["file_id", "column_no"], "left")
        .drop("position")
        .withColumn("drifts", has_drift)
        .fillna({"n_filled": 0, "inferred_type": "string"})
    )


def _matches_header_width(widths: Collection[int]) -> Column:
    checks = [
        when(size("header") == n, matches_field_patterns(col("line"), [None] * n))
        for n in widths
        if n > 0
    ]
    return coalesce(*checks, lit(False))


def _validate_header(entity: Entity) -> Column:
    def count_occurrences(name: str) -> Column:
        return size("header") - size(array_remove("header", name))

    required = [field.header_name for field in entity.fields if not field.optional]
    non_repeatable = [
        field.header_name for field in entity.fields if not field.repeatable
    ]
    missing = [when(count_occurrences(name) == 0, name) for name in required]
    duplicated = [when(count_occurrences(name) > 1, name) for name in non_repeatable]
    undeclared = F.filter("header", lambda name: ~name.isin(entity.header_names))
    return struct(
        lit(entity.name).alias("entity"),
        concat_ws(",", *missing).alias("missing_columns"),
        concat_ws(",", *duplicated).alias("repeated_columns"),
        concat_ws(",", undeclared).alias("undeclared_columns"),
    )
