"""Key checks for loads: null keys, duplicate keys, and keys added or deleted between loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from varve.entities import Entity
from varve.functions.calendar import previous_load_day
from varve.operators.skew import lookup_join
from varve.operators.state import key_not_null_condition, versions


def find_duplicate_keys(loads: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys that occur more than once on a day, with the row to keep as ``kept_row_id``."""
    return (
        loads.filter(key_not_null_condition(entity))
        .groupBy(*entity.key, "ds")
        .agg(count("*").alias("_n_rows"), F.max("row_id").alias("kept_row_id"))
        .filter("_n_rows > 1")
        .drop("_n_rows")
    )


def get_key_violation_rows(
    loads: DataFrame, duplicate_keys: DataFrame, entity: Entity
) -> DataFrame:
    """Return the rows whose key is null or was reported by ``find_duplicate_keys``.

    Exact duplicates are collapsed into one row with ``n_copies``. ``kept_row_id`` is null for a null key.
    """
    joined = lookup_join(
        loads.select("row_id", *entity.columns, "ds"),
        duplicate_keys,
        [*entity.key, "ds"],
        "left",
    )
    return collapse_exact_duplicates(
        joined.filter(
            f"kept_row_id IS NOT NULL OR NOT {key_not_null_condition(entity)}"
        ),
        entity,
    )


def collapse_exact_duplicates(violations: DataFrame, entity: Entity) -> DataFrame:
    """Collapse identical rows and count them in ``n_copies``. The input needs a ``kept_row_id`` column."""
    grouped = violations.groupBy("row_id", *entity.columns, "ds", "kept_row_id")
    return grouped.agg(count("*").alias("n_copies"))


def deduplicate_loads(
    loads: DataFrame, duplicate_keys: DataFrame, entity: Entity
) -> DataFrame:
    """Keep the last written row per key and day. Only rows matching ``duplicate_keys`` need to be grouped."""
    join_keys = [*entity.key, "ds"]
    rows = loads.filter(key_not_null_condition(entity)).select(
        "row_id", *entity.columns, "ds"
    )
    unique_rows = lookup_join(rows, duplicate_keys, join_keys, "left_anti")
    return unique_rows.unionByName(
        versions(lookup_join(rows, duplicate_keys, join_keys, "left_semi"), entity)
    )


def get_rejected_rows(violations: DataFrame) -> DataFrame:
    """Return key violation rows with a rejection ``reason``, excluding the row kept for each key."""
    reason = expr("""
        CASE WHEN kept_row_id IS NULL THEN 'null_id'
             WHEN row_id = kept_row_id THEN 'written_twice'
             ELSE 'superseded' END""")
    n_rejected = expr("n_copies - IF(row_id <=> kept_row_id, 1, 0)")
    return violations.withColumns({"reason": reason, "n_copies": n_rejected}).filter(
        "n_copies > 0"
    )


def get_null_key_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows with a null key, in the same format as ``get_rejected_rows``."""
    rejection_columns = {"reason": lit("null_id"), "n_copies": lit(1)}
    return rows.filter(f"NOT {key_not_null_condition(entity)}").withColumns(
        rejection_columns
    )


def summarize_key_violations(violations: DataFrame, entity: Entity) -> DataFrame:
    """Classify violations per day and key as null ids, copies or conflicts, and list conflicting columns."""
    group_columns = ["ds", *entity.key, "kept_row_id"]
    variants = violations.groupBy(*group_columns, *entity.attributes).agg(
        F.sum("n_copies").alias("n_copies")
    )
    conflicting_columns = [expr(f"""
            IF(min(`{name}`) != max(`{name}`) OR count(`{name}`) BETWEEN 1 AND count(*) - 1,
               '{name}', NULL)""") for name in entity.attributes]
    violation_type = expr("""
        CASE WHEN kept_row_id IS NULL THEN 'null_id'
             WHEN n_variants = 1 THEN 'copy'
             ELSE 'conflict' END""")
    summary_columns = [
        "problem",
        "n_rows",
        "n_variants",
        "disputed_columns",
        "kept_row_id",
    ]
    return (
        variants.groupBy(*group_columns)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_variants"),
            concat_ws(",", *conflicting_columns).alias("disputed_columns"),
        )
        .withColumn("problem", violation_type)
        .select("ds", *entity.key, *summary_columns)
    )


def summarize_key_presence(loads: DataFrame, entity: Entity) -> DataFrame:
    """For each set of ``days``, count the keys (``n_keys``) that appear in exactly those loads.

    Most keys share a few such sets, so any two loads can be compared from this summary alone.
    """
    return (
        loads.filter(key_not_null_condition(entity))
        .groupBy(*entity.key)
        .agg(sort_array(collect_set("ds")).alias("days"))
        .groupBy("days")
        .agg(count("*").alias("n_keys"))
    )


def audit_null_key_deltas(
    loads: DataFrame, entity: Entity, load_days: Sequence[date]
) -> DataFrame:
    """Count each load's deleted and added keys, alongside the counts a ``NOT IN`` query would report.

    ``x NOT IN (..., NULL)`` is never true, so one null key in a load hides all deletions on that day
    and all additions on the next.
    """
    previous_ds = previous_load_day(load_days)
    key_counts = (
        summarize_key_presence(loads, entity)
        .withColumn("ds", explode("days"))
        .select(
            "ds",
            "n_keys",
            when(array_contains("days", previous_ds), col("n_keys")).alias("n_kept"),
        )
    )
    null_key_rows = loads.filter(f"NOT {key_not_null_condition(entity)}").select(
        "ds", lit(1).alias("n_null_ids")
    )
    daily_counts = (
        key_counts.unionByName(null_key_rows, allowMissingColumns=True)
        .groupBy("ds")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_keys", "n_kept", "n_null_ids")
            ]
        )
    )
    window = Window.orderBy("ds")  # One row per day, so a single partition is fine.
    n_deleted = lag("n_keys").over(window) - col("n_kept")
    n_added = col("n_keys") - col("n_kept")
    return daily_counts.select(
        "ds",
        previous_ds.alias("previous_ds"),
        "n_null_ids",
        n_deleted.alias("n_deleted"),
        n_added.alias("n_added"),
        when(col("n_null_ids") > 0, 0)
        .otherwise(n_deleted)
        .alias("n_deleted_unchecked"),
        when(lag("n_null_ids").over(window) > 0, 0)
        .otherwise(n_added)
        .alias("n_added_unchecked"),
    ).filter("previous_ds IS NOT NULL")
