"""Temporal views, repair and compaction of a change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    trunc,
)

from varve.entities import Entity
from varve.functions.values import normalize_text
from varve.operators.skew import lookup_join
from varve.operators.state import (
    key_not_null_condition,
    get_version_transitions,
    version_window,
    versions,
    with_previous,
)
from varve.sources.stamps import with_row_hash


def change_counts(history: DataFrame, entity: Entity) -> DataFrame:
    """Count each day's versions by change kind, along with the live keys at the end of the day."""
    change_kind = expr("""
        CASE WHEN live AND previous_ds IS NULL THEN 'added'
             WHEN live AND NOT was_live THEN 'returned'
             WHEN live AND row_hash != previous_row_hash THEN 'modified'
             WHEN was_live AND NOT live THEN 'deleted'
             ELSE 'idle' END""")
    transitions = get_version_transitions(
        with_row_hash(history, entity), entity, "ds", "row_hash"
    )
    change_kinds = ("added", "returned", "modified", "deleted", "idle")
    daily_counts = (
        transitions.withColumn("_kind", change_kind)
        .groupBy("ds")
        .agg(
            *[
                count_if(col("_kind") == name).alias(f"n_{name}")
                for name in change_kinds
            ]
        )
    )
    net_change = expr("n_added + n_returned - n_deleted")
    # There is only one row per day here, so a single-partition window is fine for the running total.
    return daily_counts.withColumn(
        "n_live", F.sum(net_change).over(Window.orderBy("ds"))
    )


def get_column_changes(history: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per column that changed between consecutive live versions, with old and new values."""
    column_changes = [
        expr(f"""
            IF(`previous_{name}` <=> `{name}`, NULL, struct(
                '{name}' AS column_name,
                CAST(`previous_{name}` AS string) AS old_value,
                CAST(`{name}` AS string) AS new_value))""")
        for name in entity.attributes
    ]
    return (
        get_version_transitions(history, entity, "ds", *entity.attributes)
        .filter("live AND was_live")
        .select(*entity.key, "ds", "previous_ds", inline(array(*column_changes)))
        .filter("column_name IS NOT NULL")
        .select(
            *entity.key, "ds", "column_name", "previous_ds", "old_value", "new_value"
        )
    )


def change_noise(
    history: DataFrame, entity: Entity, undone_within_days: int
) -> DataFrame:
    """Count edits per month and column, including how many are likely noise rather than real changes.

    An edit is *cosmetic* if only case or whitespace differs, *emptied* or *filled* if the value changes to
    or from null, and *undone* if the column's next edit reverts it within ``undone_within_days``.
    """
    window = Window.partitionBy(*entity.key, "column_name").orderBy("ds")
    within_threshold = datediff(lead("ds").over(window), "ds") <= undone_within_days
    noise_flags = {
        "cosmetic": normalize_text(col("old_value"))
        == normalize_text(col("new_value")),
        "emptied": isnull("new_value"),
        "filled": isnull("old_value"),
        "undone": within_threshold
        & lead("new_value").over(window).eqNullSafe(col("old_value")),
    }
    return (
        get_column_changes(history, entity)
        .withColumns(noise_flags)
        .groupBy(trunc("ds", "month").alias("month_start"), "column_name")
        .agg(
            count("*").alias("n_edits"),
            *[count_if(flag).alias(f"n_{flag}") for flag in noise_flags],
        )
    )


def spans(history: DataFrame, entity: Entity, tracked: Sequence[str]) -> DataFrame:
    """Merge each key's consecutive live versions with equal tracked columns into SCD Type 2 intervals."""
    window = version_window(entity)
    continues_span = " AND ".join(
        ["was_live", *[f"`{name}` <=> `previous_{name}`" for name in tracked]]
    )
    return (
        get_version_transitions(history, entity, *tracked)
        .withColumn("_next_ds", lead("ds").over(window))
        .filter("live")
        .withColumn(
            "valid_from", F.max(expr(f"IF({continues_span}, NULL, ds)")).over(window)
        )
        .groupBy(*entity.key, "valid_from", *tracked)
        .agg(max_by("_next_ds", "ds").alias("valid_to"), count("*").alias("n_versions"))
        .select(*entity.key, "valid_from", "valid_to", *tracked, "n_versions")
    )


def get_key_lifespans(history: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's intervals from insertion to deletion. Reinserting a key starts a new interval."""
    window = Window.partitionBy(*entity.key).orderBy("started")
    lifespans = spans(history, entity, tracked=[])
    return lifespans.withColumnsRenamed(
        {"valid_from": "started", "valid_to": "ended"}
    ).select(
        *entity.key,
        row_number().over(window).alias("life_no"),
        "started",
        "ended",
        "n_versions",
        datediff("ended", "started").alias("days_lived"),
        datediff("started", lag("ended").over(window)).alias("days_away"),
    )


def repair_history(
    history: DataFrame, entity: Entity, cutoff: date = date.min
) -> DataFrame:
    """Drop orphaned tombstones and recompute ``ds_first`` and ``ds_deleted`` from the version order.

    Args:
        cutoff: the history's retention cutoff. A first version before it may keep an earlier ``ds_first``.
    """
    start_date = expr(f"""
        CASE WHEN previous_ds IS NULL AND ds < DATE '{cutoff}' THEN least(ds_first, ds)
             WHEN NOT was_live THEN ds END""")
    date_columns = {
        "ds_first": F.max(start_date).over(version_window(entity)),
        "ds_deleted": expr("IF(live, NULL, ds)"),
    }
    return (
        get_version_transitions(history, entity, "ds")
        .filter("live OR was_live")
        .withColumns(date_columns)
        .select(*history.columns)
    )


def find_redundant_versions(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys and days whose version is stored in multiple rows or is a no-op (``idle``).

    Versions are compared by row hash to avoid shuffling the attribute values.
    """
    hashed_rows = with_row_hash(history, entity).filter(key_not_null_condition(entity))
    daily_versions = hashed_rows.groupBy(*entity.key, "ds").agg(
        count("*").alias("_n_rows"),
        expr(
            "struct(max_by(row_hash.high, row_id), max_by(row_hash.low, row_id)) AS row_hash"
        ),
        *[max_by(name, "row_id").alias(name) for name in ("ds_first", "ds_deleted")],
    )
    is_unchanged = (
        "was_live AND row_hash = previous_row_hash AND ds_first <=> previous_ds_first"
    )
    return (
        with_previous(daily_versions, entity, "row_hash", "ds_first")
        .withColumn("idle", expr(f"IF(live, {is_unchanged}, NOT was_live)"))
        .filter("idle OR _n_rows > 1")
        .select(*entity.key, "ds", "idle")
    )


def compact_versions(
    history: DataFrame, entity: Entity, redundant_versions: DataFrame
) -> DataFrame:
    """Compact any days of a history using ``find_redundant_versions`` output, preserving each day's state."""
    join_keys = [*entity.key, "ds"]
    keyed_rows = history.filter(key_not_null_condition(entity))
    duplicate_rows = lookup_join(
        keyed_rows, redundant_versions.filter("NOT idle"), join_keys, "left_semi"
    )
    return lookup_join(
        keyed_rows, redundant_versions, join_keys, "left_anti"
    ).unionByName(versions(duplicate_rows, entity))
