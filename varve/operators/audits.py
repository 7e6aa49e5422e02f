"""Integrity checks for a change history, and reconciliation against its source loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    split,
    when,
)

from varve.entities import Entity
from varve.errors import InvalidEntityDefinition
from varve.functions.calendar import on_days
from varve.functions.compare import differing_columns
from varve.operators.changes import classify_changes, join_old_and_new
from varve.operators.skew import lookup_join
from varve.operators.state import (
    LIVE_CONDITION,
    key_not_null_condition,
    get_validity_periods,
    filter_history_until,
    versions,
    with_previous,
)

# Conditions under which a version is inconsistent with the previous version.
_VERSION_VIOLATIONS = {
    "stray_tombstone": "NOT live AND NOT was_live",
    "wrong_first": "IF(was_live, ds_first != previous_ds_first, live AND ds_first != ds)",
}


def find_integrity_violations(history: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per history row and violated ``rule_name``. The result is empty for a valid history."""
    group_keys = [*entity.key, "ds"]

    def find_violations(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
        violated_rules = array(
            *[when(expr(condition), name) for name, condition in conditions.items()]
        )
        exploded = df.select(
            "row_id", explode(violated_rules).alias("rule_name"), *group_keys
        )
        return exploded.filter("rule_name IS NOT NULL")

    keyed_rows = history.filter(key_not_null_condition(entity))
    daily_rows = keyed_rows.groupBy(*group_keys).agg(
        count("*").alias("_n_rows"),
        *[
            max_by(name, "row_id").alias(name)
            for name in ("ds_first", "ds_deleted", "row_id")
        ],
    )
    duplicates = lookup_join(
        keyed_rows,
        daily_rows.filter("_n_rows > 1").select(*group_keys),
        group_keys,
        "left_semi",
    )
    row_conditions = {
        "null_id": f"NOT {key_not_null_condition(entity)}",
        "first_after_ds": "ds_first > ds",
        "deleted_day": "ds_deleted != ds",
    }
    return (
        find_violations(history, row_conditions)
        .unionByName(find_violations(duplicates, {"same_day": "true"}))
        .unionByName(
            find_violations(
                with_previous(daily_rows, entity, "ds_first"), _VERSION_VIOLATIONS
            )
        )
        .distinct()
    )


def reconcile(
    history: DataFrame, loads: DataFrame, entity: Entity, days: Sequence[date]
) -> DataFrame:
    """Return the keys that differ between the load and the history's state for each of ``days``."""
    covered_days = F.filter(
        lit(sorted(days)).cast("array<date>"),
        lambda day: (day >= col("valid_from"))
        & (isnull("valid_to") | (day < col("valid_to"))),
    )
    history_rows = get_validity_periods(
        filter_history_until(history, max(days, default=None)), entity
    ).select(*entity.columns, "valid_from", explode(covered_days).alias("ds"))
    load_rows = versions(loads.filter(on_days(days)), entity).select(
        *entity.columns, "ds"
    )
    finding = expr("""
        CASE change_kind WHEN 'added' THEN 'only_in_load'
                         WHEN 'deleted' THEN 'only_in_history'
                         ELSE 'differs' END""")
    return classify_changes(
        join_old_and_new(history_rows, load_rows, [*entity.key, "ds"]), entity
    ).select(
        "ds",
        *entity.key,
        finding.alias("finding"),
        when(finding == "differs", differing_columns(entity.attributes)).alias(
            "differing_columns"
        ),
        col("old.valid_from").alias("version_ds"),
    )


def find_false_deletions(
    history: DataFrame, quarantined: DataFrame, entity: Entity
) -> DataFrame:
    """Find deleted keys that appear in a line quarantined on the same day, meaning the source did send them.

    A malformed line has no reliable columns, so the key is matched against every comma- or quote-delimited token.
    """
    if len(entity.key) > 1:
        raise InvalidEntityDefinition(
            f"{entity.name}: only a key of one column can be found in a broken line"
        )
    tokens = explode(array_distinct(split("line", '[",]')))
    candidate_keys = (
        quarantined.withColumn("entity_id", tokens)
        .groupBy("ds", "entity_id")
        .agg(
            count("*").alias("n_lines"),
            F.min("line_id").alias("line_id"),
            min_by("reason", "line_id").alias("reason"),
        )
    )
    deleted = history.filter(f"NOT {LIVE_CONDITION}").select(
        "ds", col(*entity.key).cast("string").alias("entity_id")
    )
    return candidate_keys.join(deleted.distinct(), ["ds", "entity_id"], "left_semi")
