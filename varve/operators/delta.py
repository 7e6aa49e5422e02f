"""Change detection: derive history rows from a daily full load.

Most rows in a full load are unchanged from the previous day, so detection runs in two steps. The first
compares only keys and row hashes, and the second fetches full rows for the few affected keys. Jobs
materialize the result of the first step so that Spark can broadcast it if it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
)

from varve.entities import Entity
from varve.operators.changes import classify_changes, deletion_date, to_history_rows
from varve.operators.skew import lookup_join
from varve.operators.state import LIVE_CONDITION, key_not_null_condition
from varve.sources.stamps import with_row_hash


def find_affected_keys(
    history: DataFrame, load: DataFrame, entity: Entity
) -> DataFrame:
    """Return keys that may have changed or are duplicated in the load. Duplicates have a ``kept_row_id``.

    All other keys are aggregated into one row with a null key, so ``n_keys`` sums to the load's key count.
    A missing row hash is treated as a possible change.
    """
    history = with_row_hash(history, entity)
    load = with_row_hash(load, entity)
    is_unchanged = "(old IS NULL AND new IS NULL) OR (old.row_hash = new.row_hash AND n_loaded = 1)"
    return (
        _pair_state_with_load(
            _union_history_and_load(history, load, entity, ["row_hash"]),
            entity,
            ["row_hash"],
        )
        .groupBy(
            *[
                expr(f"IF({is_unchanged}, NULL, `{name}`) AS `{name}`")
                for name in entity.key
            ],
            expr("IF(n_loaded > 1, new.row_id, NULL) AS kept_row_id"),
        )
        .agg(count("new").alias("n_keys"))
    )


def get_affected_rows(
    history: DataFrame, load: DataFrame, entity: Entity, affected_keys: DataFrame
) -> DataFrame:
    """Return full history and load rows for the keys from ``find_affected_keys``, plus null-key load rows.

    Rows from the load are flagged with ``_loaded``.
    """
    lookup = affected_keys.filter(key_not_null_condition(entity)).select(
        *entity.key, "kept_row_id", lit(True).alias("_wanted")
    )
    rows = lookup_join(
        _union_history_and_load(history, load, entity, entity.attributes),
        lookup,
        entity.key,
        "left",
    )
    return rows.filter(
        f"_wanted OR (_loaded AND NOT {key_not_null_condition(entity)})"
    ).drop("_wanted")


def compute_daily_changes(
    affected_rows: DataFrame, entity: Entity, day: date
) -> DataFrame:
    """Convert the output of ``get_affected_rows`` into one history row per changed key.

    Changes are confirmed by comparing values, so a row hash computed under an older entity definition
    adds work but never produces a false change.
    """
    pairs = _pair_state_with_load(affected_rows, entity, entity.attributes).drop(
        "n_loaded"
    )
    date_columns = {"ds": lit(day), "ds_first": coalesce("old.ds_first", lit(day))}
    return to_history_rows(classify_changes(pairs, entity).withColumns(date_columns))


def diff_with_ties(history: DataFrame, load: DataFrame, entity: Entity) -> DataFrame:
    """Diff the load against the current rows without deduplicating by key.

    Returns one row with a ``change_kind`` per key and ``ds_first`` of its current rows.
    ``shared_hash`` is the row hash common to those rows, or null if their hashes differ or any is missing.
    """
    key = entity.key
    history, load = (
        with_row_hash(df.filter(key_not_null_condition(entity)), entity)
        for df in (history, load)
    )
    live_hash = expr(f"IF({LIVE_CONDITION}, row_hash, NULL) AS row_hash")
    history_rows = history.select(
        *key, "ds", "ds_first", live_hash, expr(LIVE_CONDITION).alias("live")
    )
    load_rows = load.select(*key, "row_hash", lit(True).alias("live"))
    shared_hash = expr("""
        IF(min(row_hash.high) = max(row_hash.high) AND min(row_hash.low) = max(row_hash.low)
               AND count(row_hash) = count_if(live),
           struct(min(row_hash.high) AS high, min(row_hash.low) AS low), NULL)""")
    # Load rows have a null ds, so they form a separate group for each key.
    groups = (
        history_rows.unionByName(load_rows, allowMissingColumns=True)
        .groupBy(*key, "ds", "ds_first")
        .agg(shared_hash.alias("shared_hash"), bool_or("live").alias("live"))
    )
    key_window = Window.partitionBy(*key)
    key_stats = {
        "_last_day": F.max("ds").over(key_window),
        "_last_live_day": expr("max(IF(live, ds, NULL))").over(key_window),
        "_loaded": bool_or(isnull("ds")).over(key_window),
        "_loaded_hash": expr("max(IF(ds IS NULL, shared_hash, NULL))").over(key_window),
    }
    change_kind = expr("""
        CASE WHEN ds IS NULL THEN IF(_last_day = _last_live_day, NULL, 'added')
             WHEN ds < _last_day OR NOT live OR shared_hash = _loaded_hash THEN NULL
             ELSE IF(_loaded, 'modified', 'deleted') END""")
    return (
        groups.withColumns(key_stats)
        .select(*key, "ds", "ds_first", "shared_hash", change_kind.alias("change_kind"))
        .filter("change_kind IS NOT NULL")
    )


def compute_changes_with_ties(
    history: DataFrame, load: DataFrame, entity: Entity, day: date, diff: DataFrame
) -> DataFrame:
    """Build distinct history rows from the output of ``diff_with_ties``.

    A load row is modified if it differs from any current row with the same key. No pairwise comparison is
    needed: it differs from some row in a group if and only if the rows do not all share its hash.
    """
    key = entity.key
    is_deleted = col("change_kind") == "deleted"
    live_rows = history.filter(LIVE_CONDITION).select(
        "row_id", *entity.columns, "ds_first", "ds"
    )
    deletes = lookup_join(live_rows, diff.filter(is_deleted), [*key, "ds", "ds_first"])
    load_rows = with_row_hash(load, entity).select(
        "row_id", *entity.columns, "row_hash"
    )
    upserts = (
        lookup_join(load_rows, diff.filter(~is_deleted), key)
        .filter("change_kind = 'added' OR row_hash IS DISTINCT FROM shared_hash")
        .withColumn("ds_first", coalesce("ds_first", lit(day)))
    )
    dedup_columns = [*entity.columns, "change_kind", "ds_first"]
    changes = deletes.select("row_id", *dedup_columns).unionByName(
        upserts.select("row_id", *dedup_columns)
    )
    deduplicated = changes.groupBy(*dedup_columns).agg(F.max("row_id").alias("row_id"))
    return deduplicated.withColumn("ds", lit(day)).withColumn(
        "ds_deleted", deletion_date()
    )


def _union_history_and_load(
    history: DataFrame, load: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    common_columns = ["row_id", *entity.key, *columns, "ds"]
    history_rows = history.select(
        *common_columns, lit(False).alias("_loaded"), "ds_first", "ds_deleted"
    )
    return history_rows.unionByName(
        load.select(*common_columns, lit(True).alias("_loaded")),
        allowMissingColumns=True,
    )


def _pair_state_with_load(
    rows: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    """Pair each key's current state with its latest load row, and count its load rows in ``n_loaded``.

    Uses a single aggregation over both sides instead of a full outer join, which could not split a hot key.
    """
    fields_sql = ", ".join(f"`{name}`" for name in ("row_id", *columns))
    state_sql = f"IF({LIVE_CONDITION}, struct({fields_sql}, ds_first), NULL)"
    return (
        rows.filter(key_not_null_condition(entity))
        .groupBy(*entity.key)
        .agg(
            expr(f"max_by({state_sql}, IF(_loaded, NULL, struct(ds, row_id))) AS old"),
            expr(f"max_by(struct({fields_sql}), IF(_loaded, row_id, NULL)) AS new"),
            count_if("_loaded").alias("n_loaded"),
        )
    )
