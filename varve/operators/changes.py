"""Change detection between two full snapshots of an entity.

Most functions here operate on *pairs*: rows with a key and the structs ``old`` and ``new``, either of
which is null if the key is missing from that snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from varve.days import ONE_DAY
from varve.entities import Entity
from varve.functions.calendar import next_load_day, previous_load_day
from varve.functions.compare import any_differs, differing_columns
from varve.operators.skew import lookup_join
from varve.operators.state import (
    last_versions,
    get_state_as_of,
    pivot_states_by_day,
    version_window,
    versions,
)


def join_old_and_new(
    old: DataFrame, new: DataFrame, join_keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two DataFrames, each with one row per key, into old/new pairs."""
    return _pack_columns(old, join_keys, "old").join(
        _pack_columns(new, join_keys, "new"), list(join_keys), how
    )


def classify_changes(
    pairs: DataFrame, entity: Entity, compare_cols: Sequence[str] | None = None
) -> DataFrame:
    """Keep the pairs that differ in ``compare_cols`` (all attributes by default) and add ``change_kind``.

    The kind is added, deleted, modified, or widened if only columns added later to the schema differ.
    """
    compare_cols = compare_cols or entity.attributes
    added_cols = [
        field.name
        for field in entity.fields
        if field.since and field.name in compare_cols
    ]
    change_kind = (
        when(expr("old IS NULL AND new IS NOT NULL"), "added")
        .when(expr("old IS NOT NULL AND new IS NULL"), "deleted")
        .when(
            any_differs(name for name in compare_cols if name not in added_cols),
            "modified",
        )
        .when(any_differs(added_cols), "widened")
    )
    return pairs.withColumn("change_kind", change_kind).filter(
        "change_kind IS NOT NULL"
    )


def diff_consecutive_loads(
    loads: DataFrame,
    entity: Entity,
    load_days: Sequence[date],
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Compare every load with the previous one in a single pass and return the classified pairs.

    Args:
        loads: one row per key and day. Rows of the first day may carry an existing ``ds_first``.
        load_days: the days that have a load. A key is deleted on the first of these where it is missing;
            any other day is a delivery gap and produces no deletions.
        compare_cols: all attributes by default. If their values are not needed, a fingerprint is cheaper.
    """
    window = version_window(entity)
    in_previous_load = lag("ds").over(window) == previous_load_day(load_days)
    next_load_ds = next_load_day(load_days)
    initial_ds_first = (
        coalesce("ds_first", "ds") if "ds_first" in loads.columns else col("ds")
    )
    load_rows = _pack_columns(
        loads.withColumn("ds_first", initial_ds_first),
        [*entity.key, "ds_first", "ds"],
        "new",
    )
    load_rows = load_rows.withColumns(
        {
            "old": when(in_previous_load, lag("new").over(window)),
            "_gone_on": when(
                ~lead("ds").over(window).eqNullSafe(next_load_ds), next_load_ds
            ),
        }
    )
    change_candidates = load_rows.filter(
        expr("old IS NULL OR _gone_on IS NOT NULL")
        | any_differs(compare_cols or entity.attributes)
    )
    filled_ds_first = last(when(isnull("old"), col("ds_first")), ignorenulls=True).over(
        window
    )
    events = array(
        struct("ds", "old", "new"),
        _pair_struct(col("_gone_on"), old=col("new"), new=lit(None)),
    )
    pairs = change_candidates.withColumn("ds_first", filled_ds_first).select(
        *entity.key, "ds_first", inline(events)
    )
    return classify_changes(pairs.filter("ds IS NOT NULL"), entity, compare_cols)


def detect_fingerprint_changes(
    loads: DataFrame, entity: Entity, load_days: Sequence[date]
) -> DataFrame:
    """Detect changes between loads by comparing fingerprints, to avoid shuffling attribute columns.

    Each side of a change is a row that references its load row by ``row_id`` and ``_loaded_on``. Rows are
    deduplicated to the last one per key and day. ``loads`` must have ``row_hash`` and ``ds_first``.
    """
    fingerprints = versions(
        loads.select(*entity.key, "row_id", "row_hash", "ds_first", "ds"), entity
    )
    changes = diff_consecutive_loads(
        fingerprints.withColumn("_day", col("ds")), entity, load_days, ["row_hash"]
    )
    sides = changes.select(
        "*", explode(expr("map('old', old, 'new', new)")).alias("_side", "_row")
    )
    return sides.filter("_row IS NOT NULL").select(
        *entity.key,
        "ds_first",
        "ds",
        "_side",
        "_row.row_id",
        col("_row._day").alias("_loaded_on"),
    )


def resolve_fingerprint_changes(
    loads: DataFrame, fingerprint_changes: DataFrame, entity: Entity
) -> DataFrame:
    """Look up the rows referenced by ``detect_fingerprint_changes`` and classify the pairs by their values."""
    load_rows = loads.select("row_id", *entity.columns, col("ds").alias("_loaded_on"))
    values = struct("row_id", *entity.attributes)
    sides = [
        first(when(col("_side") == side, values), True).alias(side)
        for side in ("old", "new")
    ]
    matched_rows = lookup_join(
        load_rows, fingerprint_changes, [*entity.key, "_loaded_on", "row_id"]
    )
    return classify_changes(
        matched_rows.groupBy(*entity.key, "ds_first", "ds").agg(*sides), entity
    )


def to_history_rows(changes: DataFrame) -> DataFrame:
    """Flatten classified pairs into history rows. Tombstones keep the last known values."""
    values = _last_known_values(changes.schema["new"].dataType.names)
    flattened = changes.withColumns({**values, "ds_deleted": deletion_date()})
    return flattened.drop("old", "new")


def deletion_date() -> Column:
    """Return the ``ds_deleted`` expression: ``ds`` if ``change_kind`` is deleted, otherwise null."""
    return expr("IF(change_kind = 'deleted', ds, NULL)")


def net_changes(
    history: DataFrame, entity: Entity, start_day: date, end_day: date
) -> DataFrame:
    """Compute the net changes between the states of two days, ignoring intermediate versions."""
    pairs = pivot_states_by_day(history, entity, {"old": start_day, "new": end_day})
    in_both = expr("old IS NOT NULL AND new IS NOT NULL")
    changed_columns = when(in_both, differing_columns(entity.attributes))
    return (
        classify_changes(pairs, entity)
        .withColumns(
            {
                **_last_known_values(entity.attributes),
                "changed_columns": changed_columns,
            }
        )
        .select(*entity.columns, "change_kind", "changed_columns")
    )


def classify_late_updates(
    history: DataFrame, load: DataFrame, entity: Entity, day: date
) -> DataFrame:
    """Return the rows of a late-arriving load that differ from the current state, each with a ``verdict``.

    A row is ``stale`` if its key has a version newer than the load, and ``applied`` otherwise.
    """
    pairs = join_old_and_new(
        get_state_as_of(history, entity).select(*entity.columns, "ds_first", "ds"),
        last_versions(load, entity).select("row_id", *entity.columns),
        entity.key,
        how="inner",
    )
    verdict = when(col("old.ds") <= day, "applied").otherwise("stale")
    return pairs.filter(any_differs(entity.attributes)).select(
        *entity.key,
        "new.*",
        "old.ds_first",
        col("old.ds").alias("current_ds"),
        verdict.alias("verdict"),
    )


def backfill_load(
    history: DataFrame, load: DataFrame, entity: Entity, day: date
) -> DataFrame:
    """Build the history rows for ``day`` and the next day that backfill a missed load.

    Rows for ``day`` change the prior state to match the load; rows for the next day restore its stored state.
    """
    next_day = day + ONE_DAY
    states = pivot_states_by_day(
        history, entity, {"_before": day - ONE_DAY, "_after": next_day}
    )
    late_rows = last_versions(load, entity).select("row_id", *entity.columns)
    ds_first = coalesce("_before.ds_first", lit(day)).alias("ds_first")
    load_struct = when(
        isnotnull("row_id"), struct("row_id", *entity.attributes, ds_first)
    )
    events = array(
        _pair_struct(lit(day), old=col("_before"), new=load_struct),
        _pair_struct(lit(next_day), old=load_struct, new=col("_after")),
    )
    pairs = states.join(late_rows, entity.key, "full").select(
        *entity.key, inline(events)
    )
    return to_history_rows(classify_changes(pairs, entity))


def _pack_columns(
    df: DataFrame, top_level_cols: Sequence[str], struct_name: str
) -> DataFrame:
    nested_cols = [column for column in df.columns if column not in top_level_cols]
    return df.select(*top_level_cols, struct(*nested_cols).alias(struct_name))


def _pair_struct(ds: Column, old: Column, new: Column) -> Column:
    return struct(ds.alias("ds"), old.alias("old"), new.alias("new"))


def _last_known_values(column_names: Sequence[str]) -> dict[str, Column]:
    return {
        name: expr(f"IF(new IS NULL, old.`{name}`, new.`{name}`)")
        for name in column_names
    }
