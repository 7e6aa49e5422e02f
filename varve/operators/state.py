"""Derive point-in-time state from a change history.

A history may contain several rows for the same key and day. These can be interpreted in two ways:

* *row* semantics (``latest_rows``, ``current_rows``): all rows from a key's latest day are kept, and
  null keys are grouped as one key. Nothing is deduplicated, which is how the gold report aggregates.
* *version* semantics (everything else): rows are deduplicated to the highest ``row_id`` per key and
  day, and null keys are excluded. Each key then has at most one state on any day.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, max_by, struct, when

from varve.entities import Entity
from varve.operators.skew import lookup_join, one_per

LIVE_CONDITION = "ds_deleted IS NULL"


def key_not_null_condition(entity: Entity) -> str:
    """Return a SQL predicate requiring all key columns to be non-null."""
    return "(" + " AND ".join(f"`{name}` IS NOT NULL" for name in entity.key) + ")"


def version_window(entity: Entity) -> WindowSpec:
    """Return a window partitioned by key and ordered by day. Expects at most one row per key and day."""
    return Window.partitionBy(*entity.key).orderBy("ds")


def filter_history_until(history: DataFrame, day: date | None) -> DataFrame:
    return history if day is None else history.filter(f"ds <= DATE '{day}'")


def latest_rows(history: DataFrame, entity: Entity) -> DataFrame:
    """Return all rows from each key's latest day, including tombstones.

    A rank window would give the same result, but sends all tied rows of a key to a single task.
    """
    latest_days = history.groupBy(*entity.key).agg(F.max("ds").alias("ds"))
    return lookup_join(history, latest_days, [*entity.key, "ds"], "left_semi")


def current_rows(
    history: DataFrame, entity: Entity, day: date | None = None
) -> DataFrame:
    """Return the live rows as of ``day`` (default: latest).

    Tombstones must be filtered out last, otherwise deleted keys would reappear.
    """
    return latest_rows(filter_history_until(history, day), entity).filter(
        LIVE_CONDITION
    )


def get_state_defining_rows(history: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's latest rows if at least one of them is live.

    These are the rows that any later state depends on, under both row and version semantics.
    """
    latest_days = history.groupBy(*entity.key).agg(
        F.max("ds").alias("ds"),
        expr(f"max(IF({LIVE_CONDITION}, ds, NULL))").alias("_last_live"),
    )
    return lookup_join(
        history, latest_days.filter("ds = _last_live"), [*entity.key, "ds"], "left_semi"
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the ``rows`` whose key appears in ``keys_df``."""
    return lookup_join(
        rows, keys_df.select(*entity.key).distinct(), entity.key, "left_semi"
    )


def compute_current_rows_delta(
    existing_rows: DataFrame, new_rows: DataFrame, entity: Entity
) -> DataFrame:
    """Return the rows that ``new_rows`` makes current (``sign`` 1) and those it supersedes (-1).

    Only keys in ``new_rows`` are considered. Late-arriving rows may be older than ``existing_rows``.
    """
    affected_rows = filter_by_keys(existing_rows, new_rows, entity).withColumn(
        "_known_ds", col("ds")
    )
    rows = affected_rows.unionByName(new_rows, allowMissingColumns=True)
    latest_days = rows.groupBy(*entity.key).agg(
        F.max("ds").alias("_last"), F.max("_known_ds").alias("_last_known")
    )
    sign = expr("IF(ds = _last, 1, 0) - IF(_known_ds = _last_known, 1, 0)")
    signed_rows = lookup_join(
        rows.filter(LIVE_CONDITION), latest_days, entity.key
    ).select(*new_rows.columns, sign.alias("sign"))
    return signed_rows.filter("sign != 0")


def latest_rows_with_ties(history: DataFrame, entity: Entity) -> DataFrame:
    """Return ``latest_rows`` with each key's tied row count (``n_tied``) and ``n_change_days``."""
    daily_counts = history.groupBy(*entity.key, "ds").agg(count("*").alias("_n_rows"))
    latest_days = daily_counts.groupBy(*entity.key).agg(
        F.max("ds").alias("ds"),
        max_by("_n_rows", "ds").alias("n_tied"),
        count("*").alias("n_change_days"),
    )
    return lookup_join(history, latest_days, [*entity.key, "ds"])


def versions(rows: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate history or load rows by key and day, keeping the last one written."""
    return one_per(
        rows.filter(key_not_null_condition(entity)), [*entity.key, "ds"], ["row_id"]
    )


def last_versions(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest version of each key, including tombstones."""
    return one_per(
        rows.filter(key_not_null_condition(entity)), entity.key, ["ds", "row_id"]
    )


def get_state_as_of(
    history: DataFrame, entity: Entity, day: date | None = None
) -> DataFrame:
    """Return one row per key that is live as of ``day`` (default: latest)."""
    return last_versions(filter_history_until(history, day), entity).filter(
        LIVE_CONDITION
    )


def pivot_states_by_day(
    history: DataFrame, entity: Entity, days: Mapping[str, date]
) -> DataFrame:
    """Compute each key's state on several days in one pass.

    Returns one struct column per entry in ``days``, null if the key is not live on that day.
    """
    live_values = when(
        expr(LIVE_CONDITION), struct("row_id", *entity.attributes, "ds_first")
    )
    state_columns = [
        max_by(live_values, when(col("ds") <= day, struct("ds", "row_id"))).alias(name)
        for name, day in days.items()
    ]
    filtered_history = filter_history_until(history, max(days.values())).filter(
        key_not_null_condition(entity)
    )
    return filtered_history.groupBy(*entity.key).agg(*state_columns)


def get_version_transitions(
    history: DataFrame, entity: Entity, *lag_columns: str
) -> DataFrame:
    """Return each version with values from the previous version. See ``with_previous``."""
    return with_previous(versions(history, entity), entity, *lag_columns)


def with_previous(
    versions_df: DataFrame, entity: Entity, *lag_columns: str
) -> DataFrame:
    """Add ``live``, ``was_live`` and a ``previous_<column>`` for each of ``lag_columns``."""
    window = version_window(entity)
    previous_columns = {
        f"previous_{name}": lag(name).over(window) for name in lag_columns
    }
    was_live = lag("live", default=False).over(window)
    return versions_df.withColumn("live", expr(LIVE_CONDITION)).withColumns(
        {"was_live": was_live, **previous_columns}
    )


def get_validity_periods(history: DataFrame, entity: Entity) -> DataFrame:
    """Return live versions with ``valid_from`` and an exclusive ``valid_to`` (null if still current)."""
    return (
        versions(history, entity)
        .withColumn("valid_to", lead("ds").over(version_window(entity)))
        .filter(LIVE_CONDITION)
        .withColumnRenamed("ds", "valid_from")
    )
