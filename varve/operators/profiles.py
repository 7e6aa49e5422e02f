"""Data profiling, drift measurement and volume anomaly detection for daily loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    every,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from varve.entities import Entity
from varve.functions.calendar import next_load_day, previous_load_day
from varve.functions.values import safe_divide
from varve.operators.reshape import unpivot_columns
from varve.sources.stamps import with_row_hash

BASELINE_DAYS = 28
ANOMALY_MAD_THRESHOLD = 6


def column_profile(loads: DataFrame, entity: Entity) -> DataFrame:
    """Profile completeness, cardinality and value length per day and column, without exposing raw values."""
    frequencies = (
        unpivot_columns(loads, entity.columns)
        .groupBy("ds", "column_name", "value")
        .count()
    )
    return frequencies.groupBy("ds", "column_name").agg(
        F.sum("count").alias("n_rows"),
        expr("sum(IF(value IS NULL, count, 0))").alias("n_null"),
        expr("sum(IF(trim(value) = '', count, 0))").alias("n_blank"),
        count("value").alias("n_distinct"),
        expr("max(IF(value IS NULL, 0, count))").alias("top_count"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
    )


def group_by_content(loads: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate on the declared columns, returning occurrence counts and first and last load dates."""
    # Track each month's days in a bitmask, which, unlike a set, can be aggregated in place.
    monthly_stats = (
        with_row_hash(loads, entity)
        .groupBy("row_hash", *entity.key, trunc("ds", "month"))
        .agg(
            F.min("row_id").alias("first_row_id"),
            count("*").alias("n_rows"),
            expr("bit_or(shiftleft(1L, day(ds)))").alias("day_bits"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )
    return (
        monthly_stats.groupBy("row_hash", *entity.key)
        .agg(
            F.min("first_row_id").alias("first_row_id"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(bit_count("day_bits")).alias("n_days"),
            F.min("first_ds").alias("first_ds"),
            F.max("last_ds").alias("last_ds"),
        )
        .select("first_row_id", *entity.key, "n_rows", "n_days", "first_ds", "last_ds")
    )


def measure_drift(
    loads: DataFrame, categories: Mapping[str, Column], load_days: Sequence[date]
) -> DataFrame:
    """Compute the total variation ``distance`` between the category distributions of consecutive loads."""

    def pair_with_previous_load(counts: DataFrame, *group_columns: str) -> DataFrame:
        comparison_sides = array(
            struct("ds", lit(True).alias("is_later")),
            struct(next_load_day(load_days).alias("ds"), lit(False).alias("is_later")),
        )
        return (
            counts.select(*group_columns, "count", inline(comparison_sides))
            .filter(isnotnull(previous_load_day(load_days)))
            .groupBy("ds", *group_columns)
            .agg(
                expr("sum(IF(is_later, 0, count))").alias("earlier"),
                expr("sum(IF(is_later, count, 0))").alias("later"),
            )
        )

    row_counts = pair_with_previous_load(loads.groupBy("ds").count()).toDF(
        "ds", "earlier_size", "later_size"
    )
    counts = (
        unpivot_columns(loads, categories).groupBy("ds", "column_name", "value").count()
    )
    # Use a common denominator for the proportions so the sum is exact regardless of order.
    scaled_diff = expr(
        """
        abs(CAST(later AS decimal(18)) * earlier_size - CAST(earlier AS decimal(18)) * later_size)"""
    )
    denominator = expr("2D * earlier_size * later_size")
    return (
        pair_with_previous_load(counts, "column_name", "value")
        .join(
            broadcast(row_counts), "ds"
        )  # Safe to broadcast: at most one row per calendar day
        .groupBy("ds", "column_name", previous_load_day(load_days).alias("previous_ds"))
        .agg(
            safe_divide(F.sum(scaled_diff), F.max(denominator)).alias("distance"),
            count_if(col("earlier") == 0).alias("n_new"),
            count_if(col("later") == 0).alias("n_vanished"),
        )
    )


def load_calendar(df: DataFrame, entity_names: Sequence[str]) -> DataFrame:
    """Return load size and staleness per entity and calendar day. ``df`` must have ``entity`` and ``ds``."""
    row_counts = df.groupBy("entity", "ds").agg(count("*").alias("n_rows"))
    calendar = (
        row_counts.agg(sequence(F.min("ds"), F.max("ds")).alias("days"))
        .select(explode("days").alias("ds"))
        .withColumn("entity", explode(lit(list(entity_names))))
    )
    preceding_window = (
        Window.partitionBy("entity")
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_loaded = isnotnull("n_rows")
    previous_load = F.max(when(is_loaded, struct("ds", "n_rows"))).over(
        preceding_window
    )
    return (
        calendar.join(row_counts, ["entity", "ds"], "left")
        .withColumn("previous", previous_load)
        .select(
            "entity",
            "ds",
            zeroifnull("n_rows").alias("n_rows"),
            col("previous.ds").alias("previous_ds"),
            when(is_loaded, 0)
            .otherwise(datediff("ds", "previous.ds"))
            .alias("days_stale"),
            safe_divide("n_rows", "previous.n_rows").alias("size_ratio"),
            every(is_loaded).over(Window.partitionBy("ds")).alias("report_ready"),
        )
    )


def detect_volume_anomalies(history: DataFrame) -> DataFrame:
    """Flag daily live and tombstone row counts per ``entity`` that deviate from a rolling baseline.

    Uses the median and median absolute deviation (MAD), so one spike does not mask another.
    """
    row_kind = expr("IF(ds_deleted IS NULL, 'live', 'tombstone')").alias("row_kind")
    row_counts = history.groupBy("entity", "ds", row_kind).agg(
        count("*").alias("n_rows")
    )
    calendar = (
        row_counts.groupBy("entity")
        .agg(sequence(F.min("ds"), F.max("ds")).alias("days"))
        .select("entity", explode("days").alias("ds"))
        .withColumn("row_kind", explode(lit(["live", "tombstone"])))
    )
    baseline_window = (
        Window.partitionBy("entity", "row_kind")
        .orderBy("ds")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    deviations = transform("recent", lambda n: F.abs(n - col("expected")))
    anomaly_condition = (
        f"abs(n_rows - expected) > {ANOMALY_MAD_THRESHOLD} * greatest(spread, 1)"
    )
    return (
        calendar.join(row_counts, ["entity", "ds", "row_kind"], "left")
        .fillna({"n_rows": 0})
        .withColumn("recent", collect_list("n_rows").over(baseline_window))
        .withColumn("expected", _baseline_median(col("recent")))
        .withColumn("spread", _baseline_median(deviations))
        .withColumn("is_anomaly", expr(f"coalesce({anomaly_condition}, false)"))
        .drop("recent")
    )


def _baseline_median(values: Column) -> Column:
    """Return the median of a full baseline window, or null if there are too few days."""
    sorted_values = sort_array(values)
    middle_sum = get(sorted_values, (BASELINE_DAYS - 1) // 2) + get(
        sorted_values, BASELINE_DAYS // 2
    )
    return when(size(values) == BASELINE_DAYS, middle_sum / 2)
