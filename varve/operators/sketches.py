"""Approximate statistics from bounded-size sketches. Only sketches are shuffled, never raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from varve.entities import Entity
from varve.sources.stamps import with_row_hash

# 2^15 HyperLogLog registers take 32 kB and have a standard error of about 0.6%.
REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Approximate relative width of a histogram bin.
BIN_WIDTH = 0.005
# Number of intermediate groups in the two-stage merge of per-task sketches.
MERGE_GROUPS = 64

DAILY_SUMMARY_SCHEMA = {"n_rows": "bigint", "keys": "binary", "contents": "binary"}


def distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch of ``columns``, skipping rows where any of them is null.

    Values are hashed first because the sketch supports few types and would ignore empty strings.
    """
    all_not_null = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), REGISTER_BITS)


def estimate_column_cardinality(loads: DataFrame, entity: Entity) -> DataFrame:
    """Return the exact non-null count (``n_filled``) and approximate distinct count per day and column."""
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_filled"),
            distinct_sketch(name).alias("sketch"),
        )
        for name in entity.columns
    ]
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n_filled"))
    return (
        loads.withColumn("_group", _merge_group())
        .groupBy("ds", "_group")
        .agg(array(*sketches).alias("_columns"))
        .select("ds", inline("_columns"))
        .groupBy("ds", "column_name")
        .agg(F.sum("n_filled").alias("n_filled"), estimate.alias("approx_distinct"))
    )


def build_daily_summaries(loads: DataFrame, entity: Entity) -> DataFrame:
    """Build one ``DAILY_SUMMARY_SCHEMA`` row per day: the row count and sketches of keys and row hashes."""
    sketches = {
        "keys": distinct_sketch(*entity.key),
        "contents": distinct_sketch("row_hash"),
    }
    return (
        with_row_hash(loads, entity)
        .withColumn("_group", _merge_group())
        .groupBy("ds", "_group")
        .agg(
            count("*").alias("n_rows"),
            *[sketch.alias(name) for name, sketch in sketches.items()],
        )
        .groupBy("ds")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[hll_union_agg(name).alias(name) for name in sketches],
        )
    )


def estimate_cumulative_counts(summaries: DataFrame) -> DataFrame:
    """Return each day's cumulative row count and approximate distinct key and row hash counts."""
    cumulative_window = Window.orderBy("ds").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return summaries.select(
        "ds",
        F.sum("n_rows").over(cumulative_window).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("keys").over(cumulative_window)).alias(
            "approx_ids"
        ),
        hll_sketch_estimate(hll_union_agg("contents").over(cumulative_window)).alias(
            "approx_contents"
        ),
    )


def estimate_quantiles(
    df: DataFrame, group_column: str, value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_values`` and an observed value at the approximate rank, per group and ``percentile``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col(value_column).cast("double"), probabilities, QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "_estimates")
    return (
        df.filter(isnotnull(value_column))
        .groupBy(group_column)
        .agg(count("*").alias("n_values"), estimates.alias("_estimates"))
        .select(
            group_column,
            "n_values",
            explode(by_percentile).alias("percentile", "estimate"),
        )
    )


def estimate_value_ranges(
    loads: DataFrame, metrics: Mapping[str, Column], tail_share: float
) -> DataFrame:
    """Estimate ``low`` and ``high`` bounds per day and column, with at most ``tail_share`` of values in each tail.

    The bounds come from a histogram with log-scale bins, whose counts can be merged by summing.
    """
    numeric_df = loads.select(
        "ds", *[expr.cast("double").alias(name) for name, expr in metrics.items()]
    )
    values = numeric_df.unpivot("ds", list(metrics), "column_name", "value").dropna()
    bin_no = signum("value") * ceil(log1p(F.abs("value")) / BIN_WIDTH)
    column_window = Window.partitionBy("ds", "column_name")
    n_cumulative = F.sum("n").over(column_window.orderBy("bin_no"))
    n_values = F.sum("n").over(column_window)
    in_range = (n_cumulative > n_values * tail_share) & (
        n_cumulative - col("n") < n_values * (1 - tail_share)
    )
    return (
        values.groupBy("ds", "column_name", bin_no.alias("bin_no"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("in_body", in_range)
        .filter("in_body")
        .groupBy("ds", "column_name")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )


def find_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Find the values in each string column whose estimated share of all rows is at least ``min_share``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the row count.
    The sketch is sized to keep this below a quarter of ``min_share``.
    """
    n_counters = math.ceil(15 / min_share)
    sketches = [
        F.expr(f"approx_top_k_accumulate(`{name}`, {n_counters})").alias(name)
        for name in columns
    ]
    partial_sketches = (
        df.select(
            _merge_group().alias("_group"),
            *[expr.alias(name) for name, expr in columns.items()],
        )
        .groupBy("_group")
        .agg(count("*").alias("_n_rows"), *sketches)
    )
    top_k_exprs = [
        F.expr(
            f"""
            struct('{name}' AS column_name, approx_top_k_estimate(
                approx_top_k_combine(`{name}`, {n_counters}), {math.ceil(2 / min_share)}) AS _items)"""
        )
        for name in columns
    ]
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("_n_rows").alias("_n_rows"), array(*top_k_exprs).alias("_columns"))
        .select("_n_rows", inline("_columns"))
        .select(
            "_n_rows",
            "column_name",
            inline("_items").alias("field_value", "approx_count"),
        )
        .filter(
            isnotnull("field_value")
            & (col("approx_count") >= col("_n_rows") * min_share)
        )
        .drop("_n_rows")
    )


def _merge_group() -> Column:
    """Return the group ID for a two-stage merge, which avoids sending every task's sketch to one reducer."""
    return spark_partition_id() % MERGE_GROUPS
