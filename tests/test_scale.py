"""Test the properties that jobs need to scale: skew handling for hot keys and scan pruning."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.items import ITEM, day, make_df, write_bronze_loads
from tests.results import assert_rows, collect_row_counts
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.jobs.comparison import compared
from varve.operators import changes, delta, skew
from varve.operators.budgets import department_stats
from varve.operators.components import connected_components
from varve.operators.state import current_rows
from varve.sources.extract import Extract
from varve.sources.scratch import written_out

# Simulate large data with a few thousand rows: disable auto-broadcast and make a third of the rows count as skew.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def make_skewed_df(spark, key: str, n_rows: int = 30_000) -> DataFrame:
    """Build a single-day DataFrame in which every third row has the SQL expression ``key`` as its id."""
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "id AS row_id",
        f"IF(id % 3 = 0, {key}, string(id)) AS id",
        "sha2(string(id), 256) AS owner",
        "CAST(id AS decimal(18,2)) AS price",
        *[
            f"DATE '2024-01-01' + int(id DIV {n_rows}) AS {name}"
            for name in ("ds", "ds_first")
        ],
        "CAST(NULL AS date) AS ds_deleted",
    )


@pytest.mark.parametrize("key", ["'hot'", "NULL"])
def test_current_rows_splits_skewed_partition_and_keeps_all_ties(
    spark, settings, plan_of, key
):
    settings(LARGE_SCALE_CONF)
    current_df = current_rows(make_skewed_df(spark, key), ITEM)
    assert "skew=true" in plan_of(current_df)
    assert current_df.count() == 30_000


def test_merge_avoids_join_explosion_with_hot_key_on_both_sides(
    spark, settings, plan_of
):
    settings(LARGE_SCALE_CONF)
    df = make_skewed_df(spark, "'hot'")
    changes_df = delta.compute_changes_with_ties(
        df, df, ITEM, day(2), delta.diff_with_ties(df, df, ITEM)
    )
    assert "skew=true" in plan_of(changes_df)
    assert_rows(changes_df, ["id", "change_kind"], [("hot", "modified")] * 10_000)


def test_daily_merge_scans_twice_and_fetches_full_rows_only_for_affected_keys(
    spark, plan_of
):
    history_df = make_skewed_df(spark, "'hot'")
    load_df = make_skewed_df(spark, "'hot'", 29_999)
    affected_keys = delta.find_affected_keys(history_df, load_df, ITEM)
    with written_out(affected_keys) as materialized_keys:
        keys_plan = plan_of(affected_keys)
        rows_plan = plan_of(
            delta.get_affected_rows(history_df, load_df, ITEM, materialized_keys)
        )
        assert_rows(
            materialized_keys,
            ["id", "n_keys"],
            [("hot", 1), ("29999", 0), (None, 19_999)],
        )
    assert keys_plan.count("Range (0, 29999") == rows_plan.count("Range (0, 29999") == 1
    assert (
        re.search("Exchange hash.*\n.*partial_max_by", keys_plan)
        and "Exchange hash" not in rows_plan
    )

    with compared(history_df, load_df, ITEM, day(2)) as comparison:
        assert_rows(comparison.changed, ["id", "change_kind"], [("29999", "deleted")])
        assert not any("Range" in plan_of(df) for df in vars(comparison).values())


def test_backfill_detects_changes_without_reading_attribute_columns(
    lake, settings, plan_of
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    write_bronze_loads(
        lake,
        {1: [("a", "Ann", 1), ("b", "Bo", 1)], 2: [("a", "Al", 1), ("b", "Bo", 1)]},
    )
    changes_df = changes.detect_fingerprint_changes(
        lake.bronze(ITEM).read(), ITEM, [day(1), day(2)]
    )
    plan = plan_of(changes_df)
    assert "Window" in plan and not any(name in plan for name in ITEM.attributes)
    assert_rows(
        changes_df.filter(col("ds") == day(2)), ["id", "row_id"], [("a", 0), ("a", 2)]
    )


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, settings, monkeypatch
):
    settings(
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    monkeypatch.setattr(skew, "PAIRS_PER_TASK", 100)
    left = make_skewed_df(spark, "'hot'", 300).select("id", "owner")
    right = make_skewed_df(spark, "IF(id % 2 = 0, 'hot', NULL)", 120).select(
        "id", "price"
    )
    for sides in ((left, right), (right, left)):
        joined_df = skew.salted_join(*sides, ["id"])
        assert collect_row_counts(joined_df) == collect_row_counts(
            sides[0].join(sides[1], "id")
        )
        partition_counts = collect_row_counts(
            joined_df.select("id", spark_partition_id())
        )
        assert max(partition_counts.values()) < partition_counts.total() / 4


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1000, 1300)]
    labels = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, chain + star + chain)
    )
    component_stats = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_rows(component_stats, [], [(0, 300, 301), (1000, 1299, 300)])


def test_report_prunes_pii_columns_and_pushes_down_date_filter(
    spark, extracts, settings, plan_of
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    extract = Extract(spark, extracts["sample"])
    current_dfs = [
        current_rows(extract.history(entity), entity, day(9))
        for entity in (EMPLOYEE, DEPARTMENT)
    ]
    scans = re.findall("FileScan.*", plan_of(department_stats(*current_dfs)))
    assert scans and all("LessThanOrEqual(ds,2024-01-09)" in scan for scan in scans)
    assert not any(name in scan for scan in scans for name in EMPLOYEE.personal)


def test_read_days_lists_only_files_in_requested_partition(lake):
    write_bronze_loads(lake, {1: zip("a"), 2: zip("a"), 3: zip("a")})
    assert all(
        "ds=2024-01-02" in file
        for file in lake.bronze(ITEM).read_days([day(2)]).inputFiles()
    )
