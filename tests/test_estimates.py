"""Test that estimates are within their error bounds, using exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.items import ITEM, day, write_bronze_loads, list_data_files
from tests.results import assert_rows, read_records
from varve.hr import EMPLOYEE
from varve.jobs import quality
from varve.operators import sketches
from varve.plans import estimates
from varve.plans.shared_sql import on, active_rows_as_of


@pytest.fixture(params=["odd", "larger"])
def data_dir(request, extracts) -> str:
    return extracts[request.param]


def test_column_cardinality_is_within_five_percent(spark, data_dir):
    values = defaultdict(list)
    for row in read_records(data_dir, "employee_loads"):
        for name in EMPLOYEE.columns:
            values[row["ds"], name] += [] if row[name] is None else [row[name]]

    rows = estimates.approx_column_cardinality(spark, data_dir).collect()
    assert sorted((row.ds, row.column_name) for row in rows) == sorted(values)
    for row in rows:
        non_null_values = values[row.ds, row.column_name]
        assert row.approx_distinct <= row.n_filled == len(non_null_values)
        assert row.approx_distinct == pytest.approx(
            len(set(non_null_values)), rel=0.05, abs=2
        )


def test_history_growth_is_within_three_percent(spark, data_dir):
    loads = read_records(data_dir, "employee_loads")
    rows = estimates.approx_history_growth(spark, data_dir).collect()
    assert sorted(row.ds for row in rows) == sorted({row["ds"] for row in loads})
    for row in rows:
        cumulative_rows = [
            tuple(load[name] for name in EMPLOYEE.columns)
            for load in loads
            if load["ds"] <= row.ds
        ]
        assert row.n_rows == len(cumulative_rows)
        assert row.approx_ids == pytest.approx(
            len({key for key, *_ in cumulative_rows} - {None}), rel=0.03, abs=2
        )
        assert row.approx_contents == pytest.approx(
            len(set(cumulative_rows)), rel=0.03, abs=2
        )


def test_incremental_summary_does_not_read_older_loads(lake):
    write_bronze_loads(lake, {1: [("a", "Ann"), (None, "Nobody")]})
    quality.summarise_new_loads(lake, ITEM)
    for file in list_data_files(lake.bronze(ITEM)):
        file.write_text("summarised already, so never read again")

    write_bronze_loads(lake, {2: [("a", "Ann"), ("", "Ann")]})
    assert quality.summarise_new_loads(lake, ITEM) == [day(2)]
    growth_df = sketches.estimate_cumulative_counts(
        quality.load_summaries_table(lake, ITEM).read()
    )
    assert_rows(growth_df, growth_df.columns, [(day(1), 2, 1, 2), (day(2), 4, 2, 3)])


def test_salary_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    salaries = defaultdict(list)
    for row in read_records(
        data_dir,
        f"{active_rows_as_of(EMPLOYEE, on())} WHERE salary NOT NULL ORDER BY salary",
    ):
        salaries[row["job_title"]].append(float(row["salary"]))

    rows = estimates.approx_salary_quantiles(spark, data_dir).collect()
    expected_keys = Counter(
        (title, percentile)
        for title in salaries
        for percentile in estimates.PERCENTILES
    )
    assert Counter((row.job_title, row.percentile) for row in rows) == expected_keys
    for row in rows:
        sorted_salaries = salaries[row.job_title]
        min_rank = bisect_left(sorted_salaries, row.approx_salary) + 1
        max_rank = bisect_right(sorted_salaries, row.approx_salary)
        tolerance = 0.01 * len(sorted_salaries) + 1
        assert row.n_salaries == len(sorted_salaries) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_salaries) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark, data_dir):
    loads = read_records(data_dir, "employee_loads")
    counts = Counter(
        (name, row[name]) for row in loads for name in estimates.WATCHED_COLUMNS
    )
    rows = estimates.approx_frequent_values(spark, data_dir).collect()
    approx_counts = {
        (row.column_name, row.field_value): row.approx_count for row in rows
    }

    heavy_hitters = {
        key
        for key, n in counts.items()
        if key[1] is not None and n >= 0.01 * len(loads)
    }
    assert (
        heavy_hitters
        and heavy_hitters <= approx_counts.keys()
        and len(approx_counts) == len(rows)
    )
    for (name, value), estimate in approx_counts.items():
        assert value is not None and counts[name, value] >= 0.005 * len(loads)
        assert abs(estimate - counts[name, value]) <= 0.005 * len(loads)
