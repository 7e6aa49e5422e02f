"""Test that synthetic loads change at the configured rates and each daily snapshot builds on the previous one."""

from hashlib import md5
from uuid import UUID

import pytest
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tests.items import ITEM, make_df
from tests.results import read_records, collect_row_counts
from varve.hr import EMPLOYEE
from varve.operators.synthetic import (
    GenerationSpec,
    generate_base_table,
    simulate_changes,
)
from varve.plans.shared_sql import on, state_as_of
from varve.plans.upkeep import evolve_snapshot

RECIPE = GenerationSpec({}, deleted=0.1, edited=0.2, added=0.05)


def index_by_key(df: DataFrame) -> dict[str, tuple]:
    row_counts = collect_row_counts(df)
    rows_by_key = {row[0]: row for row in row_counts}
    assert len(rows_by_key) == row_counts.total()
    return rows_by_key


def test_daily_change_rates_match_generation_spec(spark):
    base_df = generate_base_table(spark, ITEM, RECIPE, 10_000)
    snapshots = [
        index_by_key(simulate_changes(base_df, ITEM, RECIPE, generation))
        for generation in range(4)
    ]
    assert snapshots[0] == index_by_key(base_df)

    seen_keys = set(snapshots[0])
    for before, after in zip(snapshots, snapshots[1:]):
        retained_keys, added_keys = (
            before.keys() & after.keys(),
            after.keys() - before.keys(),
        )
        assert 1 - len(retained_keys) / len(before) == pytest.approx(
            RECIPE.deleted, rel=0.15
        )
        assert len(added_keys) / len(snapshots[0]) == pytest.approx(
            RECIPE.added, rel=0.15
        )
        # An update changes each of the two attributes with probability 0.5, so one in four updates is a no-op.
        n_updated = sum(before[key] != after[key] for key in retained_keys)
        assert n_updated / len(retained_keys) == pytest.approx(
            RECIPE.edited * 3 / 4, rel=0.15
        )
        assert not added_keys & seen_keys
        seen_keys |= added_keys


def expected_random_value(*inputs: str | int) -> int:
    """Reproduce the hash-based pseudorandom value that Spark computes for strings and 32-bit integers."""
    hash_value = 42
    for value in inputs:
        encoded = (
            value.encode() if isinstance(value, str) else value.to_bytes(4, "little")
        )
        hash_value = xxh64_intdigest(encoded, hash_value)
    return hash_value % 2**53


def test_generated_keys_match_iterative_reference(spark):
    initial_keys = ["", " ", "é", "\U0001f600", *map(str, range(40))]
    keys = set(initial_keys)
    for day in range(1, 11):
        keys = {
            key
            for key in keys
            if expected_random_value(key, day, "delete") >= RECIPE.deleted * 2**53
        }
        seed_keys = [
            key
            for key in initial_keys
            if expected_random_value(key, day, "add") < RECIPE.added * 2**53
        ]
        keys |= {
            str(
                UUID(
                    md5(str(expected_random_value(key, day, "id")).encode()).hexdigest()
                )
            )
            for key in seed_keys
        }
    assert (
        index_by_key(
            simulate_changes(
                make_df(spark, ITEM.schema, zip(initial_keys)), ITEM, RECIPE, 10
            )
        ).keys()
        == keys
    )


def test_simulation_is_independent_of_partitioning(spark):
    base_df = generate_base_table(spark, ITEM, RECIPE, 500)
    assert index_by_key(simulate_changes(base_df, ITEM, RECIPE, 5)) == index_by_key(
        simulate_changes(base_df.repartition(7), ITEM, RECIPE, 5)
    )


def test_edge_case_employees_start_unchanged_and_new_salaries_are_in_range(
    spark, extracts
):
    stored = {
        row["employee_id"]: row
        for row in read_records(extracts["odd"], state_as_of(EMPLOYEE, on()))
    }
    initial_snapshot = index_by_key(evolve_snapshot(spark, extracts["odd"], days=0))
    assert initial_snapshot == {
        key: tuple(row[name] for name in EMPLOYEE.columns)
        for key, row in stored.items()
    }

    salaries = index_by_key(
        evolve_snapshot(spark, extracts["odd"], days=30).select("employee_id", "salary")
    )
    new_salaries = [
        salary
        for key, salary in salaries.values()
        if key not in stored or salary != stored[key]["salary"]
    ]
    assert new_salaries and all(
        salary in range(50_000, 100_001, 1000) for salary in new_salaries
    )


def test_new_hires_use_existing_department_and_title_pairs(spark, extracts):
    before, after = (
        evolve_snapshot(spark, extracts["odd"], days=days) for days in (0, 30)
    )
    assert index_by_key(after).keys() - index_by_key(before).keys()
    assert set(collect_row_counts(after, "department", "job_title")) <= set(
        collect_row_counts(before, "department", "job_title")
    )
