"""Test versioned silver and gold tables: atomic daily commits, snapshot reads and rollbacks."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.items import day, live_row, write_silver_history, write_bronze_loads
from tests.results import assert_rows, read_records, collect_row_counts
from varve.errors import CommitConflict, OutOfOrderLoad, UnknownVersion
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.jobs import transactions
from varve.jobs.current_table import CurrentTable
from varve.jobs.privacy import erase_leavers
from varve.jobs.transactions import TransactionalLake
from varve.plans.reports import department_stats
from varve.plans.shared_sql import (
    after_history_predicate,
    on,
    active_rows_as_of,
    state_as_of,
    versions,
)
from varve.plans.upkeep import transactional_silver
from varve.sources.extract import Extract
from varve.streaming.changes import ServingTable

ENTITIES = [EMPLOYEE, DEPARTMENT]
METRIC_COLUMNS = ["total_salary", "budget"]


@pytest.fixture
def versioned(lake) -> TransactionalLake:
    write_silver_history(
        lake, [live_row(1, employee_id="a", department="Sales", salary=10)], EMPLOYEE
    )
    write_silver_history(
        lake, [live_row(1, department_id="s", name="Sales", budget=100)], DEPARTMENT
    )
    write_bronze_loads(lake, {2: [("a", *[None] * 5, "Sales", 20)]}, EMPLOYEE)
    write_bronze_loads(lake, {2: [("s", "Sales", None, 200)]}, DEPARTMENT)
    return TransactionalLake(lake)


def test_pinned_snapshot_is_isolated_from_commits_and_rollbacks(versioned):
    initial_snapshot = versioned.pin()
    merged_snapshot = versioned.pin(
        versioned.commit_day(day(2), ENTITIES).version.number
    )
    with pytest.raises(OutOfOrderLoad):
        versioned.commit_day(day(2), ENTITIES)
    versioned.roll_back(initial_snapshot.version.number)

    assert_rows(merged_snapshot.report(), METRIC_COLUMNS, [(20.0, 200.0)])
    assert_rows(merged_snapshot.state(EMPLOYEE), ["ds_first", "ds"], [(day(1), day(2))])
    assert_rows(merged_snapshot.history(EMPLOYEE), ["ds"], [(day(1),), (day(2),)])
    for snapshot in (initial_snapshot, versioned.pin()):
        assert_rows(snapshot.report(), METRIC_COLUMNS, [(10.0, 100.0)])
        assert_rows(snapshot.history(EMPLOYEE), ["ds"], [(day(1),)])
    assert versioned.pending() == {day(2): ENTITIES}


def test_patch_compaction_preserves_state_and_history(versioned, monkeypatch):
    monkeypatch.setattr(transactions, "MAX_PATCHES", 0)
    assert len(versioned.commit_day(day(2), [EMPLOYEE]).version.tables["employee"]) == 1
    assert_rows(versioned.pin().report(), METRIC_COLUMNS, [(20.0, 100.0)])
    assert_rows(versioned.pin().history(EMPLOYEE), ["ds"], [(day(1),), (day(2),)])


def test_report_failure_aborts_commit_and_leaves_silver_unchanged(
    versioned, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    initial_snapshot = versioned.pin()
    monkeypatch.setattr(transactions, "report_from", raise_storage_error)
    with pytest.raises(OSError, match="storage is down"):
        versioned.commit_day(day(2), ENTITIES)
    assert versioned.pin().version == initial_snapshot.version
    assert_rows(versioned.pin().history(DEPARTMENT), ["ds"], [(day(1),)])


def test_second_commit_from_same_parent_raises_conflict(lake):
    store = lake.store("contested")
    for version_number in range(1, 10):
        parent = store.latest()
        store.commit(parent, {}, writer="first")
        with pytest.raises(CommitConflict):
            lake.store("contested").commit(parent, {}, writer="second")
        assert (store.latest().number, store.latest().note) == (
            version_number,
            {"writer": "first"},
        )
    with pytest.raises(UnknownVersion):
        store.version(10)


def test_initial_version_matches_gold_report_including_ties(spark, extracts):
    lake = Extract(spark, extracts["odd"]).trial_lake(history=True)
    expected_df = department_stats(spark, extracts["odd"])
    assert collect_row_counts(
        TransactionalLake(lake).pin().report(), *expected_df.columns
    ) == collect_row_counts(expected_df)


def test_truncated_load_is_neither_committed_nor_left_pending(lake, versioned):
    write_bronze_loads(lake, {3: []}, EMPLOYEE)
    versioned.commit_pending()
    assert [
        snapshot.progress[EMPLOYEE].n_live for snapshot in versioned.versions()
    ] == [1, 1]
    assert TransactionalLake(lake).pending() == {}


def test_pinned_history_is_isolated_from_unversioned_silver_writes(lake, versioned):
    snapshot = versioned.pin()
    write_silver_history(lake, [live_row(1, employee_id="rewritten")], EMPLOYEE)
    assert_rows(snapshot.history(EMPLOYEE), ["employee_id"], [("a",)])


def test_superseded_and_null_key_rows_are_quarantined(lake, versioned):
    write_bronze_loads(
        lake, {2: [("a", "Lost"), ("a", "Ann"), (None, "Nobody")]}, EMPLOYEE
    )
    versioned.commit_pending()
    quarantined_df = lake.quarantined_rows(EMPLOYEE).read()
    assert_rows(
        quarantined_df,
        ["first_name", "reason"],
        [("Lost", "superseded"), ("Nobody", "null_id")],
    )


def test_pii_erasure_applies_to_all_versions_and_derived_tables(lake):
    write_silver_history(
        lake,
        [live_row(1, employee_id=key, first_name=key.upper()) for key in "abcdef"],
        EMPLOYEE,
    )
    write_bronze_loads(lake, {2: [(key, key.upper()) for key in "bcdef"]}, EMPLOYEE)
    versioned = TransactionalLake(lake)
    versioned.commit_pending()
    CurrentTable(lake, EMPLOYEE).merge_until(day(1))
    ServingTable(lake, EMPLOYEE).apply_batch(versioned.pin().history(EMPLOYEE), 0)

    erase_leavers(lake, EMPLOYEE, day(200))
    stored_tables = [
        pq.ParquetFile(file).read().to_pydict()
        for file in Path(lake.root).rglob("*.parquet")
    ]
    assert {
        name for table in stored_tables for name in table.get("first_name", [])
    } == {None, *"BCDEF"}
    assert [
        snapshot.history(EMPLOYEE).count() for snapshot in versioned.versions()
    ] == [6, 7]


def compute_expected_totals(active_rows: dict) -> tuple:
    employees, departments = (active_rows[entity] for entity in ENTITIES)
    department_groups = [
        [e for e in employees if e["department"] == d["name"] is not None]
        for d in departments
    ]
    salaries = [
        e["salary"]
        for group in department_groups
        for e in group
        if e["salary"] is not None
    ]
    return sum(map(bool, department_groups)), float(sum(salaries)) if salaries else None


@pytest.mark.parametrize("extract", ["odd", "sample"])
def test_each_version_matches_reference_replay_of_loads(spark, extracts, extract):
    data_dir = extracts[extract]

    def select_entity_columns(entity, row):
        return {name: row[name] for name in entity.columns}

    state = {
        e: {
            row[e.key[0]]: select_entity_columns(e, row)
            for row in read_records(data_dir, state_as_of(e, on()))
        }
        for e in ENTITIES
    }
    active_rows = {
        entity: read_records(data_dir, active_rows_as_of(entity, on()))
        for entity in ENTITIES
    }
    pending_loads = {}
    for e in ENTITIES:
        for row in read_records(
            data_dir,
            f"{versions(e, f'{e.name}_loads')} WHERE {after_history_predicate(e)}",
        ):
            pending_loads.setdefault(row["ds"], {}).setdefault(e, {})[row[e.key[0]]] = (
                select_entity_columns(e, row)
            )

    expected = [
        ("open", *map(len, state.values()), *compute_expected_totals(active_rows))
    ]
    for _, loads in sorted(pending_loads.items()):
        accepted_loads = {
            e: load
            for e, load in loads.items()
            if 5 * len(state[e].keys() - load) <= len(state[e])
        }
        for e, load in accepted_loads.items():
            changed_keys = {
                key for key in {*state[e], *load} if state[e].get(key) != load.get(key)
            }
            active_rows[e] = [
                row for row in active_rows[e] if row[e.key[0]] not in changed_keys
            ]
            active_rows[e] += [load[key] for key in changed_keys & load.keys()]
        if accepted_loads:
            state |= accepted_loads
            expected.append(
                (
                    "merge",
                    *map(len, state.values()),
                    *compute_expected_totals(active_rows),
                )
            )
    if expected[1:]:
        expected += [("rollback", *expected[-2][1:]), expected[-1]]

    actual_df = transactional_silver(spark, data_dir).drop("ds")
    assert_rows(
        actual_df,
        actual_df.columns,
        [(version_number, *row) for version_number, row in enumerate(expected, 1)],
    )
