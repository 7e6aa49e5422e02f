"""Test bronze-to-silver merges for single-day, multi-day and late-arriving loads."""

import random
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import concat, lit, raise_error, udf

from tests.items import (
    CHANGE_COLUMNS,
    ITEM,
    day,
    tombstone_row,
    live_row,
    loads,
    write_silver_history,
    write_bronze_loads,
    list_data_files,
)
from tests.results import assert_rows, collect_row_counts
from varve import Lake
from varve.errors import MissingLoad, OutOfOrderLoad
from varve.jobs import late, merge
from varve.jobs.catch_up import catch_up
from varve.jobs.maintenance import take_snapshot
from varve.jobs.merge import merge_day, rebuild_history
from varve.operators.state import get_state_as_of


def get_owners_as_of(lake: Lake, day_number: int) -> dict[str, str]:
    return dict(
        get_state_as_of(lake.silver(ITEM).read(), ITEM, day(day_number))
        .select("id", "owner")
        .collect()
    )


def test_initial_load_is_copied_to_silver_unchanged(lake):
    rows = [("a", "Ann"), ("a", "Ann"), (None, "Nobody")]
    write_bronze_loads(lake, {1: rows, 2: [("b", "Bo")]})
    merge_day(lake, ITEM, day(1))
    assert_rows(lake.silver(ITEM).read(), ["id", "owner"], rows)


def test_only_changes_are_stored(lake):
    write_silver_history(
        lake,
        [
            live_row(1, id="same", owner="Sam"),
            live_row(1, id="edited", owner="Eda"),
            live_row(1, id="left", owner="Lee"),
            tombstone_row(2, id="back", owner="Bea"),
        ],
    )
    write_bronze_loads(
        lake,
        {3: [("same", "Sam"), ("edited", "EDA"), ("back", "Bea"), (None, "Nobody")]},
    )
    merge_day(lake, ITEM, day(3))
    assert_rows(
        lake.silver(ITEM).read_days([day(3)]),
        CHANGE_COLUMNS,
        [
            ("edited", "EDA", "modified", day(1), day(3)),
            ("left", "Lee", "deleted", day(1), day(3)),
            ("back", "Bea", "added", day(3), day(3)),
        ],
    )
    assert_rows(
        lake.quarantined_rows(ITEM).read(), ["owner", "reason"], [("Nobody", "null_id")]
    )


def test_rerun_without_changes_clears_only_its_partition(lake):
    write_silver_history(
        lake, [live_row(1, id="a", owner="Ann"), live_row(2, id="a", owner="Wrong")]
    )
    first_day_files = list_data_files(lake.silver(ITEM), 1)
    write_bronze_loads(lake, {2: [("a", "Ann")]})
    merge_day(lake, ITEM, day(2))
    assert_rows(lake.silver(ITEM).read(), ["owner", "ds"], [("Ann", day(1))])
    assert list_data_files(lake.silver(ITEM), 1) == first_day_files
    assert lake.spark.read.parquet(lake.silver(ITEM).location.uri).count() == 1


def test_failed_write_preserves_existing_partition(lake):
    write_silver_history(lake, [live_row(1, id="a", owner="Ann")])
    silver = lake.silver(ITEM)
    failing_df = silver.read().withColumn(
        "owner", raise_error(concat(lit("lost "), "id"))
    )
    with pytest.raises(Exception, match="lost a"):
        silver.replace_days(failing_df, [day(1)], rebalance=False)
    assert_rows(silver.read(), ["id", "owner"], [("a", "Ann")])


def test_rejects_missing_or_out_of_order_load(lake):
    write_silver_history(lake, [live_row(3, id="a")])
    write_bronze_loads(lake, {2: [("b",)]})
    with pytest.raises(MissingLoad):
        merge_day(lake, ITEM, day(4))
    with pytest.raises(OutOfOrderLoad):
        merge_day(lake, ITEM, day(2))
    assert catch_up(lake, ITEM) == []
    assert lake.silver(ITEM).days() == [day(3)]


def test_rebuild_preserves_history_missing_from_bronze(lake):
    write_silver_history(lake, [live_row(1, id="a", owner="Ann")])
    write_bronze_loads(lake, {5: [("a", "Al")]})
    with pytest.raises(MissingLoad):
        rebuild_history(lake, ITEM)
    rebuild_history(lake, ITEM, day(5))
    assert_rows(
        lake.silver(ITEM).read(),
        ["owner", "ds_first"],
        [("Ann", day(1)), ("Al", day(1))],
    )


def test_task_retries_do_not_change_rows_or_counts(spark, tmp_path):
    @udf("boolean", useArrow=False)
    def fail_on_first_attempt(key: str) -> bool:
        if key == "b" and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return True

    flaky_df = loads(spark, ITEM, {1: zip("aab"), 2: zip("bc")}).filter(
        fail_on_first_attempt("id")
    )
    lake = Lake(spark, str(tmp_path), bronze_base=lambda _: flaky_df)
    catch_up(lake, ITEM)
    expected_changes = [
        ("a", "added"),
        ("b", "added"),
        ("a", "deleted"),
        ("c", "added"),
    ]
    assert_rows(lake.silver(ITEM).read(), ["id", "change_kind"], expected_changes)
    assert_rows(
        lake.ledger(ITEM).read(),
        ["n_added", "n_deleted", "n_unchanged"],
        [(2, 0, 0), (1, 1, 1)],
    )


def test_incremental_merge_matches_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "DAYS_PER_SNAPSHOT", 2)
    rng = random.Random(5)
    rows_by_day = {
        day_number: [
            (rng.choice([None, *"abcdef"]), rng.choice([None, "", "Ann"]))
            for _ in range(size)
        ]
        for day_number, size in {1: 8, 2: 8, 5: 0, 6: 8, 7: 3}.items()
    }
    incremental_lake, rebuilt_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("stepped", "rebuilt")
    )
    for lake in (incremental_lake, rebuilt_lake):
        write_bronze_loads(lake, rows_by_day)
    write_silver_history(rebuilt_lake, [live_row(3, id="left over")])

    catch_up(incremental_lake, ITEM)
    rebuild_history(rebuilt_lake, ITEM)
    assert collect_row_counts(
        incremental_lake.silver(ITEM).read(), *CHANGE_COLUMNS
    ) == collect_row_counts(rebuilt_lake.silver(ITEM).read(), *CHANGE_COLUMNS)
    for day_number, rows in rows_by_day.items():
        assert get_owners_as_of(incremental_lake, day_number) == {
            key: owner for key, owner in rows if key
        }


def test_merge_skips_partitions_covered_by_snapshot(lake):
    tied_rows = [
        live_row(2, id="tied", owner="Tia"),
        tombstone_row(2, id="tied", owner="Tia"),
    ]
    write_silver_history(
        lake,
        [
            live_row(1, id="same", owner="Sam"),
            live_row(1, id="left"),
            tombstone_row(2, id="left"),
            *tied_rows,
        ],
    )
    take_snapshot(lake, ITEM, day(2))
    for file in list_data_files(lake.silver(ITEM)):
        file.write_text("in the snapshot, so never read again")

    write_bronze_loads(lake, {3: [("same", "Sam"), ("tied", "Tia"), ("left", None)]})
    merge_day(lake, ITEM, day(3))
    assert_rows(lake.silver(ITEM).read_days([day(3)]), ["id"], [("left",)])
    merge.merge_checked_day(lake, ITEM, day(3))
    assert_rows(lake.silver(ITEM).read_days([day(3)]), ["id"], [("left",), ("tied",)])


def test_writing_covered_partition_invalidates_snapshot(lake):
    write_silver_history(lake, [live_row(1, id="a", owner="Ann")])
    take_snapshot(lake, ITEM, day(2))
    write_bronze_loads(lake, {2: [("a", "Late")]})
    late.merge_guarded(lake, ITEM, day(2))
    assert lake.silver(ITEM).snapshot_day() is None
    assert_rows(
        get_state_as_of(lake.silver(ITEM).read_for_state(), ITEM),
        ["owner"],
        [("Late",)],
    )


def test_dropping_column_does_not_mark_rows_modified(lake):
    write_bronze_loads(lake, {1: [("a", "Ann", 5)]})
    catch_up(lake, ITEM)
    evolved_entity = replace(ITEM, fields=ITEM.fields[:2])
    write_bronze_loads(lake, {2: [("a", "Ann")]}, evolved_entity)
    assert catch_up(lake, evolved_entity) == [day(2)]
    assert lake.silver(evolved_entity).read_days([day(2)]).isEmpty()
    rebuild_history(lake, evolved_entity)
    assert lake.silver(evolved_entity).read_days([day(2)]).isEmpty()


def test_interrupted_catch_up_reprocesses_only_incomplete_day(lake):
    write_bronze_loads(
        lake,
        {
            1: [("a", "Ann"), ("a", "Al"), ("b", "Bo")],
            2: [("a", "Al"), (None, "Nobody")],
        },
    )

    def interrupt_on_second_day(_entity, written_day):
        if written_day == day(2):
            write_silver_history(lake, [live_row(2, id="left over")])
            raise InterruptedError

    with pytest.raises(InterruptedError):
        catch_up(lake, ITEM, interrupt_on_second_day)
    first_day_files = list_data_files(lake.silver(ITEM), 1)

    restarted_lake = Lake(lake.spark, lake.root)
    assert catch_up(restarted_lake, ITEM) == [day(2)]
    assert list_data_files(lake.silver(ITEM), 1) == first_day_files
    assert get_owners_as_of(lake, 2) == {"a": "Al"}
    assert_rows(
        lake.ledger(ITEM).read(),
        ["ds", "n_added", "n_modified", "n_deleted", "n_unchanged"],
        [(day(1), 2, 0, 0, 0), (day(2), 0, 0, 1, 1)],
    )
    quarantined_df = lake.quarantined_rows(ITEM).read()
    assert_rows(
        quarantined_df,
        ["owner", "reason"],
        [("Ann", "superseded"), ("Nobody", "null_id")],
    )

    all_files = list_data_files(lake.silver(ITEM))
    assert catch_up(restarted_lake, ITEM) == []
    assert list_data_files(lake.silver(ITEM)) == all_files


def test_late_load_does_not_overwrite_newer_versions(lake):
    write_silver_history(
        lake, [live_row(1, id="old", owner="Ola"), live_row(3, id="new", owner="Nia")]
    )
    write_bronze_loads(
        lake, {2: [("old", "Late"), ("new", "Late"), ("unknown", "Late")]}
    )
    result_df = late.merge_guarded(lake, ITEM, day(2))
    assert_rows(result_df, ["id", "verdict"], [("old", "applied"), ("new", "stale")])
    assert_rows(
        lake.silver(ITEM).read_days([day(2)]), ["id", "owner"], [("old", "Late")]
    )


def test_splice_day_preserves_state_of_other_days_and_is_idempotent(lake):
    existing_rows = [
        live_row(1, id="a", owner="Ann"),
        live_row(1, id="b", owner="Bo"),
        live_row(3, id="a", owner="Al"),
    ]
    write_silver_history(lake, [*existing_rows, tombstone_row(5, id="b", owner="Bo")])
    write_bronze_loads(lake, {2: [("a", "Late"), ("c", "Cy")]})
    unaffected_files = list_data_files(lake.silver(ITEM), 1, 5)

    late.splice_day(lake, ITEM, day(2))
    assert get_owners_as_of(lake, 2) == {"a": "Late", "c": "Cy"}
    assert get_owners_as_of(lake, 3) == {"a": "Al", "b": "Bo"}
    assert list_data_files(lake.silver(ITEM), 1, 5) == unaffected_files

    first_run_counts = collect_row_counts(lake.silver(ITEM).read(), *CHANGE_COLUMNS)
    late.splice_day(lake, ITEM, day(2))
    assert (
        collect_row_counts(lake.silver(ITEM).read(), *CHANGE_COLUMNS)
        == first_run_counts
    )
