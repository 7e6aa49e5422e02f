"""Test job sequences: after a merge, silver state must match the load regardless of which job wrote to it before."""

from decimal import Decimal

import pytest

from tests.items import (
    ITEM,
    list_archived_files,
    day,
    write_landing_file,
    tombstone_row,
    history,
    live_row,
    write_silver_history,
    write_bronze_loads,
)
from tests.results import assert_rows
from varve import Lake, Registry
from varve.jobs import guard, late, maintenance, privacy
from varve.jobs.catch_up import catch_up
from varve.jobs.chain import run_landed_days
from varve.jobs.merge import merge_day, rebuild_history
from varve.jobs.migrate import migrate
from varve.operators.state import get_state_as_of
from varve.streaming.file_drop import watch_landing


def migrate_a_day(lake: Lake) -> None:
    legacy_df = lake.silver(ITEM).read_days([day(1)]).drop("row_hash")
    legacy_df.write.parquet(f"{lake.root}/old/year=2024/month=01/day=01")
    migrate(f"{lake.root}/old", lake.silver(ITEM))


WRITERS = {
    "late": lambda lake: late.merge_guarded(lake, ITEM, day(2)),
    "splice": lambda lake: late.splice_day(lake, ITEM, day(2)),
    "compact": lambda lake: maintenance.compact(lake, ITEM),
    "repair": lambda lake: maintenance.repair(lake, ITEM),
    "expire": lambda lake: maintenance.expire(lake, ITEM, day(4)),
    "erase": lambda lake: privacy.erase_leavers(lake, ITEM, day(4), grace_days=0),
    "migrate": migrate_a_day,
}
MERGES = {
    "merge": lambda lake: merge_day(lake, ITEM, day(5)),
    "catch_up": lambda lake: catch_up(lake, ITEM),
}


def state(lake: Lake, day_number: int = 99) -> dict[str, tuple]:
    rows = (
        get_state_as_of(lake.silver(ITEM).read(), ITEM, day(day_number))
        .select(*ITEM.columns)
        .collect()
    )
    return {row.id: tuple(row) for row in rows}


@pytest.mark.parametrize("merge", MERGES)
@pytest.mark.parametrize("writer", WRITERS)
def test_merge_after_any_writer_stores_only_changed_rows(lake, writer, merge):
    initial_rows = [
        live_row(1, id=key, owner="Ann", price=1)
        for key in ("same", "leaver", "edited", "former")
    ]
    write_silver_history(
        lake,
        [
            *initial_rows,
            tombstone_row(3, id="former", owner="Ann"),
            live_row(4, id="edited", owner="Ann", price=1),
        ],
    )
    write_bronze_loads(lake, {2: [("same", "Late", 2), ("leaver", "Late", 2)]})
    WRITERS[writer](lake)

    load = [state(lake)["same"], ("edited", "Eda", Decimal(1)), ("new", None, None)]
    write_bronze_loads(lake, {5: load})
    MERGES[merge](lake)
    assert state(lake) == {row[0]: row for row in load}
    expected_changes = [("leaver", "deleted"), ("edited", "modified"), ("new", "added")]
    assert_rows(
        lake.silver(ITEM).read_days([day(5)]), ["id", "change_kind"], expected_changes
    )
    assert lake.silver(ITEM).read().filter("row_hash IS NULL").isEmpty()


@pytest.mark.parametrize("merge", MERGES)
def test_stored_row_without_fingerprint_is_treated_as_live(lake, merge):
    unhashed_df = history(
        lake.spark, ITEM, [live_row(1, id="stayer"), live_row(1, id="leaver")]
    )
    unhashed_df.write.parquet(lake.silver(ITEM).location.uri, partitionBy="ds")
    write_bronze_loads(lake, {5: [("stayer",)]})
    MERGES[merge](lake)
    assert_rows(
        get_state_as_of(lake.silver(ITEM).read(), ITEM),
        ["id", "ds_first"],
        [("stayer", day(1))],
    )


@pytest.mark.parametrize("job", [late.splice_day, late.merge_guarded])
def test_late_load_job_beyond_latest_silver_partition_does_not_skip_pending_loads(
    lake, job
):
    write_silver_history(lake, [live_row(1, id="a", owner="Ann")])
    loads = {
        2: [("a", "Al", None)],
        3: [("a", "Ada", None), ("b", "Bo", None)],
        4: [("b", "Bo", None)],
    }
    write_bronze_loads(lake, loads)
    job(lake, ITEM, day(3))
    assert lake.silver(ITEM).last_day() == day(3)
    assert catch_up(lake, ITEM) == [day(2), day(3), day(4)]
    for day_number, rows in loads.items():
        assert state(lake, day_number) == {row[0]: row for row in rows}


def test_rejected_load_stays_excluded_until_redelivered(lake):
    write_bronze_loads(lake, {1: zip("abcde"), 2: zip("a")})
    guard.rebuild_from_sound_loads(lake, ITEM)
    maintenance.consolidate(lake, ITEM, day(2))
    assert catch_up(lake, ITEM) == []
    rebuild_history(lake, ITEM)
    assert state(lake).keys() == set("abcde")

    write_bronze_loads(lake, {2: zip("abcd")})
    assert catch_up(lake, ITEM) == [day(2)]
    assert state(lake).keys() == set("abcd")


def test_guarded_catch_up_skips_truncated_loads_and_explicit_merge_overrides_guard(
    lake,
):
    write_bronze_loads(lake, {1: zip("abcde"), 2: [], 3: zip("abcd"), 4: zip("a")})
    assert catch_up(lake, ITEM, guard=True) == [day(1), day(3)]
    assert catch_up(lake, ITEM) == []
    merge_day(lake, ITEM, day(4))
    rebuild_history(lake, ITEM)
    assert [state(lake, day_number).keys() for day_number in (2, 4)] == [
        set("abcde"),
        {"a"},
    ]


@pytest.mark.parametrize("watching", [False, True])
def test_guarded_pipeline_rejects_truncated_file(spark, tmp_path, watching):
    lake = Lake(spark, str(tmp_path), Registry([ITEM]))
    for day_number, keys in ((1, "abcde"), (2, "a")):
        write_landing_file(
            lake, day_number, "id,owner,price\n" + "".join(f"{key},,\n" for key in keys)
        )
    if watching:
        watch_landing(lake, ITEM.application, guard=True).awaitTermination()
    else:
        run_landed_days(lake, report=False, guard=True)
    assert list_archived_files(lake, "held_back") == [f"ds={day(2)}/item_data.csv"]
    assert catch_up(lake, ITEM) == [] and state(lake).keys() == set("abcde")
