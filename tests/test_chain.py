"""Test the daily pipeline from landing files to the gold report."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.items import (
    ITEM,
    list_archived_files,
    day,
    write_landing_file,
    tombstone_row,
    live_row,
    write_silver_history,
    list_data_files,
)
from tests.results import assert_rows
from varve import Field
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.jobs import chain, reports
from varve.jobs.chain import run_fixed_path, run_landed_days

HEADER = "id,owner,price\n"


def test_failed_day_stays_in_landing_and_blocks_next_day(lake, monkeypatch):
    write_landing_file(lake, 2, HEADER + "a,Al,1\n")
    write_landing_file(lake, 1, HEADER + "a,Ann,1\n")

    def raise_storage_error(*_, **__):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(chain, "merge_checked_day", raise_storage_error)
        run_landed_days(lake, [ITEM])
    assert lake.bronze(ITEM).days() == [day(1)]
    assert len(lake.landing(ITEM.application).deliveries()) == 2

    run_landed_days(lake, [ITEM])
    assert_rows(
        lake.silver(ITEM).read(), ["owner", "ds"], [("Ann", day(1)), ("Al", day(2))]
    )
    assert list_archived_files(lake, "ingested") == [
        "ds=2024-01-01/item_data.csv",
        "ds=2024-01-02/item_data.csv",
    ]


def test_archives_invalid_late_and_replaced_files(lake):
    write_silver_history(lake, [live_row(2, id="a")])
    for day_number, text in (
        (1, HEADER),
        (3, HEADER),
        (3, HEADER + "a,,\n"),
        (4, "id\n"),
        (9, HEADER),
    ):
        write_landing_file(lake, day_number, text)
    run_landed_days(lake, [ITEM], last_day=day(4))
    outcomes = {"late": 1, "replaced": 3, "ingested": 3, "refused": 4}
    for outcome, day_number in outcomes.items():
        assert list_archived_files(lake, outcome) == [
            f"ds={day(day_number)}/item_data.csv"
        ]
    assert [file.ds for file in lake.landing(ITEM.application).deliveries()] == [day(9)]
    assert lake.silver(ITEM).read().count() == 1


def test_report_waits_for_both_entities(lake):
    write_landing_file(
        lake, 1, ",".join(EMPLOYEE.columns) + "\ne,,,,,,Sales,50,,\n", EMPLOYEE
    )
    run_landed_days(lake)
    assert not reports.current_report_table(lake).location.exists()

    write_landing_file(
        lake, 1, ",".join(DEPARTMENT.columns) + "\nd,Sales,,200,\n", DEPARTMENT
    )
    run_landed_days(lake)
    assert_rows(
        reports.current_report_table(lake).read(),
        ["name", "salary_pct_budget"],
        [("Sales", 0.25)],
    )


def test_added_column_preserves_old_partitions_and_unaffected_rows(lake):
    evolved_entity = ITEM.with_field(Field("colour", since=day(2)))
    write_landing_file(lake, 1, HEADER + "a,Ann,1\nb,Bo,1\n")
    run_landed_days(lake, [evolved_entity])
    old_files = list_data_files(lake.silver(evolved_entity))

    write_landing_file(lake, 2, "id,owner,price,colour\na,Ann,1,red\nb,Bo,1,\n")
    run_landed_days(lake, [evolved_entity])
    assert list_data_files(lake.silver(evolved_entity), 1) == old_files
    assert all("colour" not in pq.read_schema(file).names for file in old_files)
    assert_rows(
        lake.silver(evolved_entity).read(),
        ["id", "colour", "change_kind"],
        [("a", None, "added"), ("b", None, "added"), ("a", "red", "widened")],
    )


def test_fixed_path_file_is_processed_for_given_day_and_archived(lake):
    landing_dir = lake.landing(ITEM.application).fixed_folder(ITEM)
    assert run_fixed_path(lake, ITEM, day(1)) is None and not Path(lake.root).exists()
    files = [
        (2, HEADER + "a,,1\nb,,1\nbroken\n"),
        (1, HEADER),
        (3, "id\n"),
        (3, HEADER + "a,,2\na,,3\n"),
    ]
    for day_number, text in files:
        (landing_dir / ITEM.file_pattern).create(text)
        outcome = run_fixed_path(lake, ITEM, day(day_number))
        assert (
            f"ds={day(day_number)}/item_data.csv" in list_archived_files(lake, outcome)
            and not landing_dir.children()
        )
    assert_rows(
        lake.ledger(ITEM).runs().drop("ds"),
        [],
        [
            (1, "merged", 2, 1, 2, 0, 0),
            (2, "late", *[None] * 5),
            (3, "refused", *[None] * 5),
            (4, "merged", 2, 0, 0, 1, 1),
        ],
    )


def test_report_backfill_carries_state_across_batches(lake, monkeypatch):
    monkeypatch.setattr(reports, "MAX_CONCURRENT_JOBS", 2)
    day_numbers = range(1, 8)
    hires = [
        live_row(n, employee_id=str(n), department="Sales", salary=1)
        for n in day_numbers
    ]
    write_silver_history(lake, [*hires, tombstone_row(4, employee_id="1")], EMPLOYEE)
    write_silver_history(
        lake,
        [live_row(n, department_id="s", name="Sales", budget=n) for n in day_numbers],
        DEPARTMENT,
    )
    reports.publish_due_reports(lake, {"employee": [day(n) for n in day_numbers]})
    expected = [(day(n), n - (n >= 4), n) for n in day_numbers]
    assert_rows(
        reports.dated_reports_table(lake).read(),
        ["ds", "total_salary", "budget"],
        expected,
    )
