"""Test that streaming queries recover when restarted after a mid-batch failure."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.items import (
    ITEM,
    list_archived_files,
    day,
    write_landing_file,
    tombstone_row,
    history,
    live_row,
    loads,
)
from tests.results import assert_rows
from varve import Lake, Registry
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.jobs.reports import current_report_table
from varve.sources.landing import LandingZone
from varve.sources.tables import DayPartitionedTable, FullRefreshTable
from varve.sources.versioned import VersionedStore
from varve.streaming.changes import LiveReport, SalaryAlerts, ServingTable
from varve.streaming.file_drop import watch_landing
from varve.streaming.loads import (
    get_load_metrics_table,
    monitor_loads,
    stream_to_bronze,
)
from varve.streaming.runner import read_parquet_stream


def append_to_feed(df: DataFrame, base_dir: Path) -> DataFrame:
    """Append rows to the Parquet feed under ``base_dir`` and return the feed as a streaming DataFrame."""
    df.write.parquet(str(base_dir / "feed"), mode="append")
    return read_parquet_stream(df.sparkSession, str(base_dir / "feed"), dict(df.dtypes))


@pytest.fixture
def crash_and_resume(monkeypatch) -> Callable:
    """Return a helper that runs a stream, fails it right after its first call to a method, and restarts it."""

    def run(start_query: Callable, target_class: type, method_name: str) -> None:
        original_method = getattr(target_class, method_name)
        call_counter = count()

        def fail_after_first_call(*args, **kwargs):
            result = original_method(*args, **kwargs)
            if next(call_counter) == 0:
                raise OSError("the machine is lost")
            return result

        monkeypatch.setattr(target_class, method_name, fail_after_first_call)
        with pytest.raises(StreamingQueryException, match="the machine is lost"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_bronze_rows_are_written_exactly_once_on_batch_replay(
    lake, tmp_path, crash_and_resume
):
    loads_df = loads(lake.spark, ITEM, {2: [("a",), ("a",)], 1: [(None,)]})
    stream_df = append_to_feed(loads_df.union(loads_df), tmp_path)
    crash_and_resume(
        lambda: stream_to_bronze(lake, ITEM, stream_df), DayPartitionedTable, "append"
    )
    assert_rows(
        lake.bronze(ITEM).read(),
        ["row_id", "ds"],
        [(0, day(2)), (1, day(2)), (2, day(1))],
    )


def test_load_metrics_do_not_double_count_replayed_batch(
    lake, tmp_path, crash_and_resume
):
    initial_df = loads(lake.spark, EMPLOYEE, {1: zip("a"), 2: zip("a")})
    monitor_loads(lake, append_to_feed(initial_df, tmp_path)).awaitTermination()
    stream_df = append_to_feed(loads(lake.spark, EMPLOYEE, {1: [(None,)]}), tmp_path)
    crash_and_resume(
        lambda: monitor_loads(lake, stream_df), DayPartitionedTable, "replace_days"
    )
    assert_rows(
        get_load_metrics_table(lake).read(),
        ["ds", "n_rows", "n_null_ids"],
        [(day(1), 2, 1), (day(2), 1, 0)],
    )


def test_stale_rows_do_not_overwrite_newer_rows_or_restore_deleted_keys(
    lake, tmp_path, crash_and_resume
):
    newer_df = history(
        lake.spark, ITEM, [live_row(3, id="a", owner="New"), tombstone_row(3, id="b")]
    )
    ServingTable(lake, ITEM).start(
        append_to_feed(newer_df, tmp_path)
    ).awaitTermination()
    stream_df = append_to_feed(
        history(lake.spark, ITEM, [live_row(1, id=key, owner="Old") for key in "abc"]),
        tmp_path,
    )
    crash_and_resume(
        lambda: ServingTable(lake, ITEM).start(stream_df), VersionedStore, "stage"
    )
    assert_rows(
        ServingTable(lake, ITEM).read(), ["id", "owner"], [("a", "New"), ("c", "Old")]
    )


def test_live_report_waits_for_both_entities_and_does_not_double_count(
    lake, tmp_path, crash_and_resume
):
    def append_changes(employees: list[dict], departments: list[dict]) -> DataFrame:
        return LiveReport.combine(
            append_to_feed(
                history(lake.spark, EMPLOYEE, employees), tmp_path / "employee"
            ),
            append_to_feed(
                history(lake.spark, DEPARTMENT, departments), tmp_path / "department"
            ),
        )

    employee_a, employee_b = (
        live_row(1, employee_id=key, department="Sales", salary=10) for key in "ab"
    )
    LiveReport(lake).start(append_changes([employee_a], [])).awaitTermination()
    assert not current_report_table(lake).location.exists()

    stream_df = append_changes(
        [employee_b], [live_row(1, department_id="s", name="Sales", budget=80)]
    )
    crash_and_resume(
        lambda: LiveReport(lake).start(stream_df), VersionedStore, "commit"
    )
    assert_rows(
        current_report_table(lake).read(),
        ["total_salary", "salary_pct_budget"],
        [(20.0, 0.25)],
    )


def test_salary_alert_is_emitted_exactly_once(lake, tmp_path, crash_and_resume):
    def append_salaries(day_number: int, **salary_by_id: int) -> DataFrame:
        rows = [
            live_row(day_number, employee_id=key, salary=salary)
            for key, salary in salary_by_id.items()
        ]
        return append_to_feed(history(lake.spark, EMPLOYEE, rows), tmp_path)

    SalaryAlerts(lake).start(append_salaries(1, a=100, b=100)).awaitTermination()
    stream_df = append_salaries(9, a=125, b=126)
    crash_and_resume(
        lambda: SalaryAlerts(lake).start(stream_df), FullRefreshTable, "replace"
    )
    assert_rows(
        SalaryAlerts(lake).read(),
        ["employee_id", "previous_ds", "ds"],
        [("b", day(1), day(9))],
    )


def test_landing_files_are_ingested_exactly_once_after_partial_archive(
    spark, tmp_path, crash_and_resume
):
    lake = Lake(spark, str(tmp_path), Registry([ITEM]))
    for day_number, owner in ((1, "Ann"), (2, "Al")):
        write_landing_file(lake, day_number, f"id,owner,price\na,{owner},1\n")
    crash_and_resume(
        lambda: watch_landing(lake, ITEM.application), LandingZone, "archive"
    )
    assert_rows(
        lake.silver(ITEM).read(), ["owner", "ds"], [("Ann", day(1)), ("Al", day(2))]
    )

    write_landing_file(lake, 1, "id,owner,price\n")
    write_landing_file(lake, 3, "id\n", file_name="site_data.csv")
    watch_landing(lake, ITEM.application).awaitTermination()
    assert [
        len(list_archived_files(lake, outcome))
        for outcome in ("ingested", "late", "unregistered")
    ] == [2, 1, 1]
    assert not lake.landing(ITEM.application).deliveries()


def test_out_of_order_file_is_still_late_when_newer_day_is_redelivered(
    spark, tmp_path, crash_and_resume
):
    lake = Lake(spark, str(tmp_path), Registry([ITEM]))
    for day_number in (2, 1, 2):
        write_landing_file(lake, day_number, "id,owner,price\n")
    crash_and_resume(
        lambda: watch_landing(lake, ITEM.application), LandingZone, "archive"
    )
    assert list_archived_files(lake, "late") == ["ds=2024-01-01/item_data.csv"]
    assert lake.silver(ITEM).days() == [day(2)]
