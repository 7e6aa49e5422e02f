"""Test full-refresh, date-partitioned and incremental publishing of the gold report."""

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from tests.items import (
    day,
    tombstone_row,
    live_row,
    write_silver_history,
    list_data_files,
)
from tests.results import assert_rows, collect_row_counts
from varve.errors import InvalidDay, OutOfOrderLoad
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.jobs import reports
from varve.jobs.incremental_report import IncrementalReport

REPORT_COLUMNS = ["name", "total_salary", "salary_pct_budget"]


@pytest.fixture
def company(lake):
    employees = [
        live_row(1, employee_id="a", department="Sales", salary=30),
        live_row(1, employee_id="b", department="Sales", salary=20),
        live_row(1, employee_id="c", department="Legal", salary=10),
        live_row(2, employee_id="b", department="Legal", salary=None),
        tombstone_row(2, employee_id="c", department="Legal", salary=10),
        tombstone_row(3, employee_id="a", department="Sales", salary=30),
    ]
    departments = [
        live_row(1, department_id="s", name="Sales", budget=100),
        live_row(1, department_id="l", name="Legal", budget=0),
        live_row(2, department_id="s", name="Sales", budget=60),
    ]
    write_silver_history(lake, employees, EMPLOYEE)
    write_silver_history(lake, departments, DEPARTMENT)
    return lake


def test_as_of_reports_ignore_future_rows_and_preserve_other_partitions(company):
    reports.publish_as_of(company, "2024-01-01")
    dated_table = reports.dated_reports_table(company)
    first_day_files = list_data_files(dated_table)
    reports.publish_as_of(company, "2024-01-02")
    assert list_data_files(dated_table, 1) == first_day_files
    assert_rows(
        dated_table.read_days([day(1)]),
        REPORT_COLUMNS,
        [("Sales", 50.0, 0.5), ("Legal", 10.0, None)],
    )
    assert_rows(
        dated_table.read_days([day(2)]),
        REPORT_COLUMNS,
        [("Sales", 30.0, 0.5), ("Legal", None, None)],
    )


def test_current_report_is_fully_overwritten(company):
    reports.publish_daily_report(company, day(1))
    reports.publish(company, day(3))
    assert_rows(
        reports.current_report_table(company).read(),
        REPORT_COLUMNS,
        [("Legal", None, None)],
    )
    with pytest.raises(InvalidDay):
        reports.publish(company, "yesterday")


def test_failed_write_preserves_report_and_empty_write_clears_it(company):
    reports.publish(company, day(3))
    report_table = reports.current_report_table(company)
    with pytest.raises(Exception, match="lost Legal"):
        report_table.replace(
            report_table.read().withColumn(
                "name", raise_error(concat(lit("lost "), "name"))
            )
        )
    assert_rows(report_table.read(), ["name"], [("Legal",)])
    report_table.replace(report_table.read().filter("name IS NULL"))
    assert company.spark.read.parquet(report_table.location.uri).isEmpty()


def test_missing_reports_are_backfilled_after_interrupted_run(company):
    reports.publish_daily_report(company, day(1))
    reports.publish_due_reports(company, merged={})
    assert reports.dated_reports_table(company).days() == [day(1), day(2)]
    current_df = reports.current_report_table(company).read()
    assert_rows(
        current_df, REPORT_COLUMNS, [("Sales", 30.0, 0.5), ("Legal", None, None)]
    )


def test_incremental_report_matches_rebuild_without_rereading_old_partitions(company):
    expected_by_day = {}
    for day_number in (1, 2, 3):
        reports.publish_as_of(company, day(day_number))
        expected_by_day[day_number] = collect_row_counts(
            reports.dated_reports_table(company).read_days([day(day_number)]).drop("ds")
        )

    for day_number, expected in expected_by_day.items():
        report = IncrementalReport(company)
        version = report.advance_to(day(day_number))
        assert collect_row_counts(report.read(version)) == expected
        for entity in reports.ENTITIES:
            for file in list_data_files(company.silver(entity), day_number):
                file.write_text("absorbed already, so never read again")

    assert report.advance_to(day(3)).number == version.number
    with pytest.raises(OutOfOrderLoad):
        report.advance_to(day(2))
