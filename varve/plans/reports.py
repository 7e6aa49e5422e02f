"""Reporting queries for salaries, budgets and headcounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.days import ONE_DAY, Day, parse_day
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.jobs import reports
from varve.jobs.incremental_report import IncrementalReport
from varve.operators import budgets, payroll, workforce
from varve.operators.state import current_rows
from varve.sources.extract import Extract


def department_stats(
    spark: SparkSession, data_dir: str, run_day: Day = "2024-12-27"
) -> DataFrame:
    """Build the gold report of total salary against budget for each current department."""
    lake = Extract(spark, data_dir).trial_lake(history=True)
    reports.publish(lake, run_day)
    return reports.current_report_table(lake).read().select(*budgets.REPORT_COLUMNS)


def department_stats_as_of(
    spark: SparkSession, data_dir: str, day: Day = "2024-06-30"
) -> DataFrame:
    """Build the point-in-time gold report as of ``day``, ignoring later changes."""
    lake = Extract(spark, data_dir).trial_lake(history=True)
    reports.publish_as_of(lake, day)
    return (
        reports.dated_reports_table(lake)
        .read_days([parse_day(day)])
        .select(*budgets.REPORT_COLUMNS)
    )


def department_stats_incremental(
    spark: SparkSession, data_dir: str, day: Day = "2024-12-27"
) -> DataFrame:
    """Incrementally update a stored report with one day's changes and return the diff."""
    report = IncrementalReport(Extract(spark, data_dir).trial_lake(history=True))
    previous = report.advance_to(parse_day(day) - ONE_DAY)
    current = report.advance_to(day)
    return budgets.diff_reports(report.read(previous), report.read(current))


def department_stats_month_ends(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the gold report as a time series over the month ends of a year."""
    extract = Extract(spark, data_dir)
    return payroll.compute_month_end_stats(
        extract.history(EMPLOYEE), extract.history(DEPARTMENT), year
    )


def unmatched_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records dropped by the report's join.

    These are employees of unknown or closed departments, and departments without employees.
    """
    extract = Extract(spark, data_dir)
    dept_history_df = extract.history(DEPARTMENT)
    employees_df = current_rows(extract.history_for_state(EMPLOYEE), EMPLOYEE)
    return budgets.find_unmatched_records(
        employees_df, current_rows(dept_history_df, DEPARTMENT), dept_history_df
    )


def salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current payroll by department and job title, with subtotals and a grand total."""
    return budgets.compute_salary_rollup(
        current_rows(Extract(spark, data_dir).history_for_state(EMPLOYEE), EMPLOYEE)
    )


def employee_department_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join employee versions to their department's versions and budgets on overlapping validity periods."""
    extract = Extract(spark, data_dir)
    return payroll.join_department_versions(
        extract.history(EMPLOYEE), extract.history(DEPARTMENT)
    )


def headcount_movements(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Break down each department's monthly headcount change into joiners, leavers and transfers."""
    return workforce.compute_headcount_movements(
        Extract(spark, data_dir).history(EMPLOYEE), year
    )


def payroll_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in total payroll into joiners, leavers, raises and cuts."""
    return payroll.build_payroll_bridge(Extract(spark, data_dir).history(EMPLOYEE))


def payroll_accrual(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Compute each department's monthly salary cost, prorating salaries by days in effect."""
    return payroll.compute_monthly_accrual(
        Extract(spark, data_dir).history(EMPLOYEE), year
    )


def over_budget_periods(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Find the contiguous date ranges in which a department's total salary exceeded its budget."""
    extract = Extract(spark, data_dir)
    return payroll.find_over_budget_periods(
        extract.history(EMPLOYEE), extract.history(DEPARTMENT), year
    )


def cohort_retention(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Compute month-end retention rates for each monthly cohort of new employees."""
    return workforce.compute_cohort_retention(
        Extract(spark, data_dir).history(EMPLOYEE), year
    )
