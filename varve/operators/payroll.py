"""Payroll metrics over time.

To avoid exploding employees into daily rows, each validity period emits a positive salary delta on
its first day and a negative one after its last. Deltas are aggregated by department and day, so the
running totals process at most one row per department and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    day,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from varve.entities import Entity
from varve.functions.calendar import month_ends, month_starts
from varve.functions.values import as_doubles, safe_divide
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.operators.budgets import (
    REPORT_COLUMNS,
    compare_to_budget,
    compute_payroll_delta,
)
from varve.operators.skew import find_skewed_keys, lookup_join, salted_join
from varve.operators.state import (
    LIVE_CONDITION,
    get_validity_periods,
    get_version_transitions,
    version_window,
    filter_history_until,
)


def compute_payroll_levels(employee_periods: DataFrame) -> DataFrame:
    """Return periods of constant ``headcount`` and ``total_salary`` for each staffed department."""
    boundaries = array(
        struct(col("valid_from").alias("day"), lit(1).alias("sign")),
        struct(col("valid_to").alias("day"), lit(-1).alias("sign")),
    )
    events = employee_periods.select("department", "salary", inline(boundaries)).filter(
        "day IS NOT NULL"
    )
    deltas = compute_payroll_delta(events, "day").filter(
        "headcount != 0 OR n_salaries != 0 OR total_salary != 0"
    )
    window = Window.partitionBy("name").orderBy("day")
    has_salaries = F.sum("n_salaries").over(window) > 0
    return deltas.select(
        "name",
        col("day").alias("valid_from"),
        lead("day").over(window).alias("valid_to"),
        F.sum("headcount").over(window).alias("headcount"),
        when(has_salaries, F.sum("total_salary").over(window)).alias("total_salary"),
    ).filter("headcount > 0")


def compute_month_end_stats(
    employees: DataFrame, departments: DataFrame, year: int
) -> DataFrame:
    """Build the gold report, with ``headcount``, for each month end of ``year`` from both histories."""

    def explode_month_ends(df: DataFrame) -> DataFrame:
        month_end = explode(month_ends("first_day", "last_day"))
        return (
            _clip_to_year(df, year)
            .withColumn("month_end", month_end)
            .drop("first_day", "last_day")
        )

    totals = explode_month_ends(
        compute_payroll_levels(_get_month_end_rows(employees, EMPLOYEE, year))
    )
    budgets = explode_month_ends(_get_month_end_rows(departments, DEPARTMENT, year))
    report = compare_to_budget(totals, budgets, "month_end")
    return report.select("month_end", *REPORT_COLUMNS, "headcount")


def compute_monthly_accrual(employees: DataFrame, year: int) -> DataFrame:
    """Compute person-days and prorated annual salary cost per department and month."""
    days_in_year = (date(year + 1, 1, 1) - date(year, 1, 1)).days
    overlap_days = expr(
        "datediff(least(last_day, last_day(month_start)), greatest(first_day, month_start)) + 1"
    )
    return (
        _compute_daily_levels(employees, year)
        .withColumn("month_start", explode(month_starts("first_day", "last_day")))
        .withColumn("days", overlap_days.cast("tinyint"))
        .groupBy("month_start", col("name").alias("department"))
        .agg(
            expr("sum(headcount * days)").alias("person_days"),
            expr("coalesce(sum(total_salary * days), 0)").alias("salary_days"),
        )
        .select(
            "month_start",
            "department",
            "person_days",
            safe_divide("person_days", day(last_day("month_start"))).alias(
                "mean_headcount"
            ),
            safe_divide("salary_days", lit(days_in_year)).alias("salary_cost"),
        )
    )


def find_over_budget_periods(
    employees: DataFrame, departments: DataFrame, year: int
) -> DataFrame:
    """Find the maximal runs of consecutive days in ``year`` when a department's salaries exceeded its budget."""
    totals = _compute_daily_levels(employees, year).selectExpr(
        "name", "total_salary", "first_day AS paid_from", "last_day AS paid_until"
    )
    budgets = _clip_to_year(get_validity_periods(departments, DEPARTMENT), year).filter(
        "name IS NOT NULL"
    )
    change_dates = employees.selectExpr("department AS name", "ds").distinct()
    over_budget = (
        salted_join(
            budgets,
            totals,
            ["name"],
            find_skewed_keys(departments, change_dates, ["name"]),
        )
        .selectExpr(
            "department_id",
            "greatest(first_day, paid_from) AS first_day",
            "least(last_day, paid_until) AS last_day",
            "total_salary - budget AS excess",
        )
        .filter("first_day <= last_day AND excess > 0")
    )
    window = Window.partitionBy("department_id").orderBy("first_day")
    is_contiguous = datediff("first_day", lag("last_day").over(window)) == 1
    return (
        over_budget.withColumn(
            "opens", when(is_contiguous, None).otherwise(col("first_day"))
        )
        .withColumn("run", F.max("opens").over(window))
        .groupBy("department_id", "run")
        .agg(F.max("last_day").alias("last_day"), F.max("excess").alias("excess"))
        .selectExpr(
            "department_id",
            "run AS first_day",
            "last_day",
            "datediff(last_day, run) + 1 AS n_days",
            "CAST(excess AS double) AS peak_excess",
        )
    )


def build_payroll_bridge(employees: DataFrame) -> DataFrame:
    """Reconcile each month's opening and closing payroll through joiners, leavers, raises and cuts."""
    transitions = get_version_transitions(employees, EMPLOYEE, "salary").selectExpr(
        "trunc(ds, 'month') AS month_start",
        "live",
        "was_live",
        "IF(live, coalesce(salary, 0), 0) - IF(was_live, coalesce(previous_salary, 0), 0) AS change",
    )
    components = {
        "joiners": "IF(was_live, 0, change)",
        "leavers": "IF(live, 0, -change)",
        "raises": "IF(live AND was_live AND change > 0, change, 0)",
        "cuts": "IF(live AND was_live AND change < 0, -change, 0)",
    }
    monthly_totals = transitions.groupBy("month_start").agg(
        F.sum("change").alias("net"),
        *[expr(f"sum({sql}) AS {name}") for name, sql in components.items()],
    )
    closing = F.sum("net").over(
        Window.orderBy("month_start")
    )  # Unpartitioned, but only one row per month
    return monthly_totals.select(
        "month_start",
        (closing - col("net")).alias("opening"),
        *components,
        closing.alias("closing"),
    ).withColumns(as_doubles("opening", *components, "closing"))


def join_department_versions(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Join employee and department versions on department name, returning their overlapping periods."""
    employee_periods = get_validity_periods(employees, EMPLOYEE).selectExpr(
        "employee_id",
        "job_title",
        "salary",
        "department AS name",
        "valid_from",
        "valid_to",
    )
    department_periods = get_validity_periods(departments, DEPARTMENT).selectExpr(
        "department_id",
        "budget",
        "name",
        "valid_from AS named_from",
        "valid_to AS named_to",
    )
    skewed_keys = find_skewed_keys(
        employees.selectExpr("department AS name"), departments, ["name"]
    )
    # least() skips nulls, so the overlap is open-ended only if both periods are.
    overlap = {
        "valid_from": greatest("valid_from", "named_from"),
        "valid_to": least("valid_to", "named_to"),
    }
    return (
        salted_join(employee_periods, department_periods, ["name"], skewed_keys)
        .withColumns(overlap)
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .select(
            "employee_id",
            "department_id",
            *overlap,
            "job_title",
            "salary",
            "name",
            "budget",
        )
    )


def _compute_daily_levels(employees: DataFrame, year: int) -> DataFrame:
    return _clip_to_year(
        compute_payroll_levels(
            get_validity_periods(
                filter_history_until(employees, date(year, 12, 31)), EMPLOYEE
            )
        ),
        year,
    )


def _clip_to_year(periods: DataFrame, year: int) -> DataFrame:
    """Clip periods to an inclusive ``first_day`` and ``last_day`` in ``year``, dropping those outside it."""
    bounds = {
        "first_day": greatest("valid_from", lit(date(year, 1, 1))),
        "last_day": least(date_sub("valid_to", 1), lit(date(year, 12, 31))),
    }
    return (
        periods.withColumns(bounds)
        .filter("first_day <= last_day")
        .drop("valid_from", "valid_to")
    )


def _get_month_end_rows(history: DataFrame, entity: Entity, year: int) -> DataFrame:
    """Return live rows in effect at any month end, including ties, with month-aligned validity periods."""
    history = filter_history_until(history, date(year, 12, 31))
    month_start = greatest(trunc("ds", "month"), lit(date(year, 1, 1))).alias(
        "valid_from"
    )
    latest_per_month = (
        history.groupBy(*entity.key, month_start)
        .agg(F.max("ds").alias("ds"))
        .withColumn("valid_to", lead("valid_from").over(version_window(entity)))
    )
    return lookup_join(
        history.filter(LIVE_CONDITION), latest_per_month, [*entity.key, "ds"]
    )
