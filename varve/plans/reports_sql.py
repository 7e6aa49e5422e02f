"""DuckDB reference SQL for the expected results of the ``reports`` queries."""

from varve.entities import Entity
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.plans.shared_sql import (
    DAYS_OF_2024,
    MONTH_ENDS_OF_2024,
    on,
    report,
    active_rows_as_of,
    state_as_of,
    versions_with_previous,
    versions,
)

_REPORT_COLUMNS = "name, total_salary, budget, salary_pct_budget"


def _reports_as_of(days_sql: str) -> str:
    return report(
        active_rows_as_of(EMPLOYEE, days_sql), active_rows_as_of(DEPARTMENT, days_sql)
    )


DEPARTMENT_STATS = f"SELECT {_REPORT_COLUMNS} FROM {_reports_as_of(on())}"

DEPARTMENT_STATS_AS_OF = (
    f"SELECT {_REPORT_COLUMNS} FROM {_reports_as_of(on('2024-06-30'))}"
)

DEPARTMENT_STATS_INCREMENTAL = f"""
    SELECT {_REPORT_COLUMNS}, sum(if(day = DATE '2024-12-27', 1, -1))::BIGINT AS copies
    FROM {_reports_as_of(f"({on('2024-12-26')} UNION {on('2024-12-27')})")}
    GROUP BY ALL HAVING copies != 0"""

DEPARTMENT_STATS_MONTH_ENDS = f"""
    SELECT day AS month_end, {_REPORT_COLUMNS}, headcount FROM {_reports_as_of(MONTH_ENDS_OF_2024)}"""

UNMATCHED_DEPARTMENTS = f"""
    WITH e AS (SELECT department AS name, salary FROM {active_rows_as_of(EMPLOYEE, on())}),
    d AS (SELECT name, budget FROM {active_rows_as_of(DEPARTMENT, on())})
    SELECT 'employee' AS side, name,
           CASE WHEN name IS NULL THEN 'null_name'
                WHEN name IN (SELECT name FROM department_history) THEN 'former_name'
                ELSE 'unknown' END AS reason,
           count(*) AS n_rows, sum(salary)::DOUBLE AS amount
    FROM e ANTI JOIN d USING (name) GROUP BY name
    UNION ALL
    SELECT 'department', name, if(name IS NULL, 'null_name', 'no_staff'), count(*), sum(budget)::DOUBLE
    FROM d ANTI JOIN e USING (name) GROUP BY name"""

SALARY_BY_DEPARTMENT = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {department} AS department, {job_title} AS job_title,
           count(*) AS headcount, count(salary) AS n_salaries, sum(salary)::DOUBLE AS total_salary,
           sum(salary)::DOUBLE / count(salary) AS mean_salary
    FROM {active_rows_as_of(EMPLOYEE, on())} GROUP BY 1, 2, 3"""
    for grain, department, job_title in (
        ("job", "department", "job_title"),
        ("department", "department", "NULL"),
        ("all", "NULL", "NULL"),
    )
)


def _validity_periods(entity: Entity) -> str:
    return f"""(
        SELECT *, lead(ds, 1, 'infinity') OVER (PARTITION BY {entity.key[0]} ORDER BY ds) AS ends
        FROM {versions(entity)} QUALIFY ds_deleted IS NULL)"""


EMPLOYEE_DEPARTMENT_TIMELINE = f"""
    SELECT employee_id, department_id, greatest(e.ds, d.ds) AS valid_from,
           nullif(least(e.ends, d.ends), 'infinity') AS valid_to, job_title, salary, name, budget
    FROM {_validity_periods(EMPLOYEE)} e
    JOIN {_validity_periods(DEPARTMENT)} d ON e.department = d.name AND e.ds < d.ends AND d.ds < e.ends"""

_PREVIOUS_MONTH_ENDS = (
    f"(SELECT date_trunc('month', day)::DATE - 1 AS day FROM {MONTH_ENDS_OF_2024})"
)

HEADCOUNT_MOVEMENTS = f"""
    WITH a AS (
        SELECT last_day(day + 1) AS month_end, employee_id, department, true AS opens
        FROM {state_as_of(EMPLOYEE, _PREVIOUS_MONTH_ENDS)}),
    b AS (
        SELECT day AS month_end, employee_id, department, false AS opens
        FROM {state_as_of(EMPLOYEE, MONTH_ENDS_OF_2024)}),
    seen AS (
        SELECT *, count(*) OVER person = 1 AS alone, count(DISTINCT [department]) OVER person = 2 AS moved
        FROM (FROM a UNION ALL FROM b)
        WINDOW person AS (PARTITION BY month_end, employee_id))
    SELECT month_end, department, count(*) FILTER (opens) AS n_opening,
           count(*) FILTER (alone AND NOT opens) AS n_joined, count(*) FILTER (alone AND opens) AS n_left,
           count(*) FILTER (moved AND NOT opens) AS n_moved_in,
           count(*) FILTER (moved AND opens) AS n_moved_out, count(*) FILTER (NOT opens) AS n_closing
    FROM seen GROUP BY ALL"""

PAYROLL_BRIDGE = f"""
    WITH moves AS (
        SELECT date_trunc('month', b.ds)::DATE AS month_start, b.live, a.live IS TRUE AS was_live,
               coalesce(b.salary, 0) AS pay, coalesce(a.salary, 0) AS earlier_pay
        FROM {versions_with_previous(EMPLOYEE)}),
    flows AS (
        SELECT month_start,
               sum(if(live AND NOT was_live, pay, 0))::DOUBLE AS joiners,
               sum(if(was_live AND NOT live, earlier_pay, 0))::DOUBLE AS leavers,
               sum(if(live AND was_live, greatest(pay - earlier_pay, 0), 0))::DOUBLE AS raises,
               sum(if(live AND was_live, greatest(earlier_pay - pay, 0), 0))::DOUBLE AS cuts
        FROM moves GROUP BY month_start),
    edges AS (SELECT month_start - 1 AS day FROM flows UNION SELECT last_day(month_start) FROM flows),
    totals AS (SELECT day, sum(salary) AS total FROM {state_as_of(EMPLOYEE, "edges")} GROUP BY day)
    SELECT month_start, coalesce(a.total, 0)::DOUBLE AS opening, joiners, leavers, raises, cuts,
           coalesce(b.total, 0)::DOUBLE AS closing
    FROM flows
    LEFT JOIN totals a ON a.day = month_start - 1
    LEFT JOIN totals b ON b.day = last_day(month_start)"""

PAYROLL_ACCRUAL = f"""
    SELECT date_trunc('month', day)::DATE AS month_start, department, count(*) AS person_days,
           count(*) / max(dayofmonth(last_day(day))) AS mean_headcount,
           sum(coalesce(salary, 0))::DOUBLE / 366 AS salary_cost
    FROM {state_as_of(EMPLOYEE, DAYS_OF_2024)} GROUP BY 1, 2"""

OVER_BUDGET_PERIODS = f"""
    WITH over_budget AS (
        SELECT *, day - (row_number() OVER (PARTITION BY department_id ORDER BY day))::INT AS run
        FROM {report(state_as_of(EMPLOYEE, DAYS_OF_2024), state_as_of(DEPARTMENT, DAYS_OF_2024))}
        WHERE excess > 0)
    SELECT department_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
           max(excess)::DOUBLE AS peak_excess
    FROM over_budget GROUP BY department_id, run"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT employee_id, date_trunc('month', min(ds))::DATE AS cohort_month
        FROM {versions(EMPLOYEE)} WHERE ds_deleted IS NULL GROUP BY employee_id)
    SELECT cohort_month, day AS month_end, count(*) AS cohort_size, count(ds) AS n_present,
           count(ds) / count(*) AS retention
    FROM (SELECT * FROM cohorts JOIN {MONTH_ENDS_OF_2024} ON day >= cohort_month)
    LEFT JOIN {state_as_of(EMPLOYEE, MONTH_ENDS_OF_2024)} USING (employee_id, day)
    GROUP BY ALL"""
