"""DuckDB reference SQL for the queries in ``history``."""

from varve.entities import Entity
from varve.hr import EMPLOYEE
from varve.plans.shared_sql import (
    DEPARTMENT_COLUMNS,
    EMPLOYEE_COLUMNS,
    union_entities,
    any_column_differs,
    normalize_text,
    column_names_where,
    on,
    active_rows_as_of,
    state_as_of,
    versions_with_previous,
    versions,
)

CURRENT_STATE = (
    f"SELECT {EMPLOYEE_COLUMNS}, ds_first, ds FROM {active_rows_as_of(EMPLOYEE, on())}"
)

STATE_AS_OF = f"""
    SELECT {EMPLOYEE_COLUMNS}, ds_first, ds FROM {active_rows_as_of(EMPLOYEE, on("2024-06-30"))}"""

LATEST_VERSION = f"""
    SELECT {DEPARTMENT_COLUMNS}, ds_first, ds_deleted, ds,
           count(*) OVER (PARTITION BY department_id, ds) AS n_tied,
           count(DISTINCT ds) OVER (PARTITION BY department_id) AS n_change_days
    FROM department_history
    QUALIFY ds = max(ds) OVER (PARTITION BY department_id)"""

VALIDITY_INTERVALS = f"""
    SELECT {EMPLOYEE_COLUMNS}, ds_first, ds AS valid_from,
           lead(ds) OVER (PARTITION BY employee_id ORDER BY ds) AS valid_to,
           valid_to IS NULL AS is_current
    FROM {versions(EMPLOYEE)}
    QUALIFY ds_deleted IS NULL"""


def _change_counts_sql(entity: Entity) -> str:
    change_days = f"(SELECT DISTINCT ds AS day FROM {versions(entity)})"
    return f"""
        WITH days AS (
            SELECT b.ds, count(*) AS n,
                   count(*) FILTER (b.live AND a.ds IS NULL) AS n_added,
                   count(*) FILTER (b.live AND NOT a.live) AS n_returned,
                   count(*) FILTER (b.live AND a.live AND {any_column_differs(entity.attributes)}) AS n_modified,
                   count(*) FILTER (NOT b.live AND a.live) AS n_deleted
            FROM {versions_with_previous(entity)} GROUP BY ALL),
        sizes AS (SELECT day AS ds, count(*) AS n_live FROM {state_as_of(entity, change_days)} GROUP BY 1)
        SELECT ds, n_added, n_returned, n_modified, n_deleted,
               n - n_added - n_returned - n_modified - n_deleted AS n_idle,
               coalesce(n_live, 0) AS n_live
        FROM days LEFT JOIN sizes USING (ds)"""


CHANGE_COUNTS = union_entities(_change_counts_sql)


def _spans_sql(tracked_columns: list[str]) -> str:
    """Build SQL for the versions that start a span, with the date of the next tracked change or deletion."""
    compared_columns = ["employee_id", *tracked_columns]
    return f"""(
        WITH openings AS (
            SELECT b.* FROM {versions_with_previous(EMPLOYEE)}
            WHERE b.live AND (a.live IS NOT TRUE OR {any_column_differs(compared_columns)})),
        closed AS (
            SELECT *, (SELECT min(b.ds) FROM {versions(EMPLOYEE)} b
                       WHERE b.employee_id = a.employee_id AND b.ds > a.ds
                         AND (b.ds_deleted NOT NULL OR {any_column_differs(compared_columns)})) AS valid_to
            FROM openings a)
        SELECT *, (SELECT count(DISTINCT b.ds) FROM employee_history b
                   WHERE b.employee_id = a.employee_id AND b.ds >= a.ds
                     AND b.ds < coalesce(valid_to, 'infinity')) AS n_versions
        FROM closed a)"""


KEY_LIVES = f"""
    SELECT employee_id, (row_number() OVER lives)::INT AS life_no, ds AS started, valid_to AS ended,
           n_versions, (valid_to - ds)::INT AS days_lived,
           (ds - lag(valid_to) OVER lives)::INT AS days_away
    FROM {_spans_sql([])}
    WINDOW lives AS (PARTITION BY employee_id ORDER BY ds)"""

TRACKED_COLUMN_SPANS = f"""
    SELECT employee_id, ds AS valid_from, valid_to, job_title, department, salary, hire_date, n_versions
    FROM {_spans_sql(["job_title", "department", "salary", "hire_date"])}"""

COLUMN_CHANGE_LOG = " UNION ALL ".join(
    f"""
    SELECT b.employee_id, b.ds, '{name}' AS column_name, a.ds AS previous_ds,
           a.{name}::VARCHAR AS old_value, b.{name}::VARCHAR AS new_value
    FROM {versions_with_previous(EMPLOYEE)}
    WHERE a.live AND b.live AND {any_column_differs([name])}"""
    for name in EMPLOYEE.attributes
)

CHANGE_NOISE = f"""
    WITH edits AS ({COLUMN_CHANGE_LOG})
    SELECT date_trunc('month', a.ds)::DATE AS month_start, a.column_name, count(*) AS n_edits,
           count(*) FILTER ({normalize_text("a.old_value")} = {normalize_text("a.new_value")}) AS n_cosmetic,
           count(*) FILTER (a.new_value IS NULL) AS n_emptied,
           count(*) FILTER (a.old_value IS NULL) AS n_filled,
           count(*) FILTER (b.ds - a.ds <= 7 AND b.new_value IS NOT DISTINCT FROM a.old_value) AS n_undone
    FROM edits a
    ASOF LEFT JOIN edits b ON a.employee_id = b.employee_id AND a.column_name = b.column_name AND a.ds < b.ds
    GROUP BY ALL"""

NET_CHANGES = f"""
    SELECT {", ".join(f"if(b.ds IS NULL, a.{c}, b.{c}) AS {c}" for c in EMPLOYEE.columns)},
           CASE WHEN a.ds IS NULL THEN 'added' WHEN b.ds IS NULL THEN 'deleted' ELSE 'modified' END
               AS change_kind,
           if(change_kind = 'modified',
              {column_names_where(EMPLOYEE.columns, "a.{0} IS DISTINCT FROM b.{0}")}, NULL) AS changed_columns
    FROM {state_as_of(EMPLOYEE, on("2024-03-31"))} a
    FULL JOIN {state_as_of(EMPLOYEE, on("2024-09-30"))} b ON a.employee_id = b.employee_id
    WHERE {any_column_differs(EMPLOYEE.columns)}"""
