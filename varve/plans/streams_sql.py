"""DuckDB reference SQL for the queries in ``streams``."""

from varve.entities import Entity
from varve.hr import EMPLOYEE
from varve.plans.reports_sql import DEPARTMENT_STATS
from varve.plans.shared_sql import (
    EMPLOYEE_COLUMNS,
    union_entities,
    history_from_loads,
    on,
    state_as_of,
    versions_with_previous,
    usable_files,
    valid_lines,
)


def _file_drop_history(entity: Entity) -> str:
    in_order_files = f"SELECT * FROM {usable_files(entity)} QUALIFY ds = max(ds) OVER (ORDER BY file_id)"
    latest_files = (
        f"(SELECT ds, max(file_id) AS file_id FROM ({in_order_files}) GROUP BY ds)"
    )
    return f"""
        SELECT {entity.key[0]} AS entity_id, ds, change_kind, ds_first
        FROM {history_from_loads(entity, valid_lines(entity, latest_files), latest_files)}"""


STREAM_FILE_DROP = union_entities(_file_drop_history)

STREAM_LOADS_TO_BRONZE = f"""
    SELECT DISTINCT row_id, {EMPLOYEE_COLUMNS}, ds AS ds_first, NULL::DATE AS ds_deleted, ds
    FROM employee_loads"""

STREAM_LOAD_MONITOR = """
    SELECT ds, department, count(*) AS n_rows, count(*) - count(employee_id) AS n_null_ids,
           count(*) - count(salary) AS n_null_salaries,
           count(*) FILTER (salary < 50000 OR salary > 100000) AS n_out_of_range,
           sum(salary)::DOUBLE AS total_salary
    FROM employee_loads GROUP BY ds, department"""

STREAM_CURRENT_STATE = (
    f"SELECT {EMPLOYEE_COLUMNS}, ds_first, ds FROM {state_as_of(EMPLOYEE, on())}"
)

STREAM_DEPARTMENT_STATS = DEPARTMENT_STATS

STREAM_SALARY_ALERTS = f"""
    SELECT b.employee_id, b.ds, a.ds AS previous_ds, a.salary AS old_salary, b.salary AS new_salary
    FROM {versions_with_previous(EMPLOYEE)}
    WHERE a.live AND b.live AND 4 * abs(b.salary::DECIMAL(30, 2) - a.salary) > abs(a.salary)"""
