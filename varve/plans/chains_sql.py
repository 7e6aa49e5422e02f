"""DuckDB reference SQL for the queries in ``chains``."""

from varve.entities import Entity, Field
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.plans.shared_sql import (
    DEPARTMENT_COLUMNS,
    EMPLOYEE_COLUMNS,
    after_history_predicate,
    union_entities,
    latest_usable_files,
    any_column_differs,
    history_from_loads,
    on,
    parsed_lines,
    report,
    state_as_of,
    valid_lines,
    versions,
)

_EMPLOYEE_FILES = latest_usable_files(EMPLOYEE)
_NEW_DEPARTMENT_FILES = f"(SELECT * FROM {latest_usable_files(DEPARTMENT)} WHERE {after_history_predicate(DEPARTMENT)})"
_DEPARTMENT_STATE = state_as_of(DEPARTMENT, on())
_NEW_DEPARTMENT_LOADS = valid_lines(DEPARTMENT, _NEW_DEPARTMENT_FILES)

EMPLOYEE_LANDING_TO_SILVER = f"""
    SELECT {EMPLOYEE_COLUMNS}, ds_first, ds_deleted, ds
    FROM {history_from_loads(EMPLOYEE, valid_lines(EMPLOYEE, _EMPLOYEE_FILES), _EMPLOYEE_FILES)}"""

DEPARTMENT_LANDING_TO_SILVER = f"""
    SELECT {DEPARTMENT_COLUMNS}, ds_first, ds_deleted, ds
    FROM {history_from_loads(DEPARTMENT, _NEW_DEPARTMENT_LOADS, _NEW_DEPARTMENT_FILES, onto=_DEPARTMENT_STATE)}"""


def _daily_loads_sql(entity: Entity) -> str:
    return f"(SELECT *, ds AS day FROM {versions(entity, valid_lines(entity, latest_usable_files(entity)))})"


LANDING_TO_GOLD = f"""
    SELECT day AS ds, department_id, name, total_salary, budget, salary_pct_budget
    FROM {report(_daily_loads_sql(EMPLOYEE), _daily_loads_sql(DEPARTMENT))}"""

_WIDENED_LOADS = f"""(
    SELECT *, fields[list_position(header, 'cost_centre')] AS cost_centre
    FROM {valid_lines(EMPLOYEE, _EMPLOYEE_FILES)})"""

HISTORY_ADD_COLUMN = f"""
    SELECT employee_id, ds,
           if(change_kind = 'modified' AND NOT {any_column_differs(EMPLOYEE.attributes)}, 'widened', change_kind)
               AS change_kind,
           cost_centre
    FROM {history_from_loads(EMPLOYEE.with_field(Field("cost_centre")), _WIDENED_LOADS, _EMPLOYEE_FILES)}"""


def _false_deletions_sql(entity: Entity) -> str:
    files = latest_usable_files(entity)
    key = entity.key[0]
    return f"""
        SELECT h.ds, h.{key} AS entity_id, count(*) AS n_lines, min(line_id) AS line_id,
               first(reason ORDER BY line_id) AS reason
        FROM {history_from_loads(entity, valid_lines(entity, files), files)} h
        JOIN {parsed_lines(entity, files)} q
          ON q.ds = h.ds AND contains(',' || replace(line, '"', ',') || ',', ',' || h.{key} || ',')
        WHERE change_kind = 'deleted' AND reason NOT NULL
        GROUP BY 1, 2"""


QUARANTINE_FALSE_DELETIONS = union_entities(_false_deletions_sql)
