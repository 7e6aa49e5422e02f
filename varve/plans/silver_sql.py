"""DuckDB reference SQL for the queries in ``silver``."""

from varve.entities import Entity
from varve.hr import EMPLOYEE
from varve.plans.shared_sql import (
    EMPLOYEE_COLUMNS,
    after_history_predicate,
    union_entities,
    any_column_differs,
    history_from_loads,
    on,
    active_rows_as_of,
    state_as_of,
    versions,
)
from varve.plans.silver import PERSON

_LOADED_COLUMNS = ", ".join(f"b.{name}" for name in EMPLOYEE.columns)

SILVER_FIRST_LOAD = f"""
    SELECT {EMPLOYEE_COLUMNS}, ds AS ds_first, NULL::DATE AS ds_deleted, ds
    FROM employee_loads WHERE ds = DATE '2024-12-28'"""


def _changes_with_ties(day: str) -> str:
    return f"""(
        WITH live AS (
            SELECT * FROM {active_rows_as_of(EMPLOYEE, f"(SELECT DATE '{day}' - 1 AS day)")}
            WHERE employee_id NOT NULL),
        loaded AS (SELECT * FROM employee_loads WHERE ds = DATE '{day}' AND employee_id NOT NULL),
        changed AS (
            SELECT {EMPLOYEE_COLUMNS}, ds_first, 'deleted' AS change_kind
            FROM live ANTI JOIN loaded USING (employee_id)
            UNION
            SELECT {_LOADED_COLUMNS}, coalesce(a.ds_first, b.ds), if(a.ds IS NULL, 'added', 'modified')
            FROM loaded b LEFT JOIN live a ON a.employee_id = b.employee_id
            WHERE {any_column_differs(EMPLOYEE.columns)})
        SELECT {EMPLOYEE_COLUMNS}, ds_first,
               if(change_kind = 'deleted', DATE '{day}', NULL) AS ds_deleted,
               DATE '{day}' AS ds, change_kind
        FROM changed WHERE DATE '{day}' IN (SELECT ds FROM employee_loads))"""


BRONZE_TO_SILVER = f"SELECT * FROM {_changes_with_ties('2024-12-28')}"

SILVER_RERUN_DAY = f"""
    SELECT * EXCLUDE (change_kind) FROM {_changes_with_ties("2024-12-27")}
    UNION ALL
    SELECT {EMPLOYEE_COLUMNS}, ds_first, ds_deleted, ds FROM employee_history
    WHERE ds != DATE '2024-12-27' OR ds NOT IN (SELECT ds FROM employee_loads)"""


def _pending_changes(entity: Entity, with_unchanged: bool = False) -> str:
    pending = (
        f"(SELECT * FROM {entity.name}_loads WHERE {after_history_predicate(entity)})"
    )
    return history_from_loads(
        entity,
        pending,
        pending,
        onto=state_as_of(entity, on()),
        with_unchanged=with_unchanged,
    )


SILVER_CATCH_UP = f"""
    SELECT {EMPLOYEE_COLUMNS}, ds_first, ds_deleted, ds, change_kind FROM {_pending_changes(EMPLOYEE)}"""


def _daily_change_counts(entity: Entity) -> str:
    change_kinds = ("added", "modified", "deleted", "unchanged")
    return f"""
        SELECT ds, {", ".join(f"count(*) FILTER (change_kind = '{k}') AS n_{k}" for k in change_kinds)}
        FROM (SELECT DISTINCT ds FROM {entity.name}_loads WHERE {after_history_predicate(entity)})
        LEFT JOIN {_pending_changes(entity, with_unchanged=True)} USING (ds)
        GROUP BY ds"""


CATCH_UP_RESUME = union_entities(_daily_change_counts)

HISTORY_BACKFILL = f"""
    SELECT {EMPLOYEE_COLUMNS}, ds_first, ds_deleted, ds
    FROM {history_from_loads(EMPLOYEE, "employee_loads", "employee_loads")}"""

_REPLAYED_LOADS = "(SELECT * FROM employee_loads WHERE ds >= DATE '2024-12-27')"

HISTORY_REPLAY = f"""
    SELECT {EMPLOYEE_COLUMNS}, ds_first, ds_deleted, ds, change_kind
    FROM {history_from_loads(EMPLOYEE, _REPLAYED_LOADS, _REPLAYED_LOADS, onto=state_as_of(EMPLOYEE, on("2024-12-26")))}"""

_LATE_LOAD = versions(
    EMPLOYEE, "(SELECT * FROM employee_loads WHERE ds = DATE '2024-12-23')"
)

LATE_LOAD_GUARD = f"""
    SELECT {_LOADED_COLUMNS}, a.ds_first, a.ds AS current_ds,
           if(a.ds <= b.ds, 'applied', 'stale') AS verdict
    FROM {state_as_of(EMPLOYEE, on())} a JOIN {_LATE_LOAD} b USING (employee_id)
    WHERE {any_column_differs(EMPLOYEE.attributes)}"""


def _snapshot_diff(old_snapshot: str, new_snapshot: str, day: str) -> str:
    select_list = ", ".join(
        f"if(b.ds IS NULL, a.{c}, b.{c}) AS {c}" for c in EMPLOYEE.columns
    )
    return f"""
        SELECT {select_list}, DATE '{day}' AS ds,
               CASE WHEN a.ds IS NULL THEN 'added' WHEN b.ds IS NULL THEN 'deleted' ELSE 'modified' END
                   AS change_kind
        FROM {old_snapshot} a FULL JOIN {new_snapshot} b ON a.employee_id = b.employee_id
        WHERE {any_column_differs(EMPLOYEE.columns)}"""


LATE_LOAD_SPLICE = f"""
    SELECT * FROM (
        {_snapshot_diff(state_as_of(EMPLOYEE, on("2024-12-22")), _LATE_LOAD, "2024-12-23")}
        UNION ALL
        {_snapshot_diff(_LATE_LOAD, state_as_of(EMPLOYEE, on("2024-12-24")), "2024-12-24")})
    WHERE DATE '2024-12-23' IN (SELECT ds FROM employee_loads)"""

COMPOSITE_KEY_DELTA = f"""
    SELECT last_name, first_name, hire_date, ds, change_kind,
           a.employee_id AS old_employee_id, b.employee_id AS new_employee_id
    FROM {history_from_loads(PERSON, "employee_loads", "employee_loads")}
    WHERE ds > (SELECT min(ds) FROM employee_loads)"""
