"""DuckDB reference SQL for the queries in ``upkeep``."""

from itertools import combinations

from varve.hr import EMPLOYEE
from varve.plans.shared_sql import (
    EMPLOYEE_COLUMNS,
    any_column_differs,
    on,
    active_rows_as_of,
    state_as_of,
    versions_with_previous,
)

_PREVIOUS_MONTH_ENDS = (
    "(SELECT DISTINCT date_trunc('month', ds)::DATE - 1 AS day FROM employee_history)"
)

CURRENT_TABLE_UPSERT = f"""
    SELECT {EMPLOYEE_COLUMNS}, ds_first, ds,
           CASE WHEN ds <= DATE '2024-09-30' THEN 'initial'
                WHEN EXISTS (SELECT 1 FROM {state_as_of(EMPLOYEE, _PREVIOUS_MONTH_ENDS)} a
                             WHERE a.employee_id = b.employee_id
                               AND a.day + 1 = date_trunc('month', b.ds)) THEN 'update'
                ELSE 'insert' END AS last_action
    FROM {state_as_of(EMPLOYEE, on())} b"""

HISTORY_COMPACTION = f"""
    SELECT b.* EXCLUDE (live) FROM {versions_with_previous(EMPLOYEE)}
    WHERE if(a.live, NOT b.live OR {any_column_differs([*EMPLOYEE.attributes, "ds_first"])}, b.live)"""

HISTORY_REPAIR = f"""
    WITH kept AS (
        SELECT b.*, a.live AS was_live
        FROM {versions_with_previous(EMPLOYEE)} WHERE b.live OR a.live),
    arrivals AS (SELECT employee_id, ds, ds AS began FROM kept WHERE was_live IS NOT TRUE)
    SELECT k.* EXCLUDE (live, was_live)
               REPLACE (began AS ds_first, if(live, NULL, k.ds) AS ds_deleted)
    FROM kept k ASOF JOIN arrivals a ON a.employee_id = k.employee_id AND a.ds <= k.ds"""

HISTORY_RETENTION = f"""
    SELECT * FROM employee_history WHERE ds >= DATE '2024-07-01'
    UNION ALL
    SELECT * EXCLUDE (day) FROM {active_rows_as_of(EMPLOYEE, on("2024-06-30"))}"""

MASK_PII = f"""
    SELECT * REPLACE ({", ".join(f"sha256({name}) AS {name}" for name in EMPLOYEE.personal)})
    FROM employee_history"""

_UNMASKED_COLUMNS = ("job_title", "department", "salary", "hire_date")

REIDENTIFICATION_RISK = " UNION ALL ".join(
    f"""
    SELECT '{",".join(quasi_identifiers)}' AS known_columns, sum(n)::BIGINT AS n_people, count(*) AS n_groups,
           count(*) FILTER (n = 1) AS n_unique, sum(if(n < 5, n, 0))::BIGINT AS n_exposed
    FROM (SELECT count(*) AS n FROM {state_as_of(EMPLOYEE, on())} GROUP BY {", ".join(quasi_identifiers)})
    HAVING count(*) > 0"""
    for size in (1, 2, len(_UNMASKED_COLUMNS))
    for quasi_identifiers in combinations(_UNMASKED_COLUMNS, size)
)

ERASE_LEAVERS_PII = f"""
    WITH last_rows AS (
        SELECT * FROM employee_history WHERE employee_id NOT NULL
        QUALIFY ds = max(ds) OVER (PARTITION BY employee_id)),
    due AS (
        SELECT employee_id FROM last_rows GROUP BY employee_id
        HAVING bool_and(ds_deleted NOT NULL AND DATE '2024-12-27' - ds >= 90))
    SELECT * REPLACE ({", ".join(f"if(erased, NULL, {name}) AS {name}" for name in EMPLOYEE.personal)})
    FROM (SELECT *, (employee_id IN (SELECT * FROM due)) IS TRUE AS erased FROM employee_history)"""

FULL_LOAD_CSV_EXPORT = rf"""
    SELECT employee_id, replace(array_to_string([
        CASE WHEN cell IS NULL THEN ''
             WHEN cell = '' OR regexp_matches(cell, '[,"\r]') THEN '"' || replace(cell, '"', '""') || '"'
             ELSE cell END
        FOR cell IN [{", ".join(f"{name}::VARCHAR" for name in EMPLOYEE.columns)}]
    ], ','), chr(10), '\n') AS line
    FROM {state_as_of(EMPLOYEE, on("2024-06-30"))}"""
