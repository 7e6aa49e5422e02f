"""DuckDB reference SQL for the queries in ``identity``."""

from varve.hr import DEPARTMENT, EMPLOYEE
from varve.plans.shared_sql import (
    normalize_text,
    lower,
    on,
    active_rows_as_of,
    state_as_of,
    versions_with_previous,
)

_COMPARED_COLUMNS = (
    "email",
    "phone_number",
    "job_title",
    "department",
    "salary",
    "address",
)

REKEYED_EMPLOYEES = f"""
    WITH departures AS (SELECT b.* FROM {versions_with_previous(EMPLOYEE)} WHERE a.live AND NOT b.live),
    arrivals AS (SELECT b.* FROM {versions_with_previous(EMPLOYEE)} WHERE a.ds IS NULL AND b.live)
    SELECT ds, a.employee_id AS old_employee_id, b.employee_id AS new_employee_id,
           {" + ".join(f"(a.{c} IS DISTINCT FROM b.{c})::INT" for c in _COMPARED_COLUMNS)} AS n_differences
    FROM departures a JOIN arrivals b USING (ds, first_name, last_name, hire_date)"""

# Given ``ids(id)`` and ``holdings(id, token)``, label each id with the minimum id reachable via shared tokens.
_CONNECTED_COMPONENTS_CTES = """
    links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM holdings a JOIN holdings b USING (token)),
    reachable(id, other) AS (
        SELECT id, id FROM ids UNION SELECT id, b FROM reachable JOIN links ON other = a),
    labels AS (SELECT id, min(other) AS label FROM reachable GROUP BY id)"""

PERSON_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE ids AS (SELECT DISTINCT employee_id AS id FROM employee_history WHERE id NOT NULL),
    contacts AS (
        SELECT employee_id AS id, 'email ' || {lower("email")} AS token
        FROM employee_history WHERE email != ''
        UNION
        SELECT employee_id, 'phone ' || phone_number FROM employee_history WHERE phone_number != ''),
    holdings AS (
        SELECT * FROM contacts WHERE id NOT NULL QUALIFY count(*) OVER (PARTITION BY token) <= 20),
    {_CONNECTED_COMPONENTS_CTES}
    SELECT id AS employee_id, label AS person_id, count(*) OVER (PARTITION BY label) AS n_ids FROM labels"""

DEPARTMENT_LINEAGE = f"""
    WITH RECURSIVE holdings AS (
        SELECT DISTINCT department_id AS id, name AS token FROM department_history
        WHERE id NOT NULL AND token NOT NULL),
    ids AS (SELECT DISTINCT id FROM holdings),
    {_CONNECTED_COMPONENTS_CTES},
    named AS (
        SELECT label, first(name ORDER BY ds DESC, row_id DESC) AS current_name
        FROM {state_as_of(DEPARTMENT, on())} JOIN labels ON id = department_id GROUP BY label)
    SELECT DISTINCT token AS name, label AS lineage_id,
           count(DISTINCT id) OVER (PARTITION BY label) AS n_ids,
           count(DISTINCT token) OVER (PARTITION BY label) AS n_names, current_name
    FROM holdings JOIN labels USING (id) LEFT JOIN named USING (label)"""

DEPARTMENT_NAME_REPAIRS = f"""
    WITH d AS (SELECT department_id, name FROM {active_rows_as_of(DEPARTMENT, on())} WHERE name NOT NULL),
    lost AS (
        SELECT department AS name, count(*) AS headcount, sum(salary)::DOUBLE AS total_salary
        FROM {active_rows_as_of(EMPLOYEE, on())} ANTI JOIN d ON department = name
        WHERE department NOT NULL GROUP BY department),
    candidates AS (
        SELECT {normalize_text("name")} AS spelling, name AS meant, 1 AS step FROM d
        UNION
        SELECT {normalize_text("h.name")}, d.name, 2 FROM department_history h JOIN d USING (department_id)),
    best AS (FROM candidates QUALIFY step = min(step) OVER (PARTITION BY spelling))
    SELECT name, CASE count(meant) WHEN 0 THEN 'unknown'
                                   WHEN 1 THEN if(min(step) = 1, 'respelled', 'renamed')
                                   ELSE 'ambiguous' END AS verdict,
           if(count(meant) = 1, min(meant), NULL) AS current_name, headcount, total_salary
    FROM lost LEFT JOIN best ON spelling = {normalize_text("name")}
    GROUP BY name, headcount, total_salary"""

# DuckDB's built-in edit distance counts bytes, so check for single-character edits on code points instead.
NEAR_DUPLICATE_PERSONS = f"""
    WITH people AS (
        SELECT employee_id, hire_date, {lower("first_name || ' ' || last_name")} AS name
        FROM {state_as_of(EMPLOYEE, on())})
    SELECT a.employee_id AS employee_id_a, b.employee_id AS employee_id_b, hire_date,
           (a.name != b.name)::INT AS distance
    FROM people a JOIN people b USING (hire_date)
    WHERE a.employee_id < b.employee_id AND list_bool_or([
        left(a.name, n) = left(b.name, n) AND (
            substr(a.name, n + 2) IN (substr(b.name, n + 1), substr(b.name, n + 2))
            OR substr(a.name, n + 1) = substr(b.name, n + 2))
        FOR n IN range(length(a.name) + 1)])"""
