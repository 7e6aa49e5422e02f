"""DuckDB reference SQL for the expected results of the ``quality`` queries."""

from varve.entities import Entity
from varve.hr import EMPLOYEE
from varve.plans.shared_sql import (
    EMPLOYEE_COLUMNS,
    union_entities,
    any_column_differs,
    column_names_where,
    state_as_of,
    versions_with_previous,
    versions,
)

_CALENDAR = """(
    SELECT ds, lag(ds) OVER (ORDER BY ds) AS previous_ds FROM employee_loads GROUP BY ds)"""

_OUT_OF_RANGE = {
    "salary": "salary < 50000 OR salary > 100000",
    "hire_date": "hire_date > ds",
    "budget": "budget <= 0",
}


def _rule_results_sql(entity: Entity) -> str:
    key = entity.key[0]
    failure_conditions = [
        *[("not_null", name, f"{name} IS NULL") for name in entity.columns],
        (
            "unique",
            key,
            f"{key} NOT NULL AND count(*) OVER (PARTITION BY ds, {key}) > 1",
        ),
        *[
            ("in_range", name, sql)
            for name, sql in _OUT_OF_RANGE.items()
            if name in entity.columns
        ],
    ]
    return " UNION ALL ".join(
        f"""
        SELECT ds, '{rule}' AS rule_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (fails) AS n_failed, n_failed = 0 AS passed
        FROM (SELECT ds, {condition} AS fails FROM {entity.name}_loads) GROUP BY ds"""
        for rule, column, condition in failure_conditions
    )


QUALITY_REPORT = union_entities(_rule_results_sql)

LOAD_REFERENCE_CHECK = """
    WITH judged AS (
        SELECT ds, department, (SELECT max(d.ds) FROM department_loads d WHERE d.ds <= e.ds) AS target_ds
        FROM employee_loads e),
    dangling AS (
        SELECT ds, target_ds, if(EXISTS (
            SELECT 1 FROM department_loads d WHERE d.ds = target_ds AND name = department), NULL, department)
            AS value
        FROM judged)
    SELECT ds, 'department' AS column_name, target_ds, count(*) AS n_rows,
           count(value) AS n_dangling_rows, count(DISTINCT value) AS n_dangling_values
    FROM dangling GROUP BY ALL"""

LOAD_KEY_CHECK = f"""
    SELECT ds, employee_id,
           CASE WHEN employee_id IS NULL THEN 'null_id'
                WHEN count(DISTINCT row({EMPLOYEE_COLUMNS})) = 1 THEN 'copy'
                ELSE 'conflict' END AS problem,
           count(*) AS n_rows, count(DISTINCT row({EMPLOYEE_COLUMNS})) AS n_variants,
           {column_names_where(EMPLOYEE.columns, "count(DISTINCT [{0}]) > 1")} AS disputed_columns,
           if(employee_id IS NULL, NULL, max(row_id)) AS kept_row_id
    FROM employee_loads GROUP BY ds, employee_id
    HAVING employee_id IS NULL OR count(*) > 1"""

DELETION_GUARD = f"""
    WITH RECURSIVE id_sets AS (
        SELECT ds, previous_ds, list_distinct(list(employee_id)) AS ids
        FROM employee_loads JOIN {_CALENDAR} USING (ds) GROUP BY ALL),
    verdicts AS (
        SELECT ds, len(ids) AS n_ids, NULL::DATE AS baseline_ds, NULL::BIGINT AS n_missing,
               NULL::DOUBLE AS missing_share, true AS accepted
        FROM id_sets WHERE previous_ds IS NULL
        UNION ALL
        SELECT b.ds, len(b.ids), a.ds, len(a.ids) - len(list_intersect(a.ids, b.ids)) AS lost,
               lost / greatest(len(a.ids), 1), 5 * lost <= len(a.ids)
        FROM verdicts v
        JOIN id_sets a ON a.ds = if(v.accepted, v.ds, v.baseline_ds)
        JOIN id_sets b ON b.previous_ds = v.ds)
    SELECT * FROM verdicts"""


def _count_missing_keys_sql(
    day_column: str, other_day_column: str, checked: bool
) -> str:
    return f"""(
        SELECT count(DISTINCT a.employee_id) FROM employee_loads a
        WHERE a.ds = c.{day_column} AND a.employee_id NOT IN (
            SELECT b.employee_id FROM employee_loads b
            WHERE b.ds = c.{other_day_column} AND (b.employee_id NOT NULL OR NOT {checked})))"""


NULL_KEY_DELTA_AUDIT = f"""
    SELECT ds, previous_ds,
           (SELECT count(*) FROM employee_loads WHERE ds = c.ds AND employee_id IS NULL) AS n_null_ids,
           {_count_missing_keys_sql("previous_ds", "ds", checked=True)} AS n_deleted,
           {_count_missing_keys_sql("ds", "previous_ds", checked=True)} AS n_added,
           {_count_missing_keys_sql("previous_ds", "ds", checked=False)} AS n_deleted_unchecked,
           {_count_missing_keys_sql("ds", "previous_ds", checked=False)} AS n_added_unchecked
    FROM {_CALENDAR} c WHERE previous_ds NOT NULL"""

_LOAD_ROWS = union_entities(lambda entity: f"SELECT ds FROM {entity.name}_loads")

LOAD_CALENDAR = f"""
    WITH sizes AS (SELECT entity, ds, count(*) AS n FROM ({_LOAD_ROWS}) GROUP BY ALL),
    calendar AS (
        SELECT unnest(['employee', 'department']) AS entity, ds
        FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM sizes))
    SELECT c.entity, c.ds, coalesce(own.n, 0) AS n_rows, earlier.ds AS previous_ds,
           if(own.n > 0, 0, c.ds - earlier.ds)::INT AS days_stale, own.n / earlier.n AS size_ratio,
           (SELECT count(*) FROM sizes WHERE ds = c.ds) = 2 AS report_ready
    FROM calendar c
    LEFT JOIN sizes own ON own.entity = c.entity AND own.ds = c.ds
    ASOF LEFT JOIN sizes earlier ON earlier.entity = c.entity AND earlier.ds < c.ds"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT ds, '{name}' AS column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
           count(*) FILTER (regexp_full_match(cell, ' *')) AS n_blank,
           count(DISTINCT cell) AS n_distinct, max(frequency) AS top_count,
           min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length
    FROM (SELECT ds, {name}::VARCHAR AS cell, count({name}) OVER (PARTITION BY ds, {name}) AS frequency
          FROM employee_loads)
    GROUP BY ds""" for name in EMPLOYEE.columns)

LOAD_DRIFT = " UNION ALL ".join(
    f"""(
    WITH counts AS (SELECT ds, {category} AS category, count(*) AS n FROM employee_loads GROUP BY 1, 2),
    a AS (SELECT c.*, category, n FROM {_CALENDAR} c JOIN counts s ON s.ds = c.previous_ds),
    b AS (SELECT * FROM {_CALENDAR} JOIN counts USING (ds) WHERE previous_ds NOT NULL),
    compared AS (
        SELECT coalesce(a.ds, b.ds) AS day, coalesce(a.previous_ds, b.previous_ds) AS day_before,
               coalesce(a.n, 0) AS earlier, sum(a.n) OVER (PARTITION BY day) AS earlier_size,
               coalesce(b.n, 0) AS later, sum(b.n) OVER (PARTITION BY day) AS later_size
        FROM a FULL JOIN b ON a.ds = b.ds AND a.category IS NOT DISTINCT FROM b.category)
    SELECT day AS ds, '{name}' AS column_name, day_before AS previous_ds,
           sum(abs(earlier * later_size - later * earlier_size)) / max(2 * earlier_size * later_size)
               AS distance,
           count(*) FILTER (earlier = 0) AS n_new, count(*) FILTER (later = 0) AS n_vanished
    FROM compared GROUP BY 1, 2, 3)"""
    for name, category in (
        ("department", "department"),
        ("job_title", "job_title"),
        ("salary", "salary - (salary % 5000 + 5000) % 5000"),
    )
)

ROW_HASH_GROUPS = f"""
    SELECT min(row_id) AS first_row_id, employee_id, count(*) AS n_rows, count(DISTINCT ds) AS n_days,
           min(ds) AS first_ds, max(ds) AS last_ds
    FROM employee_loads GROUP BY {EMPLOYEE_COLUMNS}"""

HISTORY_INTEGRITY_AUDIT = " UNION ".join(
    f"SELECT b.row_id, '{rule}' AS rule_name, b.employee_id, b.ds FROM {violations_sql}"
    for rule, violations_sql in {
        "null_id": "employee_history b WHERE employee_id IS NULL",
        "same_day": """employee_history b WHERE employee_id NOT NULL
            QUALIFY count(*) OVER (PARTITION BY employee_id, ds) > 1""",
        "first_after_ds": "employee_history b WHERE ds_first > ds",
        "deleted_day": "employee_history b WHERE ds_deleted != ds",
        "stray_tombstone": f"{versions_with_previous(EMPLOYEE)} WHERE NOT b.live AND a.live IS NOT TRUE",
        "wrong_first": f"""{versions_with_previous(EMPLOYEE)}
            WHERE (a.live AND a.ds_first != b.ds_first)
               OR (a.live IS NOT TRUE AND b.live AND b.ds_first != b.ds)""",
    }.items()
)

_COVERED_LOADS = (
    "(SELECT * FROM employee_loads WHERE ds <= (SELECT max(ds) FROM employee_history))"
)

STATE_RECONCILIATION = f"""
    SELECT coalesce(a.day, b.ds) AS ds, coalesce(a.employee_id, b.employee_id) AS employee_id,
           CASE WHEN a.ds IS NULL THEN 'only_in_load'
                WHEN b.ds IS NULL THEN 'only_in_history'
                ELSE 'differs' END AS finding,
           if(finding = 'differs', {column_names_where(EMPLOYEE.columns, "a.{0} IS DISTINCT FROM b.{0}")}, NULL)
               AS differing_columns,
           a.ds AS version_ds
    FROM {state_as_of(EMPLOYEE, f"(SELECT DISTINCT ds AS day FROM {_COVERED_LOADS})")} a
    FULL JOIN {versions(EMPLOYEE, _COVERED_LOADS)} b ON a.employee_id = b.employee_id AND a.day = b.ds
    WHERE {any_column_differs(EMPLOYEE.columns)}"""


def _volume_anomalies(entity: Entity) -> str:
    return f"""
        WITH calendar AS (
            SELECT ds, unnest(['live', 'tombstone']) AS row_kind
            FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds
                  FROM {entity.name}_history)),
        sizes AS (
            SELECT c.ds, row_kind, count(row_id) AS n_rows
            FROM calendar c LEFT JOIN {entity.name}_history h
              ON h.ds = c.ds AND (ds_deleted IS NULL) = (row_kind = 'live')
            GROUP BY ALL)
        SELECT *, if(count(*) OVER recent = 28, median(n_rows::DOUBLE) OVER recent, NULL) AS expected,
               if(count(*) OVER recent = 28, list_mad(list(n_rows::DOUBLE) OVER recent), NULL) AS spread,
               (abs(n_rows - expected) > 6 * greatest(spread, 1)) IS TRUE AS is_anomaly
        FROM sizes
        WINDOW recent AS (PARTITION BY row_kind ORDER BY ds ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"""


CHANGE_VOLUME_ANOMALIES = union_entities(_volume_anomalies)
