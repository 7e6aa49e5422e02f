"""DuckDB reference SQL for the expected results of the ``landing`` queries."""

from varve.entities import Entity
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.plans.landing import (
    DEPARTMENT_UNDER_SOURCE_NAMES,
    DEPARTMENT_WITH_OPTIONAL_CONTACT,
)
from varve.plans.shared_sql import (
    DEPARTMENT_COLUMNS,
    EMPLOYEE_COLUMNS,
    FILES,
    SPLIT_LINES,
    as_date,
    union_entities,
    latest_usable_files,
    parsed_lines,
    usable_files,
    valid_lines,
)

CSV_TO_BRONZE = f"""
    SELECT line_id, {EMPLOYEE_COLUMNS}, ds AS ds_first, NULL::DATE AS ds_deleted, ds
    FROM {valid_lines(EMPLOYEE, latest_usable_files(EMPLOYEE))}"""


def _control_totals_sql(entity: Entity) -> str:
    return f"""
        SELECT f.ds, file_id, n_deliveries, count(line_id) AS n_rows,
               count(DISTINCT {entity.key[0]}) AS n_ids,
               sum({"salary" if entity is EMPLOYEE else "budget"})::DOUBLE AS total_amount
        FROM (SELECT ds, max(file_id) AS file_id, count(*) AS n_deliveries
              FROM {usable_files(entity)} GROUP BY ds) f
        LEFT JOIN {valid_lines(entity, usable_files(entity))} USING (file_id)
        GROUP BY ALL"""


BRONZE_REPLACE_DAY = union_entities(_control_totals_sql)

LANDING_HEADER_CHECK = f"""
    WITH declared(entity, names) AS (
        VALUES ('employee', {EMPLOYEE.columns}), ('department', {DEPARTMENT.columns})),
    findings AS (
        SELECT *, [n FOR n IN names IF NOT list_contains(header, n)] AS missing,
               [n FOR n IN names IF len([h FOR h IN header IF h = n]) > 1] AS repeated,
               if(entity NOT NULL, [h FOR h IN header IF NOT list_contains(names, h)], NULL) AS others
        FROM {FILES} LEFT JOIN declared ON file_name = entity || '_data.csv'),
    counts AS (
        SELECT file_id, count(*) AS n_lines, count(*) FILTER (NOT fits) AS n_misfits
        FROM {SPLIT_LINES} GROUP BY file_id)
    SELECT file_id, ds, entity,
           CASE WHEN entity IS NULL THEN 'unregistered'
                WHEN len(missing) + len(repeated) > 0 THEN 'refused'
                ELSE 'usable' END AS verdict,
           array_to_string(missing, ',') AS missing_columns,
           array_to_string(repeated, ',') AS repeated_columns,
           array_to_string(others, ',') AS undeclared_columns,
           coalesce(n_lines, 0) AS n_lines, coalesce(n_misfits, 0) AS n_misfits,
           (arrived_at::DATE - ds)::INT AS days_to_arrive
    FROM findings LEFT JOIN counts USING (file_id)"""

LANDING_TYPE_INFERENCE = rf"""
    WITH names AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, file_name,
               unnest(header) AS column_name
        FROM {FILES}),
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
        FROM {SPLIT_LINES} WHERE fits),
    typed AS (
        SELECT file_id, column_no, file_name, column_name, count(cell) AS n_filled,
               CASE WHEN count(cell) = 0 THEN 'string'
                    WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'integer'
                    WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'number'
                    WHEN count({as_date("cell")}) = count(cell) THEN 'date'
                    ELSE 'string' END AS inferred_type
        FROM names LEFT JOIN cells USING (file_id, column_no)
        GROUP BY 1, 2, 3, 4)
    SELECT *, count(DISTINCT inferred_type) FILTER (n_filled > 0)
              OVER (PARTITION BY file_name, column_name) > 1 AS drifts
    FROM typed"""


def _invalid_lines_sql(entity: Entity) -> str:
    return f"""
        SELECT line_id, file_id, reason, bad_column, line
        FROM {parsed_lines(entity, usable_files(entity))} WHERE reason NOT NULL"""


LANDING_QUARANTINE = f"""
    SELECT line_id, file_id, entity, reason, bad_column, line FROM ({union_entities(_invalid_lines_sql)})"""

LANDING_OPTIONAL_COLUMNS = f"""
    SELECT line_id, ds, {DEPARTMENT_COLUMNS},
           (2 - len(list_intersect(header, ['phone_number', 'address'])))::INT AS n_absent
    FROM {valid_lines(DEPARTMENT, usable_files(DEPARTMENT_WITH_OPTIONAL_CONTACT))}"""

LANDING_RENAME_AND_CAST = f"""
    SELECT line_id, ds, {DEPARTMENT_COLUMNS}, bad_column NOT NULL AS cast_failed
    FROM {parsed_lines(DEPARTMENT_UNDER_SOURCE_NAMES, usable_files(DEPARTMENT_UNDER_SOURCE_NAMES))}
    WHERE fits"""


def _undeclared_values_sql(entity: Entity) -> str:
    return f"""
        SELECT * FROM (
            SELECT line_id, generate_subscripts(header, 1)::INT AS column_no, ds,
                   {entity.key[0]} AS entity_id, unnest(header) AS column_name,
                   unnest(fields) AS field_value
            FROM {valid_lines(entity, usable_files(entity))})
        WHERE field_value NOT NULL AND NOT list_contains({entity.columns}, column_name)"""


LANDING_UNDECLARED_COLUMNS = f"""
    SELECT line_id, column_no, entity, ds, entity_id, column_name, field_value
    FROM ({union_entities(_undeclared_values_sql)})"""
