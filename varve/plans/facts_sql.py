"""DuckDB reference SQL for the queries in ``facts``."""

from varve.hr import EMPLOYEE
from varve.plans.shared_sql import (
    after_history_predicate,
    any_column_differs,
    column_names_where,
    versions,
)

_CLAIMS_WITH_VERSIONS = f"""(
    SELECT c.*, v, v.ds NOT NULL AND v.ds_deleted IS NULL AS matched
    FROM (SELECT DISTINCT claim_id, employee_id, spent_on, category, amount FROM expense_claims) c
    LEFT JOIN {versions(EMPLOYEE)} v ON v.employee_id = c.employee_id AND v.ds <= spent_on
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY v.ds DESC) = 1)"""

POINT_IN_TIME_LOOKUP = f"""
    SELECT claim_id, employee_id, spent_on, category, amount,
           CASE WHEN employee_id IS NULL OR spent_on IS NULL THEN 'incomplete'
                WHEN NOT EXISTS (FROM employee_history h WHERE h.employee_id = c.employee_id) THEN 'unknown'
                WHEN v.ds IS NULL THEN 'too_early'
                WHEN NOT matched THEN 'deleted'
                ELSE 'matched' END AS status,
           {", ".join(f"if(matched, v.{c}, NULL) AS {c}" for c in [*EMPLOYEE.attributes, "ds_first"])},
           if(matched, v.ds, NULL) AS version_ds
    FROM {_CLAIMS_WITH_VERSIONS} c"""

FACT_RESTATEMENT = f"""
    WITH claims AS (
        SELECT *, (SELECT max(ds) FROM employee_loads
                   WHERE {after_history_predicate(EMPLOYEE)} AND ds <= spent_on) AS day
        FROM {_CLAIMS_WITH_VERSIONS})
    SELECT claim_id, c.employee_id, spent_on, amount,
           CASE WHEN NOT matched THEN if(b.ds NOT NULL, 'gained', NULL)
                WHEN b.ds IS NULL THEN 'lost'
                WHEN {any_column_differs(EMPLOYEE.attributes, "v")} THEN 'modified' END AS change_kind,
           if(change_kind = 'modified',
              {column_names_where(EMPLOYEE.attributes, "v.{0} IS DISTINCT FROM b.{0}")}, NULL) AS changed_columns,
           if(matched, v.department, NULL) AS old_department, b.department AS new_department
    FROM claims c
    LEFT JOIN {versions(EMPLOYEE, "employee_loads")} b ON b.employee_id = c.employee_id AND b.ds = day
    WHERE day NOT NULL AND change_kind NOT NULL"""
