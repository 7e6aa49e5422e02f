"""Building blocks of the DuckDB statements that the tests compare the queries with.

The statements take the plainest way, day by day and pair by pair, and share no logic with the jobs.
"""

from string import ascii_lowercase, ascii_uppercase

from varve.entities import Entity
from varve.hr import DEPARTMENT, EMPLOYEE

EMPLOYEE_COLUMNS = ", ".join(EMPLOYEE.columns)
DEPARTMENT_COLUMNS = ", ".join(DEPARTMENT.columns)

DAYS_OF_2024 = "(SELECT DATE '2024-01-01' + n::INT AS day FROM range(366) t(n))"
MONTH_ENDS_OF_2024 = f"(SELECT DISTINCT last_day(day) AS day FROM {DAYS_OF_2024})"

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

FILES = "(SELECT *, coalesce(string_split(header_line, ','), []) AS header FROM landing_files)"

SPLIT_LINES = f"""(
    SELECT *, well_formed AND len(fields) = len(header) AS fits
    FROM (
        SELECT *, regexp_full_match(line, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') AS well_formed,
               [nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
                FOR raw IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)] AS fields
        FROM landing_lines JOIN {FILES} USING (file_id)))"""


def union_entities(statement) -> str:
    """Stack ``statement(entity)`` for employees and departments, with the entity's name in front."""
    return " UNION ALL ".join(
        f"SELECT '{entity.name}' AS entity, * FROM ({statement(entity)})"
        for entity in (EMPLOYEE, DEPARTMENT)
    )


def any_column_differs(columns: list[str], left: str = "a", right: str = "b") -> str:
    return (
        "("
        + " OR ".join(f"{left}.{c} IS DISTINCT FROM {right}.{c}" for c in columns)
        + ")"
    )


def column_names_where(columns: list[str], condition: str) -> str:
    """The comma-separated columns that meet a condition, in which ``{0}`` stands for the column."""
    listed = ", ".join(f"if({condition.format(c)}, '{c}', NULL)" for c in columns)
    return f"concat_ws(',', {listed})"


def lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_text(text: str) -> str:
    return lower(f"regexp_replace({text}, '[[:space:]]', '', 'g')")


def as_money(text: str) -> str:
    form = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
    return f"if(regexp_full_match({text}, '{form}'), try_cast({text} AS DECIMAL(18, 2)), NULL)"


def as_date(text: str) -> str:
    real_year = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"if({real_year}, try_cast({text} AS DATE), NULL)"


def usable_files(entity: Entity) -> str:
    mentions = " AND ".join(
        f"len([h FOR h IN header IF h = '{f.header_name}']) {'<=' if f.optional else '='} 1"
        for f in entity.fields
    )
    return f"(SELECT * FROM {FILES} WHERE file_name = '{entity.file_pattern}' AND {mentions})"


def latest_usable_files(entity: Entity) -> str:
    return (
        f"(SELECT ds, max(file_id) AS file_id FROM {usable_files(entity)} GROUP BY ds)"
    )


def parsed_lines(entity: Entity, files: str) -> str:
    """The lines of ``files`` with the declared columns, ``reason`` and ``bad_column``."""
    convert = {"text": str, "money": as_money, "date": as_date}
    texts = {
        f: f"fields[list_position(header, '{f.header_name}')]" for f in entity.fields
    }
    values = ", ".join(
        f"{convert[f.kind](text)} AS {f.name}" for f, text in texts.items()
    )
    bad = " ".join(
        f"WHEN {text} NOT NULL AND {f.name} IS NULL THEN '{f.name}'"
        for f, text in texts.items()
    )
    return f"""(
        SELECT *, CASE WHEN NOT fits THEN NULL {bad} END AS bad_column,
               CASE WHEN NOT well_formed THEN 'quoting'
                    WHEN NOT fits THEN 'field_count'
                    WHEN bad_column NOT NULL THEN 'bad_value' END AS reason
        FROM (SELECT *, {values} FROM {SPLIT_LINES} WHERE file_id IN (SELECT file_id FROM {files})))"""


def valid_lines(entity: Entity, files: str) -> str:
    return f"(SELECT *, line_id AS row_id FROM {parsed_lines(entity, files)} WHERE reason IS NULL)"


def versions(entity: Entity, rows: str | None = None) -> str:
    """One row per key and day of ``rows``, which is the entity's history by default."""
    return f"""(
        SELECT * FROM {rows or entity.name + "_history"}
        WHERE {" AND ".join(f"{c} NOT NULL" for c in entity.key)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(entity.key)}, ds ORDER BY row_id DESC) = 1)"""


def versions_with_previous(entity: Entity) -> str:
    """A FROM clause with each version as ``b`` and the one before it, if any, as ``a``."""
    flagged = f"(SELECT *, ds_deleted IS NULL AS live FROM {versions(entity)})"
    key = entity.key[0]
    return (
        f"{flagged} b ASOF LEFT JOIN {flagged} a ON a.{key} = b.{key} AND a.ds < b.ds"
    )


def state_as_of(entity: Entity, days: str) -> str:
    """Each key's live version on each ``day`` of the relation ``days``."""
    return f"""(
        SELECT * FROM {days} JOIN {versions(entity)} ON ds <= day
        QUALIFY ds = max(ds) OVER (PARTITION BY day, {entity.key[0]}) AND ds_deleted IS NULL)"""


def active_rows_as_of(entity: Entity, days: str) -> str:
    """All live rows of each key's latest day, on each ``day`` of the relation ``days``."""
    return f"""(
        SELECT * FROM {days} JOIN {entity.name}_history ON ds <= day
        QUALIFY ds = max(ds) OVER (PARTITION BY day, {entity.key[0]}) AND ds_deleted IS NULL)"""


def on(day: str = "9999-12-31") -> str:
    return f"(SELECT DATE '{day}' AS day)"


def after_history_predicate(entity: Entity) -> str:
    return (
        f"ds > (SELECT coalesce(max(ds), DATE '0001-01-01') FROM {entity.name}_history)"
    )


def history_from_loads(
    entity: Entity,
    loads: str,
    days: str,
    *,
    onto: str | None = None,
    with_unchanged: bool = False,
) -> str:
    """The changes from load to load, for the ``ds`` of ``days``, with the rows ``a`` and ``b``.

    The first load is compared with the state ``onto``, which is empty by default.
    """
    columns = ", ".join(entity.columns)
    key = ", ".join(entity.key)
    values = ", ".join(
        f"if(b.ds IS NULL, a.{c}, b.{c}) AS {c}" for c in entity.attributes
    )
    return f"""(
        WITH calendar AS (
            SELECT ds AS day, lag(ds, 1, DATE '0001-01-01') OVER (ORDER BY ds) AS day_before
            FROM (SELECT DISTINCT ds FROM {days})),
        snapshots AS (
            SELECT {columns}, NULL::DATE AS ds_first, ds FROM {versions(entity, loads)}
            UNION ALL
            SELECT {columns}, ds_first, DATE '0001-01-01'
            FROM {onto or f"(SELECT *, ds AS ds_first FROM {loads} LIMIT 0)"}),
        compared AS (
            SELECT {key}, {values}, day, a, b, a.ds_first AS stored_first,
                   CASE WHEN a.ds IS NULL THEN 'added'
                        WHEN b.ds IS NULL THEN 'deleted'
                        WHEN {any_column_differs(entity.attributes)} THEN 'modified'
                        ELSE 'unchanged' END AS change_kind
            FROM (SELECT * FROM snapshots JOIN calendar ON ds = day_before) a
            FULL JOIN (SELECT * FROM snapshots JOIN calendar ON ds = day) b USING ({key}, day))
        SELECT *, day AS ds, if(change_kind = 'deleted', day, NULL) AS ds_deleted,
               coalesce(max(day) FILTER (change_kind = 'added') OVER so_far,
                        max(stored_first) OVER so_far) AS ds_first
        FROM compared
        WINDOW so_far AS (PARTITION BY {key} ORDER BY day)
        QUALIFY {with_unchanged} OR change_kind != 'unchanged')"""


def report(employees: str, departments: str) -> str:
    """Department rows with their staff's totals. Both relations have a ``day``."""
    return f"""(
        SELECT d.day, department_id, name, total::DOUBLE AS total_salary, budget::DOUBLE AS budget,
               total::DOUBLE / nullif(budget, 0)::DOUBLE AS salary_pct_budget,
               headcount, total - budget AS excess
        FROM {departments} d
        JOIN (SELECT day, department, sum(salary) AS total, count(*) AS headcount
              FROM {employees} GROUP BY ALL) e ON e.day = d.day AND e.department = d.name)"""
