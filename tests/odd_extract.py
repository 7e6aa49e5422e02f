"""Generate small extracts in which nearly every row is an edge case.

All names, contact details and malformed lines in this module are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from varve.entities import Entity
from varve.hr import DEPARTMENT, EMPLOYEE

IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￮",
    "\U0001f600",
    *map(str, range(18)),
]
NAMES = [None, "", "Sales", "sales", "Sales ", "R&D", "Café", "Café", "Old", "Older"]
TEXTS = [
    None,
    "",
    "  ",
    "x",
    "X",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    "cr\r",
    "lf\nlf",
    "#",
    "\0",
]
AMOUNTS = [
    None,
    "0",
    "-0.01",
    "-5000",
    "50000",
    "62500",
    "62500.01",
    "100000",
    "9999999999999999.99",
]

VALUES = {
    "first_name": [None, "Ann", "ANN", "Anne", "An", "Ånn", "ånn", "A\U0001f600n"],
    "last_name": [None, "Lee", "Lee", "Lee", "n Lee"],
    "email": [
        None,
        "",
        "shared@x.example",
        *[f"{c}{n}@x.example" for c in "pP" for n in range(150)],
    ],
    "phone_number": [None, "", "p1@x.example", *[f"00{n}" for n in range(400)]],
    "job_title": [None, "", "Clerk", "Senior clerk, nights"],
    "department": [*NAMES, "Nowhere"],
    "name": [*NAMES, *[f"Unit {n}" for n in range(10)]],
    "salary": [amount and Decimal(amount) for amount in AMOUNTS],
    "budget": [amount and Decimal(amount) for amount in AMOUNTS],
    "hire_date": [None, date(1, 1, 1), *[date(2020, 2, 29)] * 4, date(2099, 12, 31)],
    "address": TEXTS,
}

BAD_VALUES = {
    "money": [
        "1e5",
        " 5",
        "5.",
        ".5",
        "+5",
        "1.234",
        "12345678901234567",
        "٥",
        "5\n",
        "NaN",
    ],
    "date": [
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024-01-01 ",
        "2024-01-01T00",
        "2024",
    ],
}

HISTORY_DAYS = [
    date.fromisoformat(day)
    for day in """2023-10-15 2023-12-31 2024-01-01 2024-01-02 2024-02-29 2024-03-31 2024-04-01
    2024-06-29 2024-06-30 2024-07-01 2024-09-28 2024-09-29 2024-09-30 2024-10-01 2024-10-20
    2024-12-22 2024-12-23 2024-12-24 2024-12-26 2024-12-27""".split()
]
LOAD_DAYS = [
    date(2024, 12, 23),
    date(2024, 12, 27),
    date(2024, 12, 28),
    date(2024, 12, 31),
    date(2025, 1, 2),
]
LANDING_DAYS = [date(2024, 12, 27), date(2025, 1, 5), date(2025, 1, 6)]

_ARROW_TYPES = {"text": pa.string(), "money": pa.decimal128(18, 2), "date": pa.date32()}


def write_edge_case_extract(
    folder: Path, seed: int, history_days: list[date] = HISTORY_DAYS
) -> str:
    rng = random.Random(seed)
    tables = {"events": _generate_events(rng), **_deliveries(rng)}
    for entity in (EMPLOYEE, DEPARTMENT):
        tables |= _generate_history_and_loads(rng, entity, history_days)
    return write_extract(
        folder, **tables, expense_claims=_generate_claims(rng, history_days)
    )


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write all tables of an extract as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in _build_schemas().items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema.items()))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _build_schemas() -> dict[str, dict]:
    int64 = pa.int64()
    string = pa.string()
    date32 = pa.date32()
    timestamp = pa.timestamp("us")
    schemas = {
        "landing_files": dict(
            file_id=int64,
            file_name=string,
            ds=date32,
            arrived_at=timestamp,
            header_line=string,
        ),
        "landing_lines": dict(line_id=int64, file_id=int64, line=string),
        "expense_claims": dict(
            claim_id=int64,
            employee_id=string,
            spent_on=date32,
            category=string,
            amount=_ARROW_TYPES["money"],
        ),
        "events": dict(event_id=int64, ts=timestamp, user_id=int64, event_type=string),
    }
    for entity in (EMPLOYEE, DEPARTMENT):
        base_schema = {
            "row_id": int64,
            **{f.name: _ARROW_TYPES[f.kind] for f in entity.fields},
        }
        schemas[f"{entity.name}_loads"] = dict(base_schema, ds=date32)
        schemas[f"{entity.name}_history"] = dict(
            base_schema, ds_first=date32, ds_deleted=date32, ds=date32
        )
    return schemas


def _mutate_record(
    rng: random.Random, entity: Entity, latest_records: dict, key: str | None
) -> dict:
    """Store and return the next record for a key, resampling one attribute with 60% probability."""
    record = latest_records.get(key) or {
        name: rng.choice(VALUES[name]) for name in entity.attributes
    }
    if rng.random() < 0.6:
        name = rng.choice(
            [*entity.attributes, *[f.name for f in entity.fields if f.kind == "money"]]
        )
        record = {**record, name: rng.choice(VALUES[name])}
    latest_records[key] = record
    return {entity.key[0]: key, **record}


def _add_row_ids_and_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign random row IDs, duplicate some rows and return them in random order."""
    rows_with_ids = [
        {**row, "row_id": n}
        for n, row in zip(rng.sample(range(-9, 9999), len(rows)), rows)
    ]
    rows_with_duplicates = rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 8)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_history_and_loads(
    rng: random.Random, entity: Entity, days: list[date]
) -> dict[str, list[dict]]:
    latest_records, history, loads = {}, [], []
    for day_index, day in enumerate(days):
        # Use a sliding window of keys so that some first appear later and others stop appearing.
        active_keys = [None, *IDS[day_index // 2 : 9 + day_index]]
        for key in rng.choices(active_keys, k=10):
            audit_dates = {
                "ds_first": rng.choice([days[0], days[0], day, days[-1]]),
                "ds_deleted": rng.choice([None] * 5 + [day, day, days[0]]),
            }
            history.append(
                {
                    **_mutate_record(rng, entity, latest_records, key),
                    **audit_dates,
                    "ds": day,
                }
            )
    for day in LOAD_DAYS:
        for key in rng.choices(IDS, k=rng.choice([12, 70, 70])):
            loads.append(
                {**_mutate_record(rng, entity, latest_records, key), "ds": day}
            )
    return {
        f"{entity.name}_history": _add_row_ids_and_duplicates(rng, history),
        f"{entity.name}_loads": _add_row_ids_and_duplicates(rng, loads),
    }


def _deliveries(rng: random.Random) -> dict[str, list[dict]]:
    renamed_columns = ["dept_no", "dept_name", "phone", "Annual Budget", "site.address"]
    file_specs = [
        *[(e, e.columns, day) for e in (EMPLOYEE, DEPARTMENT) for day in LANDING_DAYS],
        (
            EMPLOYEE,
            [*EMPLOYEE.columns, "cost_centre", "", "cost_centre"],
            LANDING_DAYS[1],
        ),
        (EMPLOYEE, [*EMPLOYEE.columns, "email"], LANDING_DAYS[2]),
        (DEPARTMENT, [*DEPARTMENT.columns, "Name", '"floor"'], LANDING_DAYS[2]),
        (DEPARTMENT, ["department_id", "name", "budget"], LANDING_DAYS[1]),
        (DEPARTMENT, renamed_columns, LANDING_DAYS[2]),
        (DEPARTMENT, [], LANDING_DAYS[2]),
    ]
    file_specs = [
        (entity, entity.file_pattern, columns, day)
        for entity, columns, day in file_specs
    ]
    for unmatched_name in (
        "Employee_data.csv",
        "employee_data_csv",
        "../employee_data.csv",
    ):
        file_specs.append((EMPLOYEE, unmatched_name, EMPLOYEE.columns, LANDING_DAYS[2]))
    file_specs.sort(key=lambda spec: LANDING_DAYS.index(spec[-1]) + rng.uniform(0, 1.5))

    files = []
    lines = [{"file_id": 99, "line": "of,no,file"}]
    latest_records = {EMPLOYEE: {}, DEPARTMENT: {}}
    for file_id, (entity, file_name, columns, day) in enumerate(file_specs):
        header = rng.sample(columns, len(columns))
        arrived_at = datetime(2025, 1, 6, 23, 59) + timedelta(minutes=file_id)
        metadata = {"file_name": file_name, "ds": day, "arrived_at": arrived_at}
        files.append(
            {"file_id": file_id, **metadata, "header_line": ",".join(header) or None}
        )
        for key in rng.choices(IDS, k=rng.choice([0, *[45] * 9])):
            record = _mutate_record(rng, entity, latest_records[entity], key)
            if rng.random() < 0.15:
                field = rng.choice(
                    [field for field in entity.fields if field.kind != "text"]
                )
                record[field.name] = rng.choice(BAD_VALUES[field.kind])
            record |= dict(
                zip(renamed_columns, [record.get(name) for name in DEPARTMENT.columns])
            )
            lines.append(
                {"file_id": file_id, "line": _generate_csv_line(rng, header, record)}
            )
    line_ids = rng.sample(range(10**12), len(lines))
    return {
        "landing_files": files,
        "landing_lines": [
            {"line_id": line_id, **line} for line_id, line in zip(line_ids, lines)
        ],
    }


def _generate_csv_line(rng: random.Random, header: list[str], record: dict) -> str:
    def format_field(name: str) -> str:
        value = record.get(name, rng.choice([None, "007", "1.5"]))
        text = "" if value is None else str(value)
        should_quote = rng.random() < 0.2 or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    line = ",".join(format_field(name) for name in header)
    malformed_lines = [
        "",
        " ",
        ",".join(header),
        line + ",",
        line + '"',
        '"' + line,
        ' "x"' + line,
        line[:-3],
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _generate_claims(rng: random.Random, history_days: list[date]) -> list[dict]:
    days = [
        day + timedelta(days=offset)
        for day in history_days + LOAD_DAYS * 4
        for offset in (-1, 0, 1)
    ]
    claims = [
        {
            "claim_id": claim_id,
            "employee_id": rng.choice([*IDS, "nobody"]),
            "spent_on": rng.choice([None, date(1970, 1, 1), date(2099, 12, 31), *days]),
            "category": rng.choice(TEXTS),
            "amount": rng.choice(VALUES["salary"]),
        }
        for claim_id in range(-5, 500)
    ]
    return claims + rng.choices(claims, k=50)


def _generate_events(rng: random.Random) -> list[dict]:
    timestamps = [
        datetime(2024, 3, day, hour, 59) for day in (1, 2, 5, 6) for hour in (0, 23)
    ]
    return [
        {
            "event_id": rng.randrange(50),
            "ts": rng.choice([None, *timestamps]),
            "user_id": rng.choice([None, -1, 0, 2**40, *range(1, 8)]),
            "event_type": rng.choice([None, "view", "￮", "\U0001f600"]),
        }
        for _ in range(90)
    ]
