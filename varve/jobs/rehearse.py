"""Write synthetic loads to the landing zone to test a lake before real files arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, xxhash64

from varve.days import Day, parse_day
from varve.entities import Entity
from varve.errors import InvalidDay
from varve.functions.records import format_record
from varve.operators.synthetic import (
    GenerationSpec,
    generate_base_table,
    date_generator,
    simulate_changes,
    choice_generator,
    range_generator,
    word,
)
from varve.sources.lake import Lake
from varve.sources.landing import write_csv

FIRST_DAY = date(2024, 1, 1)

N_DEPARTMENTS = 10


def _department_name(number: Column) -> Column:
    return word(number % N_DEPARTMENTS)


def _phone_number(number: Column) -> Column:
    return format_string("+999 %09d", range_generator(0, 999_999_999, 1)(number))


def _address(number: Column) -> Column:
    house_number = range_generator(1, 400, 1)(number)
    return format_string(
        "%d %s Street\\n%s, ZZ", house_number, word(number), word(number + 1)
    )


RECIPES = {
    "employee": GenerationSpec(
        {
            "last_name": lambda number: word(-number - 1),
            "email": lambda number: format_string(
                "%s@staff.example", F.hex(xxhash64(number))
            ),
            "phone_number": _phone_number,
            "job_title": choice_generator(
                [
                    "Clerk",
                    "Analyst",
                    "Engineer",
                    "Adviser",
                    "Planner",
                    "Manager",
                    "Lead",
                ]
            ),
            "department": _department_name,
            "salary": range_generator(50_000, 100_000, 1000),
            "hire_date": date_generator(date(2019, 1, 1), FIRST_DAY),
            "address": _address,
        }
    ),
    "department": GenerationSpec(
        {
            "name": _department_name,
            "phone_number": _phone_number,
            "budget": range_generator(500_000, 1_000_000, 100_000),
            "address": _address,
        },
        deleted=0,
        edited=0.2,
        added=0,
    ),
}

DEFAULT_ROWS = {"department": N_DEPARTMENTS}


def drop_made_up_load(
    lake: Lake,
    entity: Entity | str,
    day: Day,
    n_rows: int | None = None,
    first_day: Day = FIRST_DAY,
) -> None:
    """Write a synthetic load for ``day`` to the landing zone, starting from ``n_rows`` rows on ``first_day``."""
    entity = lake.entity(entity)
    day = parse_day(day)
    first_day = parse_day(first_day)
    if day < first_day:
        raise InvalidDay(f"{day} is before the first day, {first_day}")
    spec = RECIPES.get(entity.name, GenerationSpec({}))
    n_rows = DEFAULT_ROWS.get(entity.name, 1000) if n_rows is None else n_rows
    load = simulate_changes(
        generate_base_table(lake.spark, entity, spec, n_rows),
        entity,
        spec,
        (day - first_day).days,
    )

    landing_zone = lake.landing(entity.application)
    upload_dir = landing_zone.new_upload()
    records = load.select(format_record(entity.columns).alias("line"))
    write_csv(records, entity.header_names, upload_dir / "parts")
    landing_zone.drop(
        upload_dir / "parts", entity.file_pattern.replace("*", "rehearsal"), day
    )
    upload_dir.remove()
