"""Generate synthetic loads with daily deletes, updates and inserts for testing a lake.

Every pseudorandom value is a hash of a key, a day index and a salt. Each day's snapshot is therefore
deterministic, consistent with the previous day, and computed from the base table alone without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    date_add,
    explode,
    get,
    initcap,
    isnull,
    lit,
    md5,
    pmod,
    regexp_replace,
    sequence,
    size,
    when,
    xxhash64,
)

from varve.entities import Entity, Field

# Maps a non-negative integer seed to a generated value.
ValueGenerator = Callable[[Column], Column]

_RANDOM_RANGE = 2**53


@dataclass(frozen=True)
class GenerationSpec:
    """Configuration for generating an entity's synthetic rows.

    Attributes:
        makers: value generators by column name, overriding the default for the column's kind.
        deleted: the fraction of rows deleted each day.
        edited: the fraction of rows that have some columns updated each day.
        added: the rows inserted each day, as a fraction of the base table.
        inherited: columns that are never regenerated. Inserted rows copy them from the base row they
            were derived from, and updates leave them unchanged.
    """

    makers: Mapping[str, ValueGenerator]
    deleted: float = 0.025
    edited: float = 0.025
    added: float = 0.025
    inherited: Sequence[str] = ()


def choice_generator(values: Sequence[str]) -> ValueGenerator:
    return lambda number: get(lit(list(values)), (number % len(values)).cast("int"))


def range_generator(min_value: int, max_value: int, step: int) -> ValueGenerator:
    return (
        lambda number: min_value
        + _pseudorandom_int(number) % ((max_value - min_value) // step + 1) * step
    )


def date_generator(start_date: date, end_date: date) -> ValueGenerator:
    offset_generator = range_generator(0, (end_date - start_date).days, 1)
    return lambda number: date_add(
        lit(start_date), offset_generator(number).cast("int")
    )


def word(number: Column) -> Column:
    """Generate a pronounceable nonsense word."""
    syllable_generator = choice_generator(
        [consonant + vowel for consonant in "bdfklmnrstvz" for vowel in "aeiou"]
    )
    return initcap(
        concat(
            *[syllable_generator(_pseudorandom_int(number, lit(i))) for i in range(3)]
        )
    )


def identifier(number: Column) -> Column:
    """Generate a UUID-formatted string."""
    digest = md5(number.cast("string"))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def generate_base_table(
    spark: SparkSession, entity: Entity, spec: GenerationSpec, n_rows: int
) -> DataFrame:
    """Generate ``n_rows`` synthetic rows with distinct keys."""
    return spark.range(n_rows).select(
        *[_generate_column(f, spec, col("id")) for f in entity.fields]
    )


def simulate_changes(
    base_df: DataFrame, entity: Entity, spec: GenerationSpec, n_days: int
) -> DataFrame:
    """Return the table after ``n_days`` of deletes, updates and inserts. Keys are never updated."""
    key_columns = [col(name) for name in entity.key]

    def sample_event_days(event_type: str, probability: float) -> Column:
        """Return the day indexes after a row's creation on which it is sampled for ``event_type``."""
        return F.filter(
            sequence(lit(0), lit(n_days)),
            lambda day: (day > col("_born"))
            & (
                _pseudorandom_int(*key_columns, day, lit(event_type))
                < probability * _RANDOM_RANGE
            ),
        )

    def generate_value(field: Field, *salts: Column) -> Column:
        return _generate_column(
            field, spec, _pseudorandom_int(*key_columns, *salts, lit(field.name))
        )

    initial_rows = base_df.select(*entity.columns, lit(0).alias("_born"))
    generated_fields = [
        field for field in entity.fields if field.name not in spec.inherited
    ]
    inserted_rows = initial_rows.withColumn(
        "_born", explode(sample_event_days("add", spec.added))
    ).withColumns(
        {field.name: generate_value(field, col("_born")) for field in generated_fields}
    )
    live_rows = (
        initial_rows.unionByName(inserted_rows)
        .filter(size(sample_event_days("delete", spec.deleted)) == 0)
        .withColumn("_edits", sample_event_days("edit", spec.edited))
    )

    # An update affects each column with 50% probability; a column's latest update determines its value.
    def get_last_update_day(name: str) -> Column:
        update_days = F.filter(
            "_edits",
            lambda day: _pseudorandom_int(lit(name), day, *key_columns) % 2 == 0,
        )
        return array_max(update_days)

    updatable_columns = [field.name for field in generated_fields if not field.key]
    updated_values = {
        name: when(isnull(f"_{name}_edited"), col(name)).otherwise(
            generate_value(entity.field(name), col(f"_{name}_edited"), lit("edit"))
        )
        for name in updatable_columns
    }
    last_update_days = {
        f"_{name}_edited": get_last_update_day(name) for name in updatable_columns
    }
    return (
        live_rows.withColumns(last_update_days)
        .withColumns(updated_values)
        .select(*entity.columns)
    )


def _pseudorandom_int(*inputs: Column) -> Column:
    return pmod(xxhash64(*inputs), lit(_RANDOM_RANGE))


def _generate_column(field: Field, spec: GenerationSpec, number: Column) -> Column:
    default_generators: dict[str, ValueGenerator] = {
        "text": identifier if field.key else word,
        "integer": (lambda x: x) if field.key else range_generator(0, 1000, 1),
        "money": range_generator(0, 100_000, 100),
        "number": range_generator(0, 1000, 1),
        "date": date_generator(date(2020, 1, 1), date(2023, 12, 31)),
    }
    generator = spec.makers.get(field.name, default_generators[field.kind])
    return generator(number).cast(field.sql_type).alias(field.name)
