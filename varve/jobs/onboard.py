"""Infer a draft entity definition for a new source from a sample file."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from varve.entities import Entity, Field, is_reserved
from varve.errors import UnusablePath
from varve.operators.files import infer_types
from varve.sources.landing import LandedFile
from varve.sources.location import Location


def infer_entity(
    spark: SparkSession, name: str, file: str, key: Sequence[str] = ()
) -> Entity:
    """Build an entity definition from a file's header, inferring column types from its values.

    The schema is inferred once, here, and then reused. Inferring it for each load would cause schema
    drift: a phone number would lose its leading zeros on a day when all values are digits only.

    Args:
        file: a CSV file with a header, or a folder of such part files.
        key: the header names of the key columns; defaults to the first column.
    """
    location = Location(spark, file)
    if not location.exists():
        raise UnusablePath(f"{file} does not exist")
    sample_file = LandedFile.at(location, date.min)
    types_df = infer_types(sample_file.lines(), [len(sample_file.header)])
    types_by_position = dict(types_df.select("column_no", "inferred_type").collect())
    fields: dict[str, Field] = {}
    for header_name in dict.fromkeys(sample_file.header):
        inferred_type = types_by_position.get(
            sample_file.header.index(header_name) + 1, "string"
        )
        column = _make_unique_identifier(header_name, taken=set(fields))
        fields[column] = Field(
            column,
            "text" if inferred_type == "string" else inferred_type,
            key=header_name in (key or sample_file.header[:1]),
            repeatable=sample_file.header.count(header_name) > 1,
            source_name=None if column == header_name else header_name,
        )
    return Entity(name, tuple(fields.values()), file_pattern=sample_file.file_name)


def _make_unique_identifier(header_name: str, taken: set[str]) -> str:
    name = re.sub("[^a-z0-9]+", "_", header_name.lower()).strip("_")
    while not name[:1].isalpha() or name in taken or is_reserved(name):
        name = f"source_{name}"
    return name
