"""Reconstruct a past day's full load from the history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from varve.days import Day, parse_day
from varve.entities import Entity
from varve.errors import RejectedFile, UnusablePath
from varve.functions.records import format_record
from varve.operators.lines import EntityLines
from varve.operators.state import get_state_as_of
from varve.sources.lake import Lake
from varve.sources.landing import CRLF, LandedFile, write_csv
from varve.sources.location import Location
from varve.sources.scratch import materialize


def export_day(lake: Lake, entity: Entity | str, day: Day, target: str) -> DataFrame:
    """Write the state as of ``day`` as CSV part files to the folder ``target``, which must not exist.

    Lines end in CRLF. The export is read back for validation, and ``RejectedFile`` is raised if any
    line does not match the entity's schema. Returns each key with its ``line``.
    """
    day = parse_day(day)
    entity = lake.entity(entity).on(day)
    folder = Location(lake.spark, target)
    if folder.exists():
        raise UnusablePath(f"{target} already exists")
    state_df = get_state_as_of(lake.silver(entity).read_for_state(day), entity)
    records_df = materialize(
        state_df.select(*entity.key, format_record(entity.columns).alias("line"))
    )
    write_csv(records_df, entity.header_names, folder)

    exported_file = replace(LandedFile.at(folder, day), line_end=CRLF)
    exported_lines = EntityLines(
        exported_file.lines(), {exported_file.file_id: exported_file.header}, entity
    )
    if n_invalid := exported_lines.invalid_lines().count():
        raise RejectedFile(
            f"{n_invalid} lines in {target} do not read back as {entity.name}"
        )
    return records_df
