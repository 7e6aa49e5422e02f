"""Landing zone where an application delivers one complete CSV file per entity and day.

Deliveries are stored at ``delivery=<number>/ds=<day>/<file name>``. Numbers increase in arrival
order, so the same file name can be reused every day and a day can be redelivered. A load too large
for a single writer can be delivered as a directory of part files with the same header.

A producer that does not track delivery numbers or days can instead write to the fixed path
``entity=<name>/<file name>``. The run that ingests the file then supplies the day.
"""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    count,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from varve.days import parse_day
from varve.entities import Entity
from varve.sources.frames import from_records
from varve.sources.location import FreshFolder, Location

log = logging.getLogger(__name__)

# Optional first column holding producer-assigned line numbers. When present, it defines the line
# order across all part files. These files use CRLF as the only line separator, so a recorded line
# can be replayed even if it contains a CR or an LF.
LINE_ID_COLUMN = "_line_id"

CRLF = "\r\n"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33
_SPLIT_BITS = 29

_LISTING_SCHEMA = {
    "path": "string",
    "part_no": "bigint",
    "bytes_before": "bigint",
    "file_id": "bigint",
    "ds": "date",
    "header": "array<string>",
}


@dataclass(frozen=True)
class Delivery:
    """Metadata for a delivered file, including its arrival sequence number and the day it covers."""

    file_id: int
    file_name: str
    ds: date
    header: tuple[str, ...]


class DeliverySource(Protocol):
    """Interface the ingest jobs use to list, read and archive deliveries."""

    def deliveries(self, entity: Entity | None = None) -> list[Delivery]:
        """List pending files in arrival order, optionally filtered by the entity's file pattern."""

    def lines(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read the data lines as ``line_id``, ``line``, ``file_id``, ``ds`` and ``header``."""

    def archive(self, delivery: Delivery, outcome: str) -> None:
        """Archive a processed file so that it is no longer pending."""


@dataclass(frozen=True)
class LandedFile(Delivery):
    """A delivery in storage. It is ``numbered`` if its first column is ``LINE_ID_COLUMN``.

    If ``line_end`` is None, lines may end in any mix of LF, CRLF and CR.
    """

    location: Location
    line_end: str | None
    numbered: bool

    @classmethod
    def at(cls, location: Location, day: date, file_id: int = 0) -> LandedFile:
        """Build from the header of a CSV file or directory of parts. Unterminated headers are ignored."""
        header_line = next(
            filter(None, (part.first_line() for part in _list_parts(location))), ""
        )
        columns = tuple(header_line.split(",")) if header_line else ()
        if columns[:1] == (LINE_ID_COLUMN,):
            return cls(
                file_id, location.name, day, columns[1:], location, CRLF, numbered=True
            )
        return cls(file_id, location.name, day, columns, location, None, numbered=False)

    def lines(self) -> DataFrame:
        return read_landed_files([self])


def read_landed_files(files: Sequence[LandedFile]) -> DataFrame:
    """Read the data lines, skipping headers. Files of one format share a scan; large files are split.

    Line IDs increase within a file, and across its parts in file name order.
    """
    by_format = defaultdict(list)
    for file in files:
        by_format[file.line_end, file.numbered].append(file)
    return reduce(
        DataFrame.unionByName,
        [_scan_files(group, *fmt) for fmt, group in by_format.items()],
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per ``file_id``. Expects unnumbered files with all of their lines.

    IDs are contiguous within a split, so only a cumulative sum of the split row counts is needed.
    """
    lines = lines.withColumn("_split", shiftright("line_id", _ROW_BITS))
    splits = lines.groupBy("file_id", "_split").agg(
        F.max("line_id").alias("_last"), count("*").alias("_n")
    )
    running_count = F.sum("_n").over(Window.partitionBy("file_id").orderBy("_split"))
    offsets = splits.select(
        "file_id", "_split", (running_count - col("_last")).alias("_shift")
    )
    numbered = lines.join(offsets, ["file_id", "_split"]).withColumn(
        "line_no", expr("line_id + _shift")
    )
    return numbered.drop("_split", "_shift")


def _scan_files(
    files: Sequence[LandedFile], line_end: str | None, numbered: bool
) -> DataFrame:
    spark = files[0].location.spark
    listing, n_bytes = [], 0
    for file in files:
        for part in _list_parts(file.location):
            part_info = {
                "path": part.scanned_path(),
                "part_no": len(listing),
                "bytes_before": n_bytes,
            }
            listing.append(
                {
                    **part_info,
                    "file_id": file.file_id,
                    "ds": file.ds,
                    "header": file.header,
                }
            )
            n_bytes += part.n_bytes()
    raw = spark.read.text(
        [file.location.uri for file in files], lineSep=line_end
    ).selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        f"monotonically_increasing_id() % {1 << _ROW_BITS} AS row_no",
    )
    # Safe to broadcast: one row per file is no larger than the listing Spark ships with its tasks.
    joined = raw.join(
        broadcast(from_records(spark, listing, _LISTING_SCHEMA)), "path", "left"
    ).withColumn(
        "file_id",
        expr(
            "coalesce(file_id, raise_error(path || ' appeared while its delivery was read'))"
        ),
    )
    if numbered:
        data_lines = joined.filter(~col("line").startswith(LINE_ID_COLUMN)).withColumns(
            {
                "line_id": expr("CAST(substring_index(line, ',', 1) AS bigint)"),
                "line": expr("substr(line, instr(line, ',') + 1)"),
            }
        )
    else:
        # Spark assigns splits to partitions by size, so use the global byte offset to restore their order.
        split_no = f"((bytes_before + split_start) DIV {(n_bytes >> _SPLIT_BITS) + 1} + part_no)"
        indexed = joined.withColumn(
            "line_id", expr(f"shiftleft({split_no}, {_ROW_BITS}) + row_no")
        )
        data_lines = (
            indexed.filter("line_id > 0")
            if len(listing) == 1
            else _drop_headers(indexed)
        )
    return data_lines.select("line_id", "line", "file_id", "ds", "header")


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first header line of each part file. Later occurrences are kept as data."""
    is_header = make_valid_utf8("line") == array_join("header", ",")
    occurrence = row_number().over(Window.partitionBy("path").orderBy("line_id"))
    repeated_headers = (
        lines.filter(is_header)
        .withColumn("nth", occurrence)
        .filter("nth > 1")
        .drop("nth")
    )
    return lines.filter(~is_header.eqNullSafe(True)).unionByName(repeated_headers)


def _list_parts(location: Location) -> list[Location]:
    return location.children() if location.is_folder() else [location]


class LandingZone:
    """Pending files for one application. Processed files are moved to ``archive``."""

    def __init__(self, inbox: Location, archive: Location):
        self.inbox = inbox
        self._archive = archive

    def deliveries(self, entity: Entity | None = None) -> list[LandedFile]:
        pending_files = [
            file
            for delivery_id, folder in self.inbox.partitions("delivery").items()
            for file in _list_delivery_files(delivery_id, folder)
            if entity is None or entity.owns(file.file_name)
        ]
        return sorted(pending_files, key=lambda file: file.file_id)

    def fixed_folder(self, entity: Entity) -> Location:
        """Return the directory where producers can deliver the entity's file without specifying a day."""
        return self.inbox / f"entity={entity.name}"

    def at_fixed_path(self, entity: Entity, day: date) -> list[LandedFile]:
        """List the entity's files in its ``fixed_folder`` as deliveries for ``day``."""
        files = [
            file
            for file in self.fixed_folder(entity).children()
            if entity.owns(file.name)
        ]
        return [LandedFile.at(file, day, time.time_ns()) for file in files]

    def lines(self, deliveries: Sequence[LandedFile]) -> DataFrame:
        return read_landed_files(deliveries)

    def archive(self, delivery: LandedFile, outcome: str) -> None:
        name = f"delivery={delivery.file_id}"
        src_dir = self.inbox / name
        dst_dir = self._archive / f"outcome={outcome}" / name
        if (
            len(src_dir.children()) == len(delivery.location.parent.children()) == 1
            and not dst_dir.exists()
        ):
            src_dir.move_to(dst_dir)
        else:
            delivery.location.move_to(
                dst_dir / f"ds={delivery.ds}" / delivery.file_name
            )
        log.info("archived %s as %s", delivery.location, outcome)

    def new_upload(self) -> FreshFolder:
        """Create a staging directory next to the inbox for writing files before they are delivered."""
        return FreshFolder(self.inbox.parent, "upload")

    def drop(
        self, upload: Location, file_name: str, day: date, file_id: int | None = None
    ) -> None:
        """Atomically move a completed upload into the inbox, so readers never see a partial file."""
        delivery_id = time.time_ns() if file_id is None else file_id
        upload.move_to(self.inbox / f"delivery={delivery_id}" / f"ds={day}" / file_name)


def _list_delivery_files(delivery_id: str, folder: Location) -> list[LandedFile]:
    try:
        return [
            LandedFile.at(file, parse_day(day), int(delivery_id))
            for day, day_folder in folder.partitions("ds").items()
            for file in day_folder.children()
        ]
    except ValueError as error:
        log.warning("ignoring %s: %s", folder, error)
        return []


def write_csv(records: DataFrame, header: Sequence[str], target: Location) -> None:
    """Write the ``line`` column to a new directory of UTF-8 part files, each starting with the header."""
    header_line = ",".join(header) + CRLF
    is_partition_start = monotonically_increasing_id() % (1 << _ROW_BITS) == 0
    lines = records.select(
        concat(when(is_partition_start, header_line).otherwise(""), "line")
    )
    lines.write.option("maxRecordsPerFile", 0).text(target.uri, lineSep=CRLF)
    if not any(part.first_line() for part in target.children()):
        (target / "header.csv").create(header_line)
