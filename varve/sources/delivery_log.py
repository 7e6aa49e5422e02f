"""Deliveries that were recorded in two tables: one row per file, and one row per line."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws, size

from varve.entities import Entity
from varve.functions.records import header_names
from varve.sources.landing import CRLF, LINE_ID_COLUMN, Delivery, LandingZone


class DeliveryLog:
    """A source of deliveries that jobs read in place, or have replayed into a landing zone.

    Args:
        files: ``file_id``, ``file_name``, ``ds``, ``arrived_at`` and ``header_line``.
        lines: ``line_id``, ``file_id`` and ``line``.
    """

    def __init__(self, files: DataFrame, lines: DataFrame):
        self.files = files.withColumn("header", header_names("header_line"))
        self._lines = lines
        self._archived: set[Delivery] = set()

    def deliveries(self, entity: Entity | None = None) -> list[Delivery]:
        waiting = [
            delivery for delivery in self._listing if delivery not in self._archived
        ]
        return [d for d in waiting if entity is None or entity.owns(d.file_name)]

    def widths(self) -> set[int]:
        """The numbers of names that the files' headers have."""
        return set(self.files.agg(collect_set(size("header"))).first()[0])

    def lines(self, deliveries: Sequence[Delivery] | None = None) -> DataFrame:
        """The lines of some deliveries, or of all. A line of an unlisted file belongs to none."""
        chosen = self._lines if deliveries is None else self._lines_of(deliveries)
        return chosen.join(self.files.select("file_id", "ds", "header"), "file_id")

    def archive(self, delivery: Delivery, outcome: str) -> None:
        self._archived.add(delivery)

    def replay(self, zone: LandingZone, deliveries: Sequence[Delivery]) -> None:
        """Drop deliveries into a landing zone as CSV files, in the order given.

        One job without a shuffle writes the parts of all files. The lines keep their numbers.
        """
        upload = zone.new_upload()
        numbered = self._lines_of(deliveries).select(
            "file_id", concat_ws(",", "line_id", "line")
        )
        numbered.write.mode("append").partitionBy("file_id").text(
            upload.uri, lineSep=CRLF
        )
        for delivery in deliveries:
            parts = upload / f"file_id={delivery.file_id}"
            (parts / "header.csv").create(
                ",".join((LINE_ID_COLUMN, *delivery.header)) + CRLF
            )
            zone.drop(
                parts,
                _safe_path_segment(delivery.file_name),
                delivery.ds,
                delivery.file_id,
            )
        upload.remove()

    def _lines_of(self, deliveries: Sequence[Delivery]) -> DataFrame:
        return self._lines.filter(col("file_id").isin([d.file_id for d in deliveries]))

    @cached_property
    def _listing(self) -> list[Delivery]:
        """One entry per file, like a directory listing. The lines stay on the cluster."""
        files = self.files.select("file_id", "file_name", "ds", "header").collect()
        listing = [
            Delivery(f.file_id, f.file_name, f.ds, tuple(f.header)) for f in files
        ]
        return sorted(listing, key=lambda delivery: delivery.file_id)


def _safe_path_segment(file_name: str) -> str:
    """A recorded name is data, so it must not be able to point outside its delivery's folder."""
    escaped = "".join(
        quote(char, safe="") if char in "/:\0" else char for char in file_name
    )
    return escaped if escaped.strip(".") else "unnamed"
