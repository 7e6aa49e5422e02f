"""Persistent log of runs and of which days were started, finished or held back."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from varve.days import parse_day
from varve.sources.frames import Schema, to_ddl, create_empty_df
from varve.sources.location import Location

SCHEMA = {
    "ds": "date",
    "n_added": "bigint",
    "n_modified": "bigint",
    "n_deleted": "bigint",
    "n_unchanged": "bigint",
}
RUN_SCHEMA = {
    "run_no": "bigint",
    "ds": "date",
    "outcome": "string",
    **dict.fromkeys(
        ["n_valid", "n_invalid", "n_added", "n_modified", "n_deleted"], "bigint"
    ),
}


class Ledger:
    """Append-only log of each day's processing events, stored as one small immutable file per event."""

    def __init__(self, location: Location):
        self._started = location / "started"
        self._finished = location / "finished"
        self._holds = location / "holds"
        self._runs = location / "runs"

    def start(self, day: date) -> None:
        marker = self._started / str(day)
        if not marker.exists():
            marker.create("")

    def finish(self, day: date, counts: Mapping[str, int]) -> None:
        (self._finished / str(day)).create(json.dumps({"ds": str(day), **counts}))

    def unfinished_days(self) -> set[date]:
        """Return the days that were started but not finished. Their silver data may be incomplete."""
        started, finished = (
            {parse_day(file.name) for file in folder.children()}
            for folder in (self._started, self._finished)
        )
        return started - finished

    def hold_back(self, day: date, signature: str) -> None:
        """Record that the day's load, identified by ``signature``, was rejected."""
        _append_record(self._holds / str(day), signature)

    def release(self, day: date) -> None:
        if (self._holds / str(day)).exists():
            _append_record(self._holds / str(day), "")

    def holds(self) -> dict[date, str]:
        """Return the signature of the latest held load for each day, excluding released holds."""
        latest = {
            parse_day(day.name): file
            for day in self._holds.children()
            for file in day.children()
        }
        return {
            day: signature for day, file in latest.items() if (signature := file.text())
        }

    def record_run(self, day: date, outcome: str, counts: Mapping[str, int]) -> None:
        record = {
            "run_no": len(self._runs.children()) + 1,
            "ds": str(day),
            "outcome": outcome,
            **counts,
        }
        _append_record(self._runs, json.dumps(record))

    def read(self) -> DataFrame:
        """Read the change counts for days completed by catch-up runs."""
        return _read_records(self._finished, SCHEMA)

    def runs(self) -> DataFrame:
        """Read the run history for fixed-path files, numbered from 1. Inapplicable counts are null."""
        return _read_records(self._runs, RUN_SCHEMA)


def _append_record(folder: Location, text: str) -> None:
    (folder / f"{len(folder.children()) + 1:08d}").create(text)


def _read_records(folder: Location, schema: Schema) -> DataFrame:
    if not folder.exists():
        return create_empty_df(folder.spark, schema)
    return folder.spark.read.schema(to_ddl(schema)).json(folder.uri)
