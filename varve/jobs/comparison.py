"""Diff a daily load against the previous state in two scans, regardless of load size.

The first scan reads keys and row fingerprints to find the affected keys. The second materializes their
full rows in scratch storage, from which the changes, quarantined rows and counts are all derived.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from varve.entities import Entity
from varve.operators import delta, keys
from varve.operators.state import key_not_null_condition
from varve.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class ChangeCounts:
    """The number of keys that a load adds, modifies, deletes and leaves unchanged."""

    n_added: int
    n_modified: int
    n_deleted: int
    n_unchanged: int

    def deletes_more_than(self, ratio: Fraction) -> bool:
        return self.n_deleted > ratio * (
            self.n_deleted + self.n_modified + self.n_unchanged
        )


@dataclass(frozen=True)
class LoadDiff:
    """The result of diffing a load against the previous state.

    Attributes:
        changed: the rows to write to silver.
        set_aside: the rejected rows to quarantine.
        n_keys: partial counts that sum to the number of keys in the load.
    """

    changed: DataFrame
    set_aside: DataFrame
    n_keys: DataFrame

    def counts(self) -> ChangeCounts:
        """Count the changes from the rows, since task-reported metrics would double-count on retries."""
        change_kinds_df = self.changed.selectExpr("change_kind", "1L AS n")
        counts_df = change_kinds_df.union(self.n_keys.selectExpr("'loaded'", "n_keys"))
        totals = Counter(dict(counts_df.groupBy("change_kind").sum("n").collect()))
        n_modified = totals["modified"] + totals["widened"]
        return ChangeCounts(
            totals["added"],
            n_modified,
            totals["deleted"],
            totals["loaded"] - totals["added"] - n_modified,
        )


@contextmanager
def compared(
    history: DataFrame | None, load: DataFrame, entity: Entity, day: date
) -> Iterator[LoadDiff]:
    """Yield the diff between the load's last row per key and the state derived from ``history``.

    If there is no history, every key is treated as added.
    """
    with ScratchFolder(load.sparkSession, "compared") as scratch:
        if history is None:
            duplicate_keys_df = scratch.keep(keys.find_duplicate_keys(load, entity))
            metadata_columns = {"change_kind": lit("added"), "ds_first": col("ds")}
            changed_df = keys.deduplicate_loads(
                load, duplicate_keys_df, entity
            ).withColumns(metadata_columns)
            violations_df, key_counts_df = keys.get_key_violation_rows(
                load, duplicate_keys_df, entity
            ), changed_df.selectExpr("1 AS n_keys")
        else:
            affected_keys_df = scratch.keep(
                delta.find_affected_keys(history, load, entity)
            )
            affected_df = scratch.keep(
                delta.get_affected_rows(history, load, entity, affected_keys_df)
            )
            changed_df, key_counts_df = delta.compute_daily_changes(
                affected_df, entity, day
            ), affected_keys_df.select("n_keys")
            raw_violations_df = affected_df.filter(
                f"_loaded AND (kept_row_id IS NOT NULL OR NOT {key_not_null_condition(entity)})"
            )
            violations_df = keys.collapse_exact_duplicates(raw_violations_df, entity)
        yield LoadDiff(changed_df, keys.get_rejected_rows(violations_df), key_counts_df)
