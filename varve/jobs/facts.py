"""Fact tables enriched with point-in-time entity versions and restated when silver changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from varve.days import parse_day
from varve.entities import Entity
from varve.errors import UnknownVersion
from varve.functions.calendar import day_literal
from varve.operators.facts import (
    matched_values,
    find_restatements,
    version_columns,
    with_versions,
)
from varve.operators.skew import one_per
from varve.sources.lake import Lake
from varve.sources.scratch import materialize
from varve.sources.versioned import Version


@dataclass(frozen=True)
class FactDefinition:
    """Defines a type of dated fact that references an entity.

    Attributes:
        key: the columns that identify a fact. Rows with the same key are duplicates.
        id_columns: the foreign key columns that reference the entity.
    """

    name: str
    entity: Entity
    key: Sequence[str]
    id_columns: Sequence[str]
    day_column: str

    def with_versions(self, facts_df: DataFrame, history_df: DataFrame) -> DataFrame:
        return with_versions(
            facts_df, history_df, self.entity, self.id_columns, self.day_column
        )


class FactTable:
    """Stores facts together with the entity version in effect on each fact's day.

    Facts often arrive before the load that covers their day, and are then stored with a stale version.
    Each commit records which files silver contained. A restatement finds the earliest day that has
    changed since, repeats the lookup for facts from that day on, and writes those that differ as a patch.
    """

    def __init__(self, lake: Lake, facts: FactDefinition):
        self._facts = facts
        self._silver = lake.silver(facts.entity)
        self._store = lake.store(f"{facts.name}_facts")
        self._newest = partial(one_per, key=facts.key, highest=["_revision"])

    def add(self, facts_df: DataFrame) -> None:
        """Upsert facts by key, enriched with the entity versions currently in silver."""
        parent = self._store.latest()
        # Keep the parent's signatures: existing facts do not reflect silver changes since the last restatement.
        signatures = parent.note["silver"] if parent else self._stamps()
        self._commit(
            parent, self._facts.with_versions(facts_df, self._silver.read()), signatures
        )

    def read(self) -> DataFrame:
        return self._store.read_upserted(
            self._latest().tables["facts"], self._newest
        ).drop("_revision")

    def restate(self) -> DataFrame:
        """Update the stored facts to match a fresh lookup. Writes nothing if silver is unchanged.

        Returns the result of ``find_restatements``: the facts whose values changed, with their ``old``
        and ``new`` values.
        """
        parent = self._latest()
        signatures = self._stamps()
        entity = self._facts.entity
        changed_days = [
            parse_day(day)
            for day, _ in signatures.items() ^ parent.note["silver"].items()
        ]
        since = day_literal(min(changed_days, default=date.max))
        # Recheck unmatched facts too: whether an ID is known also depends on days after the fact's day.
        is_affected = (col(self._facts.day_column) >= since) | col("status").isin(
            "unknown", "too_early"
        )

        stored_df = self.read()
        lookup_columns = version_columns(entity)
        affected_df = stored_df.filter(
            is_affected & lit(bool(changed_days))
        ).withColumns(
            {"old": matched_values(entity), "_before": struct(*lookup_columns)}
        )
        refreshed_df = self._facts.with_versions(
            affected_df.drop(*lookup_columns), self._silver.read()
        )
        changed_df = materialize(
            refreshed_df.filter(col("_before") != struct(*lookup_columns)).drop(
                "_before"
            )
        )
        if changed_days:
            self._commit(parent, changed_df.select(*stored_df.columns), signatures)
        return find_restatements(
            changed_df.withColumn("new", matched_values(entity)).drop(*lookup_columns),
            entity,
        )

    def _commit(
        self, parent: Version | None, facts_df: DataFrame, signatures: dict[str, str]
    ) -> None:
        patch_df = facts_df.withColumn(
            "_revision", lit(parent.number + 1 if parent else 1)
        )
        parts = self._store.stage_upsert(
            parent.tables["facts"] if parent else [], patch_df, self._newest
        )
        self._store.commit(parent, {"facts": parts}, silver=signatures)
        self._store.discard_superseded()

    def _latest(self) -> Version:
        if latest := self._store.latest():
            return latest
        raise UnknownVersion(f"no {self._facts.name} have been stored")

    def _stamps(self) -> dict[str, str]:
        return {str(day): signature for day, signature in self._silver.stamps().items()}
