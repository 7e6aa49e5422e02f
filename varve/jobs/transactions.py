"""Atomically commit a day's silver changes for all entities and its gold report as one version.

Plain daily partitions become visible one at a time, so a reader could see today's employees with
yesterday's departments. Pinning a version gives the reader snapshot isolation for as long as needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from varve.concurrency import map_concurrently, run_concurrently
from varve.days import Day, parse_day
from varve.entities import Entity
from varve.errors import OutOfOrderLoad
from varve.jobs.comparison import compared
from varve.jobs.holds import MAX_MISSING_RATIO, get_held_days, hold_back
from varve.jobs.reports import ENTITIES, report_from
from varve.operators.state import get_state_defining_rows, get_state_as_of
from varve.sources.frames import conform_to_schema
from varve.sources.lake import Lake
from varve.sources.stamps import with_row_hash
from varve.sources.versioned import MAX_PATCHES, Tables, Version, VersionedStore


@dataclass(frozen=True)
class EntityProgress:
    """An entity's merge progress as of a version.

    Attributes:
        reached: the last merged day as a string; empty if nothing has been merged.
        n_live: the number of live keys after that day.
    """

    reached: str
    n_live: int


StagedEntity = tuple[Tables, EntityProgress]


class PinnedVersion:
    """A snapshot of silver and gold at one version. Immutable except for PII erasure."""

    def __init__(self, store: VersionedStore, version: Version):
        self._store = store
        self.version = version
        self.action: str = version.note["action"]
        self.progress = {
            entity: EntityProgress(**version.note["progress"][entity.name])
            for entity in ENTITIES
        }

    @property
    def day(self) -> date | None:
        """The latest merged day across all entities."""
        latest_day = max(progress.reached for progress in self.progress.values())
        return parse_day(latest_day) if latest_day else None

    def history(self, entity: Entity) -> DataFrame:
        return self._store.read(self.version.tables[_history_table_name(entity)])

    def state(self, entity: Entity) -> DataFrame:
        return get_state_as_of(
            self._store.read(self.version.tables[entity.name]), entity
        )

    def report(self) -> DataFrame:
        return self._store.read(self.version.tables["report"])


class TransactionalLake:
    """Versioned silver and gold tables. The first version is copied lazily from the unversioned silver tables.

    A commit writes only the day's changes and the report; all older parts are shared with earlier
    versions. An entity's state is a base part plus recent daily deltas, which are compacted periodically.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._store = lake.store("transactional_silver")

    def pin(self, number: int | None = None) -> PinnedVersion:
        """Pin a version for reading; defaults to the latest."""
        version = (
            self._store.latest() if number is None else self._store.version(number)
        )
        return PinnedVersion(self._store, version) if version else self._open()

    def versions(self) -> list[PinnedVersion]:
        return [
            PinnedVersion(self._store, version) for version in self._store.versions()
        ]

    def holds(self, entity: Entity) -> bool:
        """Return whether a latest version exists and contains the entity's history."""
        latest = self._store.latest()
        return latest is not None and _history_table_name(entity) in latest.tables

    def pending(self) -> dict[date, list[Entity]]:
        """Map each pending day, in ascending order, to the entities with a new load that is not on hold."""
        progress = self.pin().progress

        def get_pending_days(entity: Entity) -> set[date]:
            days = {
                day
                for day in self._lake.bronze(entity).days()
                if str(day) > progress[entity].reached
            }
            return days - get_held_days(self._lake, entity, days)

        days = dict(
            zip(
                ENTITIES, map_concurrently(self._lake.spark, get_pending_days, ENTITIES)
            )
        )
        return {
            day: [e for e in ENTITIES if day in days[e]]
            for day in sorted(set().union(*days.values()))
        }

    def commit_pending(self, max_deleted: Fraction = MAX_MISSING_RATIO) -> None:
        """Commit every pending day."""
        for day, entities in self.pending().items():
            self.commit_day(day, entities, max_deleted)

    def commit_day(
        self,
        day: Day,
        entities: Sequence[Entity],
        max_deleted: Fraction = MAX_MISSING_RATIO,
    ) -> PinnedVersion:
        """Atomically merge the entities' bronze loads for a day and rebuild the report.

        A load whose ratio of deleted keys exceeds ``max_deleted`` is put on hold before anything is
        published, and is treated as never delivered. If no loads remain, no version is created.
        """
        day, parent = parse_day(day), self.pin()
        if any(str(day) <= parent.progress[entity].reached for entity in entities):
            raise OutOfOrderLoad(
                f"version {parent.version.number} already covers {day}"
            )
        staged = map_concurrently(
            self._lake.spark,
            lambda entity: self._stage_day(parent, entity, day, max_deleted),
            entities,
        )
        accepted = {
            entity: result for entity, result in zip(entities, staged) if result
        }
        return self._commit(parent, "merge", accepted) if accepted else parent

    def roll_back(self, number: int) -> PinnedVersion:
        """Restore an earlier version as a new commit. No data is written or deleted."""
        target = self._store.version(number)
        metadata = {**target.note, "action": "rollback"}
        return PinnedVersion(
            self._store,
            self._store.commit(self._store.latest(), target.tables, **metadata),
        )

    def _open(self) -> PinnedVersion:
        staged = map_concurrently(self._lake.spark, self._stage_plain_silver, ENTITIES)
        return self._commit(None, "open", dict(zip(ENTITIES, staged)))

    def _stage_plain_silver(self, entity: Entity) -> StagedEntity:
        silver = self._lake.silver(entity)
        history_parts = [self._store.stage(silver.read())]
        state_parts = [
            self._store.stage(
                get_state_defining_rows(self._store.read(history_parts), entity)
            )
        ]
        progress = EntityProgress(
            str(silver.last_day() or ""),
            get_state_as_of(self._store.read(state_parts), entity).count(),
        )
        return {
            entity.name: state_parts,
            _history_table_name(entity): history_parts,
        }, progress

    def _stage_day(
        self, parent: PinnedVersion, entity: Entity, day: date, max_deleted: Fraction
    ) -> StagedEntity | None:
        lake, tables = self._lake, parent.version.tables
        load = lake.bronze(entity).read_days([day])
        quarantine = lake.quarantined_rows(entity)
        with compared(
            self._store.read(tables[entity.name]), load, entity, day
        ) as comparison:
            counts = comparison.counts()
            if counts.deletes_more_than(max_deleted):
                hold_back(lake, entity, day, counts.n_deleted)
                return None
            changes_df = conform_to_schema(
                with_row_hash(comparison.changed, entity), lake.silver(entity).schema
            )
            part, _ = run_concurrently(
                lake.spark,
                lambda: self._store.stage(changes_df),
                lambda: quarantine.replace_days(
                    comparison.set_aside, [day], rebalance=False
                ),
            )

        state_parts = [*tables[entity.name], part]
        history_parts = [*tables[_history_table_name(entity)], part]
        if len(state_parts[1:]) > MAX_PATCHES:
            state_parts = [
                self._store.stage(
                    get_state_defining_rows(self._store.read(state_parts), entity)
                )
            ]
        progress = EntityProgress(
            str(day), counts.n_added + counts.n_modified + counts.n_unchanged
        )
        return {
            entity.name: state_parts,
            _history_table_name(entity): history_parts,
        }, progress

    def _commit(
        self,
        parent: PinnedVersion | None,
        action: str,
        staged: Mapping[Entity, StagedEntity],
    ) -> PinnedVersion:
        """Rebuild the report and commit it with the staged entities' tables on top of ``parent``."""
        tables, progress = (
            (dict(parent.version.tables), dict(parent.progress)) if parent else ({}, {})
        )
        for entity, (entity_tables, entity_progress) in staged.items():
            tables |= entity_tables
            progress[entity] = entity_progress
        report = report_from(
            self._store.read(tables[entity.name]) for entity in ENTITIES
        )
        tables["report"] = [self._store.stage(report)]
        metadata = {
            "action": action,
            "progress": {entity.name: asdict(p) for entity, p in progress.items()},
        }
        return PinnedVersion(
            self._store,
            self._store.commit(parent and parent.version, tables, **metadata),
        )


def _history_table_name(entity: Entity) -> str:
    return f"{entity.name}_history"
