"""Merge all pending bronze loads into silver. An interrupted run can be safely resumed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict
from datetime import date

from varve.concurrency import map_concurrently, run_concurrently
from varve.entities import Entity
from varve.jobs.holds import get_held_days
from varve.jobs.merge import merge_day_with_counts
from varve.sources.lake import Lake

log = logging.getLogger(__name__)

# Called after a day is written but before it is marked as finished. Raising aborts the run.
LoadCheck = Callable[[Entity, date], None]


def catch_up_all(
    lake: Lake,
    entities: Iterable[Entity | str] | None = None,
    inspect: LoadCheck | None = None,
    *,
    guard: bool = False,
) -> None:
    """Catch up several entities concurrently. Defaults to all registered entities."""
    selected_entities = lake.entities(entities)
    map_concurrently(
        lake.spark,
        lambda entity: catch_up(lake, entity, inspect, guard=guard),
        selected_entities,
    )


def catch_up(
    lake: Lake,
    entity: Entity | str,
    inspect: LoadCheck | None = None,
    *,
    guard: bool = False,
) -> list[date]:
    """Merge the pending days in strict date order and return the days that were merged.

    The ledger marks a day as started before writing to silver and as finished afterwards. The next
    run retries unfinished days and skips finished ones.

    Args:
        guard: hold back any load that deletes more than 20% of the keys and continue with the next.
    """
    entity = lake.entity(entity)
    ledger, merged_days = lake.ledger(entity), []
    for day in get_pending_days(lake, entity):
        ledger.start(day)
        if counts := merge_day_with_counts(lake, entity, day, guard=guard):
            if inspect:
                inspect(entity, day)
            ledger.finish(day, asdict(counts))
            log.info("merged %s for %s: %s", entity.name, day, counts)
            merged_days.append(day)
    return merged_days


def get_pending_days(lake: Lake, entity: Entity) -> list[date]:
    """Return the bronze days after the last completed silver day, excluding held-back loads."""
    bronze_days, completed = run_concurrently(
        lake.spark, lake.bronze(entity).days, lambda: get_completed_days(lake, entity)
    )
    candidates = set(bronze_days) - completed
    candidates -= get_held_days(lake, entity, candidates)
    pending = {day for day in candidates if not completed or day > max(completed)}
    for day in sorted(candidates - pending):
        log.warning(
            "refusing the %s load of %s: silver holds later days", entity.name, day
        )
    return sorted(pending)


def get_completed_days(lake: Lake, entity: Entity) -> set[date]:
    """Return the silver days that are not marked as unfinished in the ledger."""
    return set(lake.silver(entity).days()) - lake.ledger(entity).unfinished_days()
