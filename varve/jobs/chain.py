"""Daily pipeline: landing zone to bronze to silver, then the gold report once its inputs are ready."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import date

from varve.concurrency import map_concurrently, run_concurrently
from varve.days import Day, parse_day, parse_range
from varve.entities import Entity
from varve.errors import RejectedFile
from varve.jobs import reports
from varve.jobs.ingest import ingest, get_latest_per_day, filter_valid_deliveries
from varve.jobs.merge import merge_checked_day, merge_day_with_counts
from varve.sources.lake import Lake
from varve.sources.landing import Delivery, DeliverySource

log = logging.getLogger(__name__)


def run_landed_days(
    lake: Lake,
    entities: Iterable[Entity | str] | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
    *,
    source: DeliverySource | None = None,
    report: bool = True,
    guard: bool = False,
) -> None:
    """Run the pipeline on the pending files in a date range, in date order.

    Args:
        entities: the entities to process. Defaults to all registered entities.
        source: the source of the pending files. Defaults to each entity's landing zone.
        report: also publish the gold report for each day that both of its input entities have reached.
        guard: hold back any load that deletes more than 20% of the keys and continue with the next.
    """
    first, last = parse_range(first_day, last_day)
    pipelines = []
    for entity in lake.entities(entities):
        entity_source = source or lake.landing(entity.application)
        pending = [d for d in entity_source.deliveries(entity) if first <= d.ds <= last]
        pipelines.append(
            EntityPipeline(
                lake,
                entity,
                entity_source,
                sorted(pending, key=lambda d: (d.ds, d.file_id)),
                guard,
            )
        )
    run_entity_pipelines(lake, pipelines, report=report)


def run_fixed_path(
    lake: Lake, entity: Entity | str, day: Day, *, guard: bool = False
) -> str | None:
    """Load the file at an entity's fixed landing path into silver for the given day, then archive it.

    Returns the outcome, which is recorded in the ledger with the run's counts: *merged*, or *refused*,
    *late* or *held_back* as defined in ``EntityPipeline``. Archiving is the last step, so a failed run
    can be retried. If there is no file, the run is a no-op and returns None.
    """
    entity, day = lake.entity(entity), parse_day(day)
    landing_zone = lake.landing(entity.application)
    deliveries = landing_zone.at_fixed_path(entity, day)
    if not deliveries:
        return None
    if len(deliveries) > 1:
        raise RejectedFile(
            f"{landing_zone.fixed_folder(entity)} holds {len(deliveries)} files for one day"
        )

    counts = {}
    if not filter_valid_deliveries(deliveries, entity):
        outcome = "refused"
    elif day < (lake.silver(entity).last_day() or day):
        outcome = "late"
    else:
        ingest(lake, entity.on(day), landing_zone, deliveries)
        change_counts, n_valid, n_invalid = run_concurrently(
            lake.spark,
            lambda: merge_day_with_counts(lake, entity, day, guard=guard),
            lake.bronze(entity).read_days([day]).count,
            lake.quarantined_lines(entity).read_days([day]).count,
        )
        outcome = "merged" if change_counts else "held_back"
        counts = {
            "n_valid": n_valid,
            "n_invalid": n_invalid,
            **(asdict(change_counts) if change_counts else {}),
        }
    lake.ledger(entity).record_run(day, outcome, counts)
    landing_zone.archive(deliveries[0], outcome)
    return outcome


def run_entity_pipelines(
    lake: Lake, pipelines: Sequence[EntityPipeline], *, report: bool
) -> None:
    """Run the pipelines concurrently so no entity blocks another, then optionally publish the report."""
    merged_days = map_concurrently(lake.spark, EntityPipeline.run, pipelines)
    if report:
        reports.publish_due_reports(
            lake,
            {
                pipeline.entity.name: days
                for pipeline, days in zip(pipelines, merged_days)
            },
        )


class EntityPipeline:
    """Loads one entity's pending files into silver.

    Files are classified in the order given. A file is *refused* if its header does not match, *late*
    if a later day is already in silver or was accepted before it, and *replaced* if its day is
    redelivered. The rest are *ingested*; a file for the latest silver day overwrites that day. With
    ``guard`` enabled, a file that would delete more than 20% of the keys is written to bronze only
    and marked *held_back*.
    """

    def __init__(
        self,
        lake: Lake,
        entity: Entity,
        source: DeliverySource,
        deliveries: Sequence[Delivery],
        guard: bool,
    ):
        self._lake = lake
        self.entity = entity
        self._source = source
        self._deliveries = deliveries
        self._guard = guard

    def run(self) -> list[date]:
        """Process the accepted files one day at a time and return the days that were merged.

        Each day starts only after the previous one succeeds, and its file is archived last. After a
        failure the file is still in the landing zone, so the next run resumes from that day.
        """
        merged_days = []
        for delivery in self._sort_out():
            log.info("carrying %s for %s into silver", delivery.file_name, delivery.ds)
            ingest(self._lake, self.entity.on(delivery.ds), self._source, [delivery])
            if merge_checked_day(
                self._lake, self.entity, delivery.ds, guard=self._guard
            ):
                merged_days.append(delivery.ds)
            self._source.archive(
                delivery, "ingested" if delivery.ds in merged_days else "held_back"
            )
        return merged_days

    def _sort_out(self) -> list[Delivery]:
        """Archive the refused, late and replaced files, and return the rest in date order."""
        valid = filter_valid_deliveries(self._deliveries, self.entity)
        latest_day = self._lake.silver(self.entity).last_day() or date.min
        on_time = []
        for delivery in valid:
            if delivery.ds >= latest_day:
                on_time.append(delivery)
                latest_day = delivery.ds
        accepted = get_latest_per_day(on_time)

        # Archive in reverse order: a file may be late only because of a preceding file, which must
        # still be present if the run is interrupted here and a retry reclassifies the remaining files.
        for delivery in reversed(self._deliveries):
            if delivery not in valid:
                self._source.archive(delivery, "refused")
            elif delivery not in on_time:
                self._source.archive(delivery, "late")
            elif delivery not in accepted:
                self._source.archive(delivery, "replaced")
        return accepted
