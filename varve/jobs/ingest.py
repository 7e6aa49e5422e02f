"""Ingest files from the landing zone into bronze."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from varve.concurrency import run_concurrently
from varve.days import Day, parse_day, parse_range
from varve.entities import Entity
from varve.errors import MissingLoad, RejectedFile
from varve.operators.lines import EntityLines
from varve.sources.frames import create_empty_df
from varve.sources.lake import Lake
from varve.sources.landing import Delivery, DeliverySource, LandedFile
from varve.sources.location import Location

log = logging.getLogger(__name__)


def ingest_day(
    lake: Lake,
    entity: Entity | str,
    day: Day,
    *,
    file: str | None = None,
    strict: bool = False,
) -> None:
    """Ingest a day's landed CSV file into its bronze partition.

    Args:
        file: read this file instead of the day's latest valid file in the landing zone.
        strict: reject the whole file if any line is invalid.
    """
    entity, day = lake.entity(entity), parse_day(day)
    landing_zone = lake.landing(entity.application)
    if file is None:
        deliveries = [
            delivery
            for delivery in landing_zone.deliveries(entity)
            if delivery.ds == day
        ]
    else:
        location = Location(lake.spark, file)
        deliveries = [LandedFile.at(location, day)] if location.exists() else []
    if not deliveries:
        raise MissingLoad(f"no {entity.name} file has landed for {day}")
    # If no file is valid, fall back to the last one so that the error explains why it was rejected.
    selected = (
        get_latest_per_day(filter_valid_deliveries(deliveries, entity))
        or deliveries[-1:]
    )
    ingest(lake, entity.on(day), landing_zone, selected, strict=strict)


def ingest_landed(
    lake: Lake,
    entity: Entity | str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> None:
    """Ingest the latest valid file for each day in a date range, in a single pass."""
    entity = lake.entity(entity)
    first, last = parse_range(first_day, last_day)
    landing_zone = lake.landing(entity.application)
    deliveries = [
        delivery
        for delivery in landing_zone.deliveries(entity)
        if first <= delivery.ds <= last
    ]
    ingest(
        lake,
        entity,
        landing_zone,
        get_latest_per_day(filter_valid_deliveries(deliveries, entity)),
    )


def ingest_in_arrival_order(
    lake: Lake, entity: Entity, source: DeliverySource
) -> list[Delivery]:
    """Ingest and return all valid deliveries, each overwriting the previous one for the same day.

    Days are independent, so the first delivery of every day goes in one batch, the second in the next,
    and so on.
    """
    deliveries = filter_valid_deliveries(source.deliveries(entity), entity)
    batches = defaultdict(list)
    counts_by_day = Counter()
    for delivery in deliveries:
        batches[counts_by_day[delivery.ds]].append(delivery)
        counts_by_day[delivery.ds] += 1
    for batch in batches.values():
        ingest(lake, entity, source, batch)
    return deliveries


def ingest(
    lake: Lake,
    entity: Entity,
    source: DeliverySource,
    deliveries: Sequence[Delivery],
    *,
    strict: bool = False,
) -> None:
    """Overwrite the deliveries' bronze partitions with their valid lines and quarantine the rest.

    Nothing is written if a header does not match the entity's schema or, in ``strict`` mode, if any
    line is invalid. A delivery with no valid lines leaves its partition empty.
    """
    for delivery in deliveries:
        if header_errors := entity.on(delivery.ds).header_faults(delivery.header):
            raise RejectedFile(
                f"{delivery.file_name} for {delivery.ds}: {', '.join(header_errors)}"
            )
    if not deliveries:
        return
    days = {delivery.ds for delivery in deliveries}
    with read_lines(source, deliveries, entity).matched_once() as lines:
        valid_df = lines.valid_rows().withColumnRenamed("line_id", "row_id")
        invalid_df = lines.invalid_lines()
        if strict and (bad_row := invalid_df.select("ds", "line_id", "reason").first()):
            raise RejectedFile(
                f"{entity.name} for {bad_row.ds}: line {bad_row.line_id} is invalid ({bad_row.reason})"
            )
        run_concurrently(
            lake.spark,
            lambda: lake.bronze(entity).replace_days(valid_df, days, rebalance=False),
            lambda: lake.quarantined_lines(entity).replace_days(invalid_df, days),
            lambda: write_undeclared_columns(lake, entity, source, deliveries),
        )


def write_undeclared_columns(
    lake: Lake, entity: Entity, source: DeliverySource, deliveries: Sequence[Delivery]
) -> None:
    """Write undeclared column values to a table alongside bronze. Files without any are not read."""
    table = lake.undeclared(entity)
    stale_days = {delivery.ds for delivery in deliveries}.intersection(table.days())
    extra_column_deliveries = [
        d for d in deliveries if not set(d.header) <= set(entity.header_names)
    ]
    if extra_column_deliveries:
        undeclared_df = read_lines(
            source, extra_column_deliveries, entity
        ).undeclared_values()
        table.replace_days(undeclared_df, stale_days, rebalance=False)
    elif stale_days:
        table.replace_days(create_empty_df(lake.spark, table.schema), stale_days)


def read_lines(
    source: DeliverySource, deliveries: Sequence[Delivery], entity: Entity
) -> EntityLines:
    """Read the lines of the given deliveries for validation."""
    return EntityLines(
        source.lines(deliveries), {d.file_id: d.header for d in deliveries}, entity
    )


def filter_valid_deliveries(
    deliveries: Iterable[Delivery], entity: Entity
) -> list[Delivery]:
    """Return the deliveries whose header matches the entity's schema."""
    accepted = []
    for delivery in deliveries:
        if header_errors := entity.on(delivery.ds).header_faults(delivery.header):
            log.warning(
                "refusing delivery %d for %s: %s",
                delivery.file_id,
                delivery.ds,
                header_errors,
            )
        else:
            accepted.append(delivery)
    return accepted


def get_latest_per_day(deliveries: Iterable[Delivery]) -> list[Delivery]:
    """Return the latest delivery for each day, sorted by day. The input must be in arrival order."""
    latest_by_day = {delivery.ds: delivery for delivery in deliveries}
    return [latest_by_day[day] for day in sorted(latest_by_day)]
