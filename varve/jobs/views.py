"""The lake's tables under names that SQL can use."""

from __future__ import annotations

from datetime import date

from varve.days import Day, parse_day
from varve.operators.state import current_rows, get_validity_periods
from varve.sources.lake import Lake


def create_views(lake: Lake, day: Day | None = None) -> None:
    """Create temporary views of every registered entity, as the lake stands now or stood on ``day``.

    ``<entity>`` has the rows in force, ``<entity>_periods`` each version with its validity,
    ``<entity>_history`` the stored changes, and ``<entity>_loads`` the bronze rows.
    """
    until = date.max if day is None else parse_day(day)
    for entity in lake.registry:
        silver = lake.silver(entity)
        history = silver.read(until=until).drop("row_hash")
        in_force = current_rows(silver.read_for_state(until), entity)
        views = {
            entity.name: in_force.select(*entity.columns, "ds_first", "ds"),
            f"{entity.name}_periods": get_validity_periods(history, entity).select(
                *entity.columns, "ds_first", "valid_from", "valid_to"
            ),
            f"{entity.name}_history": history,
            f"{entity.name}_loads": lake.bronze(entity)
            .read(until=until)
            .drop("row_hash"),
        }
        for name, rows in views.items():
            rows.createOrReplaceTempView(name)
