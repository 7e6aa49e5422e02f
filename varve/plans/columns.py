"""Output column lists shared across queries."""

from varve.entities import Entity


def history_columns(entity: Entity) -> list[str]:
    return [*entity.columns, "ds_first", "ds_deleted", "ds"]


def state_columns(entity: Entity) -> list[str]:
    return [*entity.columns, "ds_first", "ds"]
