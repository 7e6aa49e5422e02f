"""Publish history with PII masked, and erase the PII of deleted keys after a grace period."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from varve.concurrency import map_concurrently
from varve.days import Day, parse_day
from varve.entities import Entity
from varve.functions.calendar import on_days
from varve.jobs.transactions import TransactionalLake
from varve.operators import privacy
from varve.operators.skew import lookup_join
from varve.sources.frames import conform_to_schema, history_schema
from varve.sources.lake import Lake
from varve.sources.scratch import written_out
from varve.sources.stamps import with_row_hash
from varve.sources.tables import (
    DayPartitionedTable,
    FullRefreshTable,
    collect_distinct_days,
)

GRACE_DAYS = 90


def masked_history_table(lake: Lake, entity: Entity) -> FullRefreshTable:
    """Return the gold table that ``publish_masked`` writes to."""
    schema = {**history_schema(entity), **dict.fromkeys(entity.personal, "string")}
    return FullRefreshTable(
        lake.gold(entity.domain, f"{entity.name}_history_masked"), schema
    )


def publish_masked(lake: Lake, entity: Entity | str) -> None:
    """Write the history to gold with PII values replaced by their hashes."""
    entity = lake.entity(entity)
    masked_history_table(lake, entity).replace(
        privacy.mask_pii(lake.silver(entity).read(), entity)
    )


def erase_leavers(
    lake: Lake,
    entity: Entity | str,
    run_day: Day,
    grace_days: int = GRACE_DAYS,
    *,
    loads_too: bool = False,
) -> list[date]:
    """Erase the PII columns in all silver rows whose key was deleted at least ``grace_days`` ago.

    Only partitions with rows left to erase are rewritten, and the rewritten silver days are returned.
    Old files are overwritten, not retained as a version. The entity's rows in versioned tables are
    also erased, including in old versions. Raw text in the archive, in quarantined lines and in
    undeclared columns is not erased; set a retention policy for those in the storage system.

    Args:
        loads_too: also erase these keys' PII from the stored loads, so a rebuild cannot restore it.
    """
    entity = lake.entity(entity)
    cutoff_day = parse_day(run_day) - timedelta(days=grace_days)
    silver = lake.silver(entity)
    silver_history = full_history = silver.read()
    if (versioned_lake := TransactionalLake(lake)).holds(entity):
        full_history = full_history.unionByName(
            versioned_lake.pin().history(entity), allowMissingColumns=True
        )
    with written_out(
        privacy.find_deleted_keys(full_history, entity, cutoff_day)
    ) as expired_keys:
        data_parts = [part for store in lake.stores() for part in store.all_data()]
        map_concurrently(
            lake.spark,
            lambda part: _erase_from_whole_table(part, expired_keys, entity),
            data_parts,
        )
        if loads_too:
            for table in (
                lake.bronze(entity),
                lake.checked_loads(entity),
                lake.quarantined_rows(entity),
            ):
                _erase_from_partitions(
                    table,
                    table.read().withColumn("erased", privacy.is_pii_erased(entity)),
                    expired_keys,
                    entity,
                )
        return _erase_from_partitions(silver, silver_history, expired_keys, entity)


def _erase_from_partitions(
    table: DayPartitionedTable, df: DataFrame, keys: DataFrame, entity: Entity
) -> list[date]:
    """Erase PII for ``keys``, rewriting only the partitions where ``df`` has matching rows not yet ``erased``."""
    days = collect_distinct_days(
        lookup_join(df.filter("erased IS NOT TRUE"), keys, entity.key, "left_semi")
    )
    if days:
        table.replace_days(privacy.erase_pii(df.filter(on_days(days)), keys, entity))
    return days


def _erase_from_whole_table(
    table: FullRefreshTable, keys: DataFrame, entity: Entity
) -> None:
    """Erase PII for ``keys``, rewriting the table only if it has the entity's columns and PII left to erase."""
    if not set(entity.on(date.min).columns) <= set(table.schema):
        return
    entity = replace(
        entity, fields=[field for field in entity.fields if field.name in table.schema]
    )
    df = table.read()
    if not lookup_join(
        df.filter(~privacy.is_pii_erased(entity)), keys, entity.key, "left_semi"
    ).isEmpty():
        conformed_df = conform_to_schema(df, {**table.schema, "erased": "boolean"})
        table.replace(
            with_row_hash(privacy.erase_pii(conformed_df, keys, entity), entity)
        )
