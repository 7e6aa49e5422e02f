"""Metadata columns stored alongside an entity's declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from varve.entities import Entity
from varve.functions.compare import fingerprint


def with_row_hash(rows: DataFrame, entity: Entity) -> DataFrame:
    """Add ``row_hash`` unless the column already exists, as it does for rows read from the lake."""
    if "row_hash" in rows.columns:
        return rows
    return rows.withColumn("row_hash", fingerprint(entity.schema))


def fill_fingerprints(rows: DataFrame, entity: Entity) -> DataFrame:
    """Like ``with_row_hash``, but also fill null hashes on new rows unioned with stored ones."""
    if "row_hash" not in rows.columns:
        return with_row_hash(rows, entity)
    return rows.withColumn("row_hash", coalesce("row_hash", fingerprint(entity.schema)))


def stamp_load(rows: DataFrame, entity: Entity) -> DataFrame:
    """Add metadata columns that mark a load's rows as live and first seen on their own ``ds``."""
    metadata_columns = {"ds_first": col("ds"), "ds_deleted": lit(None).cast("date")}
    return fill_fingerprints(rows, entity).withColumns(metadata_columns)
