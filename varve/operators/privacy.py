"""Masking and erasure of an entity's declared PII columns."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    grouping,
    isnull,
    lit,
    sha2,
    when,
)

from varve.entities import Entity
from varve.operators.skew import lookup_join
from varve.operators.state import LIVE_CONDITION, key_not_null_condition


def mask_pii(df: DataFrame, entity: Entity) -> DataFrame:
    """Replace PII values with their SHA-256 digests, so that changes remain detectable.

    The digests are unsalted: they hide the plaintext but are vulnerable to dictionary attacks.
    """
    digests = {name: sha2(col(name).cast("string"), 256) for name in entity.personal}
    return df.drop("row_hash").withColumns(digests)


def measure_reidentification_risk(
    state: DataFrame, entity: Entity, min_group_size: int
) -> DataFrame:
    """Measure k-anonymity over the non-PII attributes: individually, in pairs and all together.

    For each set of ``known_columns``, ``n_unique`` counts people with unique values and ``n_exposed``
    counts those in groups smaller than ``min_group_size``. Masking PII protects neither.
    """
    quasi_identifiers = tuple(
        name for name in entity.attributes if name not in entity.personal
    )
    grouping_sets = sorted(
        {
            *combinations(quasi_identifiers, 1),
            *combinations(quasi_identifiers, 2),
            quasi_identifiers,
        }
    )
    known_columns = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in quasi_identifiers]
    )
    groups = state.groupingSets(
        [list(names) for names in grouping_sets], *quasi_identifiers
    ).agg(known_columns.alias("known_columns"), count("*").alias("_size"))
    return groups.groupBy("known_columns").agg(
        F.sum("_size").alias("n_people"),
        count("*").alias("n_groups"),
        count_if(col("_size") == 1).alias("n_unique"),
        expr(f"sum(IF(_size < {min_group_size}, _size, 0))").alias("n_exposed"),
    )


def find_deleted_keys(
    history: DataFrame, entity: Entity, cutoff_date: date
) -> DataFrame:
    """Return keys whose latest ``ds`` is on or before ``cutoff_date`` and contains only tombstones."""
    return (
        history.filter(key_not_null_condition(entity))
        .groupBy(*entity.key)
        .agg(
            F.max("ds").alias("_last"),
            expr(f"max(IF({LIVE_CONDITION}, ds, NULL))").alias("_last_live"),
        )
        .filter(
            (col("_last") <= cutoff_date) & expr("_last IS DISTINCT FROM _last_live")
        )
        .select(*entity.key)
    )


def erase_pii(history: DataFrame, keys: DataFrame, entity: Entity) -> DataFrame:
    """Set the PII attributes of ``keys`` to null and flag their rows as ``erased``.

    The row hash is dropped, since it could be used to confirm a guess at the erased values.
    """
    flagged = lookup_join(
        history, keys.withColumn("_due", lit(True)), entity.key, "left"
    )
    redacted_columns = {
        name: when(isnull("_due"), col(name)) for name in _erasable_columns(entity)
    }
    is_erased = coalesce("_due", "erased")
    return flagged.withColumns({**redacted_columns, "erased": is_erased}).drop(
        "_due", "row_hash"
    )


def is_pii_erased(entity: Entity) -> Column:
    """Return a condition that is true when every attribute cleared by ``erase_pii`` is null."""
    return expr(
        " AND ".join(f"`{name}` IS NULL" for name in _erasable_columns(entity))
        or "true"
    )


def _erasable_columns(entity: Entity) -> list[str]:
    """Return the non-key PII columns. Key columns are kept because they are needed to read the history."""
    return [name for name in entity.personal if name not in entity.key]
