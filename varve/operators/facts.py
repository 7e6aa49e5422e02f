"""Point-in-time joins of facts, such as expense claims, to the entity version in effect on their date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from varve.entities import Entity
from varve.errors import InvalidEntityDefinition
from varve.functions.compare import any_differs, differing_columns
from varve.operators.skew import lookup_join
from varve.operators.state import LIVE_CONDITION, versions


def version_columns(entity: Entity) -> list[str]:
    """Return the names of the columns that ``with_versions`` adds."""
    return ["status", *entity.attributes, "ds_first", "version_ds"]


def with_versions(
    facts: DataFrame,
    history: DataFrame,
    entity: Entity,
    id_columns: Sequence[str],
    date_column: str,
) -> DataFrame:
    """Join each fact to the entity's latest version as of its date, without dropping or duplicating facts.

    ``status`` is *incomplete* if the id or date is null, *unknown* if the id is not in the history,
    *too_early* if the fact predates the first version, *deleted* if the version is a tombstone, and
    *matched* otherwise. The other ``version_columns`` are populated only for matched facts.

    A key has at most one version per day, so its versions can be collected into one row. Facts are joined
    to those rows with a plain lookup join, which needs no sorting and can split a hot key.

    Args:
        id_columns: the fact columns that hold the entity's key, in key order.
    """
    if conflicting_columns := set(facts.columns) & set(version_columns(entity)):
        raise InvalidEntityDefinition(
            f"the facts already have {', '.join(sorted(conflicting_columns))}"
        )
    values = struct(*entity.attributes, "ds_first", col("ds").alias("version_ds"))
    entry = struct("ds", when(expr(LIVE_CONDITION), values).alias("values"))
    timelines = (
        versions(history, entity)
        .groupBy(*entity.key)
        .agg(sort_array(collect_list(entry)))
    )

    as_of_version = try_element_at(
        F.filter("_timeline", lambda v: v["ds"] <= col(date_column)), lit(-1)
    )
    status = (
        when(
            array_contains(array(*map(isnull, [*id_columns, date_column])), True),
            "incomplete",
        )
        .when(isnull("_timeline"), "unknown")
        .when(isnull("_version"), "too_early")
        .when(isnull("_version.values"), "deleted")
        .otherwise("matched")
    )
    return (
        lookup_join(facts, timelines.toDF(*id_columns, "_timeline"), id_columns, "left")
        .withColumn("_version", as_of_version)
        .select(*facts.columns, status.alias("status"), "_version.values.*")
    )


def matched_values(entity: Entity) -> Column:
    """Return the attributes added by ``with_versions`` as a struct, or null for an unmatched fact."""
    return when(col("status") == "matched", struct(*entity.attributes))


def find_restatements(pairs: DataFrame, entity: Entity) -> DataFrame:
    """Return the facts whose ``old`` and ``new`` values differ, and classify each change.

    ``change_kind`` is *gained*, *lost* or *modified*. Modified facts also have ``changed_columns``.
    """
    change_kind = (
        when(expr("old IS NULL AND new IS NOT NULL"), "gained")
        .when(expr("old IS NOT NULL AND new IS NULL"), "lost")
        .when(any_differs(entity.attributes), "modified")
    )
    changed_columns = when(
        col("change_kind") == "modified", differing_columns(entity.attributes)
    )
    changed_facts = pairs.withColumn("change_kind", change_kind).filter(
        "change_kind IS NOT NULL"
    )
    return changed_facts.withColumn("changed_columns", changed_columns)
