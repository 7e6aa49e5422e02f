"""DataFrame reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from varve.entities import Entity


def union_entities(
    entities: Iterable[Entity], build_df: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Union the results of ``build_df`` for each entity, with the ``entity`` name as the first column."""
    entity_dfs = [
        build_df(e).select(lit(e.name).alias("entity"), "*") for e in entities
    ]
    return reduce(DataFrame.unionByName, entity_dfs)


def unpivot_columns(
    loads: DataFrame, columns: Iterable[str] | Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``ds``, ``column_name`` and ``value``, casting values to strings."""
    expressions = (
        columns
        if isinstance(columns, Mapping)
        else {name: col(name) for name in columns}
    )
    string_df = loads.select(
        "ds", *[expr.cast("string").alias(name) for name, expr in expressions.items()]
    )
    return string_df.unpivot("ds", list(expressions), "column_name", "value")
