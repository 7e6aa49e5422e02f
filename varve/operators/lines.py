"""Parse raw CSV lines into typed rows.

Each line is validated with a single regex built from its file's header and the declared types.
Only valid lines are split into fields, so finding the invalid ones is cheap.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    nullif,
    when,
)

from varve.entities import Entity, Field
from varve.functions.records import (
    field_array,
    matches_field_patterns,
    is_record,
    split_fields,
)
from varve.functions.values import TYPE_PATTERNS, parse_value

Header = tuple[str, ...]


class EntityLines:
    """Parser for the lines of an entity's files. Fields are mapped to columns by each file's header names.

    Args:
        lines: a DataFrame with ``line`` and ``file_id``. Other columns are passed through.
        headers: the header of each ``file_id``.
    """

    def __init__(self, lines: DataFrame, headers: Mapping[int, Header], entity: Entity):
        self._lines = lines
        self._entity = entity
        self._typed = [field for field in entity.fields if field.kind != "text"]
        self._files: dict[Header, list[int]] = defaultdict(list)
        for file_id, header in headers.items():
            self._files[header].append(file_id)
        self._files = self._files or {tuple(entity.header_names): []}
        self._width = max(map(len, self._files))
        self._valid = self._fits(self._typed)

    @contextmanager
    def matched_once(self) -> Iterator[EntityLines]:
        """Yield a cached copy for callers that read both the valid and the invalid lines.

        Lines are persisted with their validation result, so each file is scanned and validated once. Spark
        spills partitions that do not fit in memory and recomputes them if an executor is lost.
        """
        cached = copy(self)
        cached._lines = (
            self._lines.drop("header").withColumn("_valid", self._valid).persist()
        )
        cached._valid = col("_valid")
        try:
            yield cached
        finally:
            cached._lines.unpersist()

    def valid_rows(self) -> DataFrame:
        """Parse the lines with the expected field count and no invalid values into the declared columns."""
        raw_rows = self._with_declared_texts(self._lines.filter(self._valid))
        return raw_rows.withColumns(
            {f.name: col(f.name).try_cast(f.sql_type) for f in self._typed}
        )

    def fitting_rows(self) -> DataFrame:
        """Parse like ``valid_rows``, but set invalid values to null and flag the row with ``cast_failed``."""
        well_formed_lines = self._lines.filter(self._fits()).withColumn(
            "cast_failed", ~self._valid
        )
        raw_rows = self._with_declared_texts(well_formed_lines)
        return raw_rows.withColumns(
            {f.name: parse_value(col(f.name), f.kind) for f in self._typed}
        )

    def invalid_lines(self) -> DataFrame:
        """Return the lines excluded from ``valid_rows``, with the ``reason`` and the first ``bad_column``."""
        is_well_formed = self._fits()
        reason = (
            when(is_well_formed, "bad_value")
            .when(is_record(col("line")), "field_count")
            .otherwise("quoting")
        )
        invalid_columns = [
            when(~self._fits([field]), field.name) for field in self._typed
        ]
        bad_column = when(
            is_well_formed, coalesce(*invalid_columns, lit(None).cast("string"))
        )
        return self._lines.filter(~self._valid).withColumns(
            {"reason": reason, "bad_column": bad_column}
        )

    def undeclared_values(self) -> DataFrame:
        """Return the non-empty values of undeclared columns in valid lines."""

        def map_undeclared_columns(header: Header) -> Column:
            names = {
                n: name
                for n, name in enumerate(header, 1)
                if name not in self._entity.header_names
            }
            return map_from_arrays(lit(list(names)), lit(list(names.values()))).cast(
                "map<int,string>"
            )

        key_text = concat_ws(
            "|", *[col(name).cast("string") for name in self._entity.key]
        )
        return (
            self.valid_rows()
            .select(
                "line_id",
                "ds",
                "fields",
                nullif(key_text, lit("")).alias("entity_id"),
                explode(self.per_header(map_undeclared_columns)).alias(
                    "column_no", "column_name"
                ),
            )
            .withColumn(
                "field_value",
                element_at(field_array("fields", self._width), col("column_no")),
            )
            .filter("field_value IS NOT NULL")
            .drop("fields")
        )

    def per_header(self, build_expr: Callable[[Header], Column | int]) -> Column:
        """Select an expression for each line based on its file's header, so all files share a single scan."""
        return coalesce(
            *[
                when(col("file_id").isin(ids), build_expr(header))
                for header, ids in self._files.items()
            ]
        )

    def _fits(self, typed_fields: Iterable[Field] = ()) -> Column:
        """Check that a line has one field per header column and that ``typed_fields`` match their types."""
        patterns = {
            field.header_name: TYPE_PATTERNS[field.kind] for field in typed_fields
        }

        def matches_header(header: Header) -> Column:
            by_position = {
                header.index(name): pattern
                for name, pattern in patterns.items()
                if name in header
            }
            return matches_field_patterns(
                col("line"), map(by_position.get, range(len(header)))
            )

        return self.per_header(matches_header)

    def _with_declared_texts(self, records: DataFrame) -> DataFrame:
        def extract_field(name: str) -> Column:
            field_refs = [
                f"fields.`{header.index(name)}`" if name in header else "NULL"
                for header in headers
            ]
            return expr(f"elt(_header_no, {', '.join(field_refs)})")

        headers = list(self._files)
        split_columns = {
            "fields": split_fields(col("line"), self.per_header(len), self._width),
            "_header_no": self.per_header(lambda header: headers.index(header) + 1),
        }
        raw_columns = {
            field.name: extract_field(field.header_name)
            for field in self._entity.fields
        }
        return (
            records.withColumns(split_columns)
            .withColumns(raw_columns)
            .drop("_header_no")
        )
