"""Strict RFC 4180 CSV parsing and formatting.

Spark's CSV reader silently repairs malformed quoting and skips empty lines. This is unsafe for a
full load: a corrupted row appears as an update in the history, and a skipped row as a delete.
Lines are therefore validated with regexes, and only well-formed ones are passed to Spark's parser.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    lit,
    regexp_replace,
    repeat,
    replace,
    split,
    when,
)

# Patterns for unquoted and quoted field contents. The possessive quantifier matches any number
# of escaped (doubled) quotes without recursion.
_UNQUOTED_PATTERN = '[^",]*'
_QUOTED_PATTERN = '[^"]*(?:""[^"]*)*+'
_FIELD_PATTERN = f'(?>"{_QUOTED_PATTERN}"|{_UNQUOTED_PATTERN})'

# Escape quotes only by doubling. The defaults use a backslash and drop NUL inside quoted fields.
_PARSER_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# from_csv treats this character as a line separator unless it is inside a quoted field.
_PARSER_LINE_END = "\uffff"


def header_names(header_line: Column | str) -> Column:
    """Split a header line on commas, returning an empty array if the file has no header."""
    return coalesce(split(header_line, ","), array())


def is_record(line: Column) -> Column:
    """Check that every quote in a line either delimits a field or is escaped inside a quoted field."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def matches_field_patterns(line: Column, patterns: Iterable[str | None]) -> Column:
    """Check that a line has one field per pattern, and that each field is empty or matches it.

    A pattern of None accepts any text. A single regex match is much cheaper than splitting the line.
    """
    field_patterns = [
        _FIELD_PATTERN if pattern is None else f'(?:{pattern}|"(?:{pattern})?"|)'
        for pattern in patterns
    ]
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def split_fields(record: Column, n_fields: Column, width: int) -> Column:
    """Parse a well-formed record into a struct of strings named ``0``, ``1``, etc. Empty fields are null.

    Records with fewer than ``width`` fields are padded so that files of any width can share a scan.
    """
    padded = concat(record, repeat(lit(","), width + 1 - n_fields))
    all_quoted = regexp_replace(
        padded, rf'\G(?:"({_QUOTED_PATTERN})"|({_UNQUOTED_PATTERN})),', '"$1$2",'
    )
    parser_input = when(record.contains(_PARSER_LINE_END), all_quoted).otherwise(padded)
    return from_csv(
        parser_input,
        ", ".join(f"`{n}` string" for n in range(width + 1)),
        _PARSER_OPTIONS,
    )


def field_array(struct_column: str, width: int) -> Column:
    """Convert a struct column produced by ``split_fields`` to an array."""
    return expr(
        f"array({', '.join(f'{struct_column}.`{n}`' for n in range(width + 1))})"
    )


def format_record(columns: Iterable[str]) -> Column:
    """Format columns as a CSV line, writing nulls as empty fields and line feeds as backslash-``n``."""
    return concat_ws(
        ",", *[_format_field(col(name).cast("string")) for name in columns]
    )


def _format_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = (
        (text == "") | text.contains(",") | text.contains('"') | text.contains("\r")
    )
    field = coalesce(when(needs_quotes, quoted), text, lit(""))
    return replace(field, lit("\n"), lit("\\n"))
