"""Strict type casting, string normalization and safe arithmetic."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lower,
    octet_length,
    translate,
    try_divide,
    when,
)

from varve.entities import SQL_TYPES

_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"

# The only accepted format for each type. A plain cast would trim whitespace, drop decimal places
# and complete partial dates, hiding source data errors. Any matching value casts successfully.
TYPE_PATTERNS = {
    "integer": r"-?[0-9]{1,18}",
    "money": r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
    "number": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": f"(?!0000)[0-9]{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29",
}


def matches_type_pattern(text: Column, kind: str) -> Column:
    return text.rlike(rf"\A(?:{TYPE_PATTERNS[kind]})\z")


def parse_value(text: Column, kind: str) -> Column:
    """Cast ``text`` to the logical type ``kind``, returning null if its format is invalid."""
    if kind == "text":
        return text
    return when(matches_type_pattern(text, kind), text.try_cast(SQL_TYPES[kind]))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def normalize_text(text: Column) -> Column:
    """Remove whitespace and lowercase ASCII letters."""
    return ascii_lower(translate(text, string.whitespace, ""))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or ``denominator`` is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def as_doubles(*columns: str) -> dict[str, Column]:
    """Return double casts for ``withColumns``. Money is summed as exact decimals but published as doubles."""
    return {name: col(name).cast("double") for name in columns}
