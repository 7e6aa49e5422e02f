"""Row hashing and change detection. Comparisons are null-safe, and strings must match exactly."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

FINGERPRINT_TYPE = "struct<high:bigint,low:bigint>"


def fingerprint(schema: Mapping[str, str]) -> Column:
    """Compute a deterministic 128-bit hash of a row's values, cast to their declared types.

    Each value is hashed with a column tag, so moving a value or some of its characters to an
    adjacent column changes the hash. Nulls are skipped, so adding an all-null column does not.
    A single 64-bit hash is not enough, as collisions become likely at a few billion rows.
    """
    hash_inputs = ", ".join(
        f"IF(`{name}` IS NULL, NULL, {crc32(name.encode())}L), CAST(`{name}` AS {schema[name]})"
        for name in sorted(schema)
    )
    return expr(
        f"struct(xxhash64(1, {hash_inputs}) AS high, xxhash64(2, {hash_inputs}) AS low)"
    )


def any_differs(columns: Iterable[str]) -> Column:
    """Check whether the ``old`` and ``new`` structs differ in any of ``columns``."""
    return expr(" OR ".join(_differs(name) for name in columns) or "false")


def differing_columns(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that differ between ``old`` and ``new``."""
    return concat_ws(",", *[when(expr(_differs(name)), name) for name in columns])


def _differs(name: str) -> str:
    return f"old.`{name}` IS DISTINCT FROM new.`{name}`"
