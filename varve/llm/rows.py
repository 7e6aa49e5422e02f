"""DataFrame and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    log2,
    make_valid_utf8,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from varve.operators.skew import lookup_join
from varve.sources.scratch import materialize

# Maximum rows that ``materialize_keys`` broadcasts. Each holds a few fixed-width keys, so this is under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def text_hash_key() -> Column:
    """Return a 128-bit hash of the text for use as a join key, since ids may be null or duplicated."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize a narrow key table before joining it to texts.

    Tables of up to ``MAX_BROADCAST_KEYS`` rows are broadcast to avoid shuffling the texts. Larger tables use
    a shuffle join, where adaptive query execution splits skewed partitions. The result is the same.
    """
    materialized = materialize(keys)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_KEYS
        else materialized
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Return the matched rows, joined to the columns of ``keys``, and the unmatched rows. Keys must be distinct.

    If a shuffle is needed, both outputs reuse it. Semi and anti joins are avoided because Spark pushes them
    below the projection that hashes the text, then recomputes the hash for every sort comparison.
    """
    joined = lookup_join(
        rows, materialize_keys(keys).withColumn("found", lit(True)), [on], "left"
    )
    return joined.filter("found").drop("found"), joined.filter("found IS NULL").select(
        *rows.columns
    )


def get_texts_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``text`` for each distinct ``key``. Each task deduplicates its rows before the final shuffle."""
    texts = docs.select(text_hash_key().alias("key"), sanitize_text().alias("text"))
    matched, _ = split_by_keys(texts, keys.select("key"), "key")
    return matched.dropDuplicates(["key"])


def pack_rows(docs: DataFrame, **derived: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside the derived columns, avoiding column name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in derived.items()],
    )


def get_first_row_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Unpack the first row per group of ``pack_rows`` output, breaking ``order_by`` ties by the row's values.

    Spark also applies the rank filter before the shuffle, so each task emits at most one row per group.
    """
    window = Window.partitionBy(*group).orderBy(*order_by, col("row").cast("string"))
    return (
        rows.withColumn("rank", row_number().over(window))
        .filter("rank = 1")
        .select("row.*")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a doubling scan; appending to an accumulator would take quadratic time."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers, scan)
