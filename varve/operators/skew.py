"""Deduplication and joins for skewed data, where a single key may account for a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

# A join key is salted across several tasks if it would produce more row pairs than this.
PAIRS_PER_TASK = 1_000_000
MAX_TASKS_PER_KEY = 4096

# Row limit for the table that salted_join broadcasts. Any key beyond the limit accounts for less
# than 0.1% of the join's work and is joined without salting.
MAX_SKEWED_KEYS = 1000


def one_per(rows: DataFrame, key: Sequence[str], highest: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in descending order of the ``highest`` columns.

    Spark applies the rank filter before and after the shuffle (``WindowGroupLimit``), so each input
    partition shuffles at most one row per key, regardless of skew.
    """
    window = Window.partitionBy(*key).orderBy(*[desc(name) for name in highest])
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, such as an aggregate, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key only if both join sides come directly from a shuffle.
    An aggregate is already partitioned by its key, so a plain equi-join would skip that shuffle and leave
    the skewed key in one task. Null-safe keys force a new shuffle, which allows AQE to split it.
    """
    aliases = {name: f"_key_{name}" for name in on}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def find_skewed_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Find the keys of a many-to-many join that produce too many rows for one task.

    The result only affects partitioning, so cheaper approximations of the two sides are sufficient.
    """
    tagged_keys = left.select(*on, lit(True).alias("_left")).unionByName(
        right.select(*on, lit(False).alias("_left"))
    )
    key_counts = (
        tagged_keys.dropna()
        .groupBy(*on)
        .agg(
            count_if("_left").alias("_n_left"),
            count_if(~col("_left")).alias("_n_right"),
        )
    )
    n_pairs = col("_n_left").cast("double") * col("_n_right")
    n_tasks = least(ceil(n_pairs / PAIRS_PER_TASK), lit(MAX_TASKS_PER_KEY))
    return (
        key_counts.filter(n_pairs > PAIRS_PER_TASK)
        .orderBy(n_pairs.desc(), *on)
        .limit(MAX_SKEWED_KEYS)
        .select(
            *on,
            n_tasks.alias("_tasks"),
            expr("_n_left >= _n_right").alias("_split_left"),
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting the keys identified by ``find_skewed_keys``.

    AQE detects skew from a task's input size, so it misses keys whose output explodes. For each such
    key, the larger side is split across salt buckets and the smaller side is replicated to every bucket.
    """
    skewed_keys = broadcast(
        find_skewed_keys(left, right, on) if skewed_keys is None else skewed_keys
    )

    def add_salt(df: DataFrame, is_left: bool) -> DataFrame:
        n_tasks = coalesce("_tasks", lit(1))
        row_salt = array(pmod(xxhash64(*df.columns), n_tasks))
        all_salts = sequence(lit(0), n_tasks - 1)
        salts = when(col("_split_left") == is_left, row_salt).otherwise(all_salts)
        return df.join(skewed_keys, list(on), "left").select(
            *df.columns, explode(salts).alias("_salt")
        )

    return (
        add_salt(left, True).join(add_salt(right, False), [*on, "_salt"]).drop("_salt")
    )
