"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row rank key label digest content score spans ids kept hit n_chars block quality tokens verdict draw"
).split()


def words(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_prose(
    seed: object, n_lines: int = 5, syllables: Sequence[str] = SYLLABLES
) -> str:
    lines = (
        words((seed, line_index), 12 + line_index % 7, syllables)
        for line_index in range(n_lines)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_low_quality_text(seed: int, n_lines: int = 5) -> str:
    """Generate prose degraded by excess symbols, all caps or repeated words."""
    text = make_prose(seed, n_lines)
    repetitive_text = "\n".join(
        " ".join([line.split()[1]] * 20) for line in text.split("\n")
    )
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        repetitive_text,
    ][seed % 3]


def edited(original_words: Sequence[str], seed: object, n_edits: int) -> str:
    edited_words = list(original_words)
    for position in random.Random(str(seed)).sample(range(len(edited_words)), n_edits):
        edited_words[position] = f"edit{seed}x{position}"
    return " ".join(edited_words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with a dummy column for each of the ``CLASHING_NAMES``."""
    arrow_table = pa.Table.from_struct_array(
        pa.array(list(rows), pa.struct(column_types))
    )
    dummy_columns = [
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in column_types
    ]
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *dummy_columns)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


# Nulls, blank strings, duplicate rows and ids, and a very long text.
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n"),
    (None, None),
    (None, make_prose("no id")),
    (1004, make_prose("repeated")),
    (1004, make_prose("repeated")),
    (1004, make_prose("same id")),
    (1005, make_prose("long", 12_000)),
]
