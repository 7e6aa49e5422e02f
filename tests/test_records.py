"""Test CSV parsing and fingerprints against plain Python, using all short strings of special characters."""

import csv
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, expr, isnotnull, lit, repeat

from tests.items import make_df
from tests.results import assert_rows, collect_row_counts
from varve.functions.compare import fingerprint
from varve.functions.records import (
    field_array,
    format_record,
    matches_field_patterns,
    is_record,
    split_fields,
)
from varve.functions.values import matches_type_pattern, parse_value

FIELD_PATTERN = '"([^"]|"")*"|[^",]*'
SPECIAL_CHARS = '", #\t\r\n\0\ufeff\uffff\U0001f600'


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def parse_expected_fields(line: str) -> str | None:
    if not re.fullmatch(f"({FIELD_PATTERN})(,({FIELD_PATTERN}))*", line):
        return None
    # Mask CR and LF: they are ordinary characters within a line, but csv.reader treats them as record terminators.
    (fields,) = csv.reader([line.translate(str.maketrans("\r\n", "RN"))])
    return "|".join(field or "-" for field in fields or [""]).translate(
        str.maketrans("RN", "\r\n")
    )


@pytest.mark.parametrize(
    "lines",
    [
        enumerate_strings('a",\\', 6),
        enumerate_strings('", ', 9),
        enumerate_strings(SPECIAL_CHARS, 4),
    ],
)
def test_splits_valid_records_and_rejects_malformed_records(spark, lines):
    field_counts = {
        text: parse_expected_fields(text) and parse_expected_fields(text).count("|") + 1
        for text in lines
    }
    line, n_fields = col("line"), col("n_fields")
    input_df = make_df(
        spark, {"line": "string", "n_fields": "int"}, field_counts.items()
    )
    joined = array_join(F.slice(field_array("split", 10), 1, n_fields), "|", "-")
    parsed_df = input_df.withColumn(
        "split", split_fields(line, n_fields, width=10)
    ).select(
        line,
        is_record(line).alias("is_record"),
        joined.alias("fields"),
        matches_field_patterns(line, [None, None]),
    )
    assert_rows(
        parsed_df,
        [],
        [
            (text, n is not None, parse_expected_fields(text), n == 2)
            for text, n in field_counts.items()
        ],
    )


def test_million_character_field_is_not_truncated(spark):
    line = concat(lit('a,"'), repeat(lit('x,""'), 250_000), lit('"'))
    is_intact = split_fields(line, lit(2), 2)["1"] == repeat(lit('x,"'), 250_000)
    assert (
        spark.range(1)
        .select(
            is_record(line) & matches_field_patterns(line, [None, None]) & is_intact
        )
        .first()[0]
    )


def test_formatted_records_round_trip(spark):
    pairs = list(product([None, *enumerate_strings('é", \r', 2)[1:]], repeat=2))
    lines_df = make_df(spark, {"a": "string", "b": "string"}, pairs).select(
        format_record("ab").alias("line")
    )
    parsed_df = lines_df.select(
        *[split_fields(col("line"), lit(2), 2)[position] for position in "01"]
    )
    assert_rows(parsed_df.toDF("a", "b"), ["a", "b"], pairs)


def test_date_pattern_matches_exactly_the_valid_calendar_dates(spark):
    text = expr("format_string('%04d-%02d-%02d', id DIV 462, id DIV 33 % 14, id % 33)")
    is_valid_date = isnotnull(text.try_cast("date")) & ~text.startswith("0000")
    assert (
        spark.range(2401 * 462)
        .filter(matches_type_pattern(text, "date") != is_valid_date)
        .isEmpty()
    )


def test_parse_value_accepts_only_declared_format(spark):
    amounts = {
        "-0.5": "-0.50",
        "007": "7.00",
        " 5": None,
        "5.": None,
        "1e3": None,
        "1.234": None,
    }
    dates = {
        "2024-02-29": "2024-02-29",
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-29 ": None,
    }
    for field_type, expected in (("money", amounts), ("date", dates)):
        input_df = make_df(spark, {"text": "string"}, zip(expected))
        parsed_df = input_df.withColumn(
            "value", parse_value(col("text"), field_type).cast("string")
        )
        assert_rows(parsed_df, ["text", "value"], expected.items())


def test_different_rows_get_different_fingerprints(spark):
    schema = dict.fromkeys("abc", "string")
    rows = list(product([None, *enumerate_strings("ab", 2)], repeat=3))
    assert make_df(spark, schema, rows * 2).select(
        fingerprint(schema)
    ).distinct().count() == len(rows)


def test_fingerprint_ignores_column_order_added_null_columns_and_input_types(spark):
    input_df = spark.sql("SELECT 'x' AS a, 5 AS n, CAST(NULL AS string) AS gained")
    base_schema = {"a": "string", "n": "decimal(18,2)"}
    evolved_schema = {"gained": "string", "n": "decimal(18,2)", "a": "string"}
    string_df = input_df.withColumn("n", lit("5.0"))
    hashes = [
        collect_row_counts(
            df.select(fingerprint(schema).alias("hash")).select("hash.*")
        )
        for df, schema in (
            (input_df, base_schema),
            (input_df, evolved_schema),
            (string_df, base_schema),
        )
    ]
    assert hashes[0] == hashes[1] == hashes[2]
