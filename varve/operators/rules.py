"""Data quality rules for loads, either declared on the entity or inferred from earlier loads."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    format_string,
    inline,
    isnotnull,
    length,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    zeroifnull,
)

from varve.concurrency import run_concurrently
from varve.entities import Entity, Field
from varve.functions.values import safe_divide
from varve.operators.reshape import unpivot_columns
from varve.operators.sketches import estimate_column_cardinality, estimate_value_ranges

# A rule is suggested only if no earlier load exceeded this failure rate.
MAX_BASELINE_FAILURE_RATE = 0.1
# Minimum fraction of rows for a character class pattern to count as common.
MIN_COMMON_SHARE = 0.002
# Fraction of values in each tail that suggested ranges exclude.
TAIL_SHARE = 0.01
# Number of standard errors by which a failure rate may exceed the highest earlier rate.
TOLERANCE = 3

# Character classes used in string patterns, and the SQL predicate for each.
_CHAR_CLASSES = {
    "letters": r"RLIKE r'\p{L}'",
    "digits": "RLIKE '[0-9]'",
    "@": "LIKE '%@%'",
}


@dataclass(frozen=True)
class Rule:
    """A data quality check on one or more columns of a load.

    Attributes:
        holds: a predicate that is true or null for valid rows, or ``None`` for a uniqueness rule.
        statement: a human-readable description of the rule.
    """

    name: str
    columns: Sequence[str]
    holds: Column | None
    statement: str


def get_declared_rules(entity: Entity) -> list[Rule]:
    """Return the entity's rules: required columns are not null, the key is unique and values are in range."""
    return [
        *[_not_null_rule(field.name) for field in entity.fields if not field.optional],
        _unique_rule(entity.key),
        *[
            Rule("in_range", [field.name], expr(field.plausible), field.plausible)
            for field in entity.fields
            if field.plausible
        ],
    ]


def check_rules(loads: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count total rows (``n_rows``) and failing rows (``n_failed``) per day and rule.

    All row-level rules are evaluated in one scan without shuffling rows. Only columns with a
    uniqueness rule are shuffled.
    """
    rules_by_alias = {f"_rule_{index}": rule for index, rule in enumerate(rules)}
    row_rules = {
        alias: rule for alias, rule in rules_by_alias.items() if rule.holds is not None
    }
    failure_counts = [
        count_if(~rule.holds).alias(alias) for alias, rule in row_rules.items()
    ]
    daily_counts = loads.groupBy("ds").agg(count("*").alias("n_rows"), *failure_counts)
    unique_keys = {
        alias: rule.columns
        for alias, rule in rules_by_alias.items()
        if alias not in row_rules
    }
    if unique_keys:
        daily_counts = daily_counts.join(
            _count_duplicate_rows(loads, unique_keys), "ds", "left"
        )
    results = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(",".join(rule.columns)).alias("column_name"),
            lit(rule.statement).alias("statement"),
            zeroifnull(alias).alias("n_failed"),
        )
        for alias, rule in rules_by_alias.items()
    ]
    return daily_counts.select("ds", "n_rows", inline(array(*results)))


def check_reference(
    loads: DataFrame, foreign_key: str, targets: DataFrame, target_ds: Column
) -> DataFrame:
    """Count the rows and distinct values per day that violate referential integrity. Nulls pass.

    Both sides are reduced to one row per day and value before the join, so a skewed value costs
    no more than any other.

    Args:
        targets: the ``value`` and ``ds`` of the rows that may be referenced.
        target_ds: maps a load's ``ds`` to the ``ds`` of the targets it is checked against.
    """
    references = (
        loads.groupBy("ds", col(foreign_key).alias("value"))
        .count()
        .withColumn("target_ds", target_ds)
    )
    target_keys = targets.selectExpr(
        "value", "ds AS target_ds", "true AS found"
    ).distinct()
    dangling_condition = "value IS NOT NULL AND found IS NULL"
    return (
        references.join(target_keys, ["value", "target_ds"], "left")
        .groupBy("ds", "target_ds")
        .agg(
            F.sum("count").alias("n_rows"),
            expr(f"sum(IF({dangling_condition}, count, 0)) AS n_dangling_rows"),
            expr(f"count_if({dangling_condition}) AS n_dangling_values"),
        )
    )


def infer_candidate_rules(baseline_loads: DataFrame, entity: Entity) -> list[Rule]:
    """Infer candidate rules from earlier loads, collecting only a few statistics per column to the driver."""
    metrics = {field.name: _range_metric(field) for field in entity.fields}
    patterns = {
        field.name: _char_class_pattern(field.name)
        for field in entity.fields
        if field.kind == "text"
    }
    cardinalities = estimate_column_cardinality(baseline_loads, entity).groupBy(
        "column_name"
    )
    ranges = estimate_value_ranges(baseline_loads, metrics, TAIL_SHARE).groupBy(
        "column_name"
    )
    min_distinct_ratios, bounds, common_patterns = run_concurrently(
        baseline_loads.sparkSession,
        lambda: dict(
            cardinalities.agg(
                F.min(safe_divide("approx_distinct", "n_filled"))
            ).collect()
        ),
        lambda: dict(ranges.agg(struct(F.min("low"), F.max("high"))).collect()),
        lambda: _find_common_patterns(baseline_loads, patterns) if patterns else {},
    )

    rules = []
    for field in entity.fields:
        name = field.name
        rules.append(_not_null_rule(name))
        if (min_distinct_ratios.get(name) or 0) >= 1 - MAX_BASELINE_FAILURE_RATE:
            rules.append(_unique_rule([name]))
        if name in bounds:
            rules.append(_range_rule(field, *bounds[name]))
        if allowed_patterns := common_patterns.get(name):
            statement = f"{name} is made of {' or '.join(allowed_patterns)}"
            rules.append(
                Rule(
                    "make_up", [name], patterns[name].isin(allowed_patterns), statement
                )
            )
    return rules


def check_known_values(loads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check that columns contain only values seen in earlier loads. The output matches ``check_rules``.

    Values are never collected to the driver, regardless of cardinality. The first load has no baseline. If
    there are only two loads, its singleton count estimates how many new values to expect (Good-Turing).
    """
    value_counts = (
        unpivot_columns(loads, columns).groupBy("ds", "column_name", "value").count()
    )
    first_seen = F.min("ds").over(Window.partitionBy("column_name", "value"))
    is_new = isnotnull("value") & (col("ds") == first_seen)
    column_window = Window.partitionBy(
        "column_name"
    )  # Each partition has only one row per day
    n_failed = when(col("ds") > F.min("ds").over(column_window), col("n_new")).when(
        count("*").over(column_window) == 2, col("n_single")
    )
    return (
        value_counts.withColumn("is_new", is_new)
        .groupBy("ds", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            expr("sum(IF(is_new, count, 0)) AS n_new"),
            expr("count_if(is_new AND count = 1) AS n_single"),
        )
        .select(
            "ds",
            "n_rows",
            lit("known_value").alias("rule_name"),
            "column_name",
            format_string("%s has a value of an earlier load", "column_name").alias(
                "statement"
            ),
            n_failed.alias("n_failed"),
        )
    )


def check_against_baseline(rule_results: DataFrame, load_date: date) -> DataFrame:
    """Keep the rules that held before ``load_date`` and flag those that its load violates as ``broken``.

    Some bad rows are expected, so a rule is broken only if its failure rate significantly exceeds all earlier ones.
    """
    failure_rate = safe_divide("n_failed", "n_rows")
    rule_window = Window.partitionBy("rule_name", "column_name")
    baseline_rate = col("usual_share")
    threshold = baseline_rate + TOLERANCE * sqrt(
        baseline_rate * (1 - baseline_rate) / col("n_rows")
    )
    return (
        rule_results.withColumn(
            "usual_share",
            F.max(when(col("ds") < load_date, failure_rate)).over(rule_window),
        )
        .filter((col("ds") == load_date) & (baseline_rate <= MAX_BASELINE_FAILURE_RATE))
        .select(
            "ds",
            "column_name",
            "rule_name",
            "statement",
            "n_rows",
            "n_failed",
            "usual_share",
            threshold.alias("tolerated_share"),
            (failure_rate > threshold).alias("broken"),
        )
    )


def _not_null_rule(name: str) -> Rule:
    return Rule("not_null", [name], isnotnull(name), f"{name} is not null")


def _unique_rule(columns: Sequence[str]) -> Rule:
    return Rule(
        "unique", columns, None, f"{', '.join(columns)} is unique within a load"
    )


def _range_rule(field: Field, low: float, high: float) -> Rule:
    name = field.name
    low = math.floor(low)
    high = math.ceil(high)
    in_range = _range_metric(field).between(low, high)
    if field.kind == "text":
        return Rule(
            "length", [name], in_range, f"{name} has {low} to {high} characters"
        )
    unit = " days before the load" if field.kind == "date" else ""
    return Rule("in_range", [name], in_range, f"{name} is {low} to {high}{unit}")


def _range_metric(field: Field) -> Column:
    """Return the numeric metric for a range check. Dates advance with each load, so their age is used."""
    if field.kind == "text":
        return length(field.name)
    if field.kind == "date":
        return datediff("ds", field.name)
    return col(field.name).cast("double")


def _char_class_pattern(name: str) -> Column:
    """Return the character classes present in a string, such as ``letters+digits+@`` for an email."""
    class_exprs = [
        f"IF(`{name}` {predicate}, '{label}', NULL)"
        for label, predicate in _CHAR_CLASSES.items()
    ]
    return expr(f"IF(`{name}` IS NULL, NULL, concat_ws('+', {', '.join(class_exprs)}))")


def _find_common_patterns(
    loads: DataFrame, patterns: Mapping[str, Column]
) -> dict[str, list[str]]:
    """Return each column's common character class patterns, out of the eight possible."""
    counts = unpivot_columns(loads, patterns).groupBy("column_name", "value").count()
    share = col("count") / F.sum("count").over(Window.partitionBy("column_name"))
    common_patterns = (
        counts.withColumn("share", share)
        .filter(col("share") >= MIN_COMMON_SHARE)
        .groupBy("column_name")
    )
    return dict(common_patterns.agg(sort_array(collect_list("value"))).collect())


def _count_duplicate_rows(
    loads: DataFrame, unique_keys: dict[str, Sequence[str]]
) -> DataFrame:
    """Count rows with a duplicated key per day, with one output column per alias in ``unique_keys``."""

    def build_key(columns: Sequence[str]) -> Column:
        if len(columns) == 1:
            return col(columns[0])
        all_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        return when(all_not_null, to_json(struct(*columns)))

    values = unpivot_columns(
        loads, {alias: build_key(columns) for alias, columns in unique_keys.items()}
    ).dropna()
    duplicates = (
        values.groupBy("ds", "column_name", "value").count().filter("count > 1")
    )
    return duplicates.groupBy("ds").agg(
        *[
            F.sum(when(col("column_name") == alias, col("count"))).alias(alias)
            for alias in unique_keys
        ]
    )
