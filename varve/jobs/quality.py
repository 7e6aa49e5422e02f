"""Data quality checks for bronze loads."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from varve.concurrency import run_concurrently
from varve.days import Day, resolve_as_of_days, parse_day, parse_range
from varve.entities import Entity, Field
from varve.functions.calendar import lookup_day, on_days
from varve.operators import keys, rules, sketches
from varve.sources.frames import from_records
from varve.sources.lake import Lake
from varve.sources.scratch import materialize, written_out
from varve.sources.tables import DayPartitionedTable

_RULE_RESULTS_SCHEMA = {
    "rule_name": "string",
    "column_name": "string",
    "n_rows": "bigint",
    "n_failed": "bigint",
    "passed": "boolean",
}
_REFERENCE_RESULTS_SCHEMA = {
    "column_name": "string",
    "target_ds": "date",
    "n_rows": "bigint",
    "n_dangling_rows": "bigint",
    "n_dangling_values": "bigint",
}


def rule_results_table(lake: Lake, entity: Entity) -> DayPartitionedTable:
    """Return the table that stores the results of ``check_loads``."""
    return lake.quality(entity, "rules", _RULE_RESULTS_SCHEMA)


def reference_results_table(lake: Lake, entity: Entity) -> DayPartitionedTable:
    """Return the table that stores the results of ``check_references``."""
    return lake.quality(entity, "references", _REFERENCE_RESULTS_SCHEMA)


def load_summaries_table(lake: Lake, entity: Entity) -> DayPartitionedTable:
    """Return the table that stores the sketches built by ``summarise_new_loads``."""
    return lake.quality(
        entity, "summaries", {**sketches.DAILY_SUMMARY_SCHEMA, "load_stamp": "string"}
    )


def check_loads(
    lake: Lake,
    entity: Entity | str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> None:
    """Validate a range of loads against the entity's declared rules and store the results by day."""
    entity = lake.entity(entity)
    loads = lake.bronze(entity).read(*parse_range(first_day, last_day))
    counts_df = rules.check_rules(loads, rules.get_declared_rules(entity))
    results_df = counts_df.withColumn("passed", col("n_failed") == 0)
    rule_results_table(lake, entity).replace_days(results_df, rebalance=False)


def check_references(
    lake: Lake,
    entity: Entity | str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> None:
    """Validate foreign keys against the referenced entity's load as of each day and store the results."""
    entity = lake.entity(entity)
    start, end = parse_range(first_day, last_day)
    bronze = lake.bronze(entity)
    days = [day for day in bronze.days() if start <= day <= end]

    def check_foreign_key(field: Field) -> DataFrame:
        target_name, target_column = field.references.split(".")
        target = lake.bronze(lake.entity(target_name))
        target_days = resolve_as_of_days(days, target.days())
        target_values = target.read_days(set(target_days.values())).select(
            col(target_column).alias("value"), "ds"
        )
        counts_df = rules.check_reference(
            bronze.read_days(days), field.name, target_values, lookup_day(target_days)
        )
        return counts_df.withColumn("column_name", lit(field.name))

    if field_results := [
        check_foreign_key(field) for field in entity.fields if field.references
    ]:
        results_df = reduce(DataFrame.unionByName, field_results)
        reference_results_table(lake, entity).replace_days(
            results_df, days, rebalance=False
        )


def check_keys(lake: Lake, entity: Entity | str) -> DataFrame:
    """Deduplicate all loads to one row per key and day, and quarantine the rejected rows.

    Returns one row per null or duplicate key per day.
    """
    entity = lake.entity(entity)
    bronze = lake.bronze(entity)
    loads, days = bronze.read(), bronze.days()

    def quarantine_rejected_rows(duplicate_keys: DataFrame) -> DataFrame:
        violations_df = materialize(
            keys.get_key_violation_rows(loads, duplicate_keys, entity)
        )
        lake.quarantined_rows(entity).replace_days(
            keys.get_rejected_rows(violations_df), days, rebalance=False
        )
        return keys.summarize_key_violations(violations_df, entity)

    def write_deduplicated_rows(duplicate_keys: DataFrame) -> None:
        deduplicated_df = keys.deduplicate_loads(loads, duplicate_keys, entity)
        lake.checked_loads(entity).replace_days(deduplicated_df, days, rebalance=False)

    with written_out(keys.find_duplicate_keys(loads, entity)) as duplicate_keys:
        summary_df, _ = run_concurrently(
            lake.spark,
            lambda: quarantine_rejected_rows(duplicate_keys),
            lambda: write_deduplicated_rows(duplicate_keys),
        )
    return summary_df


def summarise_new_loads(lake: Lake, entity: Entity | str) -> list[date]:
    """Store a compact summary of each new or replaced load and return their days. Other loads are not read."""
    entity = lake.entity(entity)
    bronze = lake.bronze(entity)
    summary_table = load_summaries_table(lake, entity)
    stored_stamps = dict(summary_table.read().select("ds", "load_stamp").collect())
    new_stamps = {
        day: stamp
        for day, stamp in bronze.stamps().items()
        if stamp != stored_stamps.get(day)
    }
    if new_stamps:
        records = [
            {"ds": day, "load_stamp": stamp} for day, stamp in new_stamps.items()
        ]
        stamps_df = from_records(
            lake.spark, records, {"ds": "date", "load_stamp": "string"}
        )
        summaries_df = sketches.build_daily_summaries(
            bronze.read_days(new_stamps), entity
        ).join(stamps_df, "ds")
        summary_table.replace_days(summaries_df, new_stamps, rebalance=False)
    return sorted(new_stamps)


def check_learned_rules(
    lake: Lake, entity: Entity | str, day: Day | None = None
) -> DataFrame:
    """Validate the load for ``day`` (the latest by default) against rules inferred from all earlier loads."""
    entity = lake.entity(entity)
    bronze = lake.bronze(entity)
    day = parse_day(day or bronze.last_day() or date.max)
    loads = bronze.read(until=day)
    results_df = rules.check_rules(
        loads, rules.infer_candidate_rules(loads.filter(~on_days([day])), entity)
    )
    if categorical_columns := [
        f.name for f in entity.fields if f.kind == "text" and not (f.personal or f.key)
    ]:
        results_df = results_df.unionByName(
            rules.check_known_values(loads, categorical_columns)
        )
    return rules.check_against_baseline(results_df, day)
