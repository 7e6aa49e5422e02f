"""Queries that validate landing files and ingest them into the bronze layer."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff

from varve.concurrency import map_concurrently
from varve.entities import Entity
from varve.hr import DEPARTMENT, EMPLOYEE, REGISTRY
from varve.jobs import ingest
from varve.operators import files
from varve.operators.lines import EntityLines
from varve.operators.reshape import union_entities
from varve.plans.columns import history_columns
from varve.sources.extract import Extract
from varve.sources.frames import from_records

DEPARTMENT_WITH_OPTIONAL_CONTACT = DEPARTMENT.amended(
    phone_number={"optional": True}, address={"optional": True}
)

DEPARTMENT_UNDER_SOURCE_NAMES = DEPARTMENT.amended(
    department_id={"source_name": "dept_no"},
    name={"source_name": "dept_name"},
    phone_number={"source_name": "phone"},
    budget={"source_name": "Annual Budget"},
    address={"source_name": "site.address"},
)


def csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each day's employee CSV file into bronze as typed rows with audit columns."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    log = extract.delivery_log()
    log.replay(lake.landing(EMPLOYEE.application), log.deliveries(EMPLOYEE))
    ingest.ingest_landed(lake, "employee")
    bronze_df = lake.bronze(EMPLOYEE).read()
    return bronze_df.select(col("row_id").alias("line_id"), *history_columns(EMPLOYEE))


def bronze_replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries in arrival order, overwriting redelivered days, and return control totals."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    log = extract.delivery_log()

    def ingest_and_compute_totals(entity: Entity) -> DataFrame:
        ingested = ingest.ingest_in_arrival_order(lake, entity, log)
        delivery_counts = Counter(delivery.ds for delivery in ingested)
        deliveries_df = from_records(
            spark,
            [
                {
                    "ds": latest.ds,
                    "file_id": latest.file_id,
                    "n_deliveries": delivery_counts[latest.ds],
                }
                for latest in ingest.get_latest_per_day(ingested)
            ],
            {"ds": "date", "file_id": "bigint", "n_deliveries": "bigint"},
        )
        amount_column = next(
            field.name for field in entity.fields if field.kind == "money"
        )
        bronze_totals_df = (
            lake.bronze(entity)
            .read()
            .groupBy("ds")
            .agg(
                count("*").alias("n_rows"),
                count_distinct(*entity.key).alias("n_ids"),
                F.sum(amount_column).cast("double").alias("total_amount"),
            )
        )
        return deliveries_df.join(bronze_totals_df, "ds", "left").fillna(
            0, ["n_rows", "n_ids"]
        )

    totals_by_entity = dict(
        zip(REGISTRY, map_concurrently(spark, ingest_and_compute_totals, REGISTRY))
    )
    return union_entities(REGISTRY, totals_by_entity.get)


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file against its entity's declared columns before ingestion."""
    log = Extract(spark, data_dir).delivery_log()
    return (
        files.check_headers(log.files, REGISTRY)
        .join(files.count_lines(log.lines(), log.widths()), "file_id", "left")
        .fillna(0, ["n_lines", "n_misfits"])
        .select(
            "file_id",
            "ds",
            "entity",
            "verdict",
            "missing_columns",
            "repeated_columns",
            "undeclared_columns",
            "n_lines",
            "n_misfits",
            datediff("arrived_at", "ds").alias("days_to_arrive"),
        )
    )


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values and flag type drift between files."""
    log = Extract(spark, data_dir).delivery_log()
    return files.detect_type_drift(
        log.files, files.infer_types(log.lines(), log.widths())
    )


def landing_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Enforce the declared schema on all usable files and return the quarantined lines with reasons."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    log = extract.delivery_log()

    def ingest_entity(entity: Entity) -> None:
        ingest.ingest(
            lake,
            entity,
            log,
            ingest.filter_valid_deliveries(log.deliveries(entity), entity),
            strict=strict,
        )

    map_concurrently(spark, ingest_entity, REGISTRY)
    quarantined_df = union_entities(
        REGISTRY, lambda entity: lake.quarantined_lines(entity).read()
    )
    return quarantined_df.select(
        "line_id", "file_id", "entity", "reason", "bad_column", "line"
    )


def landing_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read department files, filling the optional phone number and address columns with null if missing."""
    entity = DEPARTMENT_WITH_OPTIONAL_CONTACT
    optional_columns = {field.header_name for field in entity.fields if field.optional}
    lines = _read_usable_lines(spark, data_dir, entity)
    n_absent = lines.per_header(lambda header: len(optional_columns.difference(header)))
    return lines.valid_rows().select(
        "line_id", "ds", *entity.columns, n_absent.alias("n_absent")
    )


def landing_rename_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast department source columns to the declared schema, flagging failed casts."""
    entity = DEPARTMENT_UNDER_SOURCE_NAMES
    well_formed_df = _read_usable_lines(spark, data_dir, entity).fitting_rows()
    return well_formed_df.select("line_id", "ds", *entity.columns, "cast_failed")


def landing_undeclared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the values of source columns that are not in the declared schema."""
    extract = Extract(spark, data_dir)
    lake = extract.trial_lake()
    log = extract.delivery_log()

    def write_undeclared(entity: Entity) -> None:
        ingest.write_undeclared_columns(
            lake,
            entity,
            log,
            ingest.filter_valid_deliveries(log.deliveries(entity), entity),
        )

    map_concurrently(spark, write_undeclared, REGISTRY)
    undeclared_df = union_entities(
        REGISTRY, lambda entity: lake.undeclared(entity).read()
    )
    return undeclared_df.select(
        "line_id",
        "column_no",
        "entity",
        "ds",
        "entity_id",
        "column_name",
        "field_value",
    )


def _read_usable_lines(
    spark: SparkSession, data_dir: str, entity: Entity
) -> EntityLines:
    log = Extract(spark, data_dir).delivery_log()
    return ingest.read_lines(
        log, ingest.filter_valid_deliveries(log.deliveries(entity), entity), entity
    )
