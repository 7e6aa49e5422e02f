"""The CLI command registry and wrappers that adapt jobs to the CLI."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from varve import hr
from varve.entities import Entity, Registry
from varve.errors import FailedChecks, MissingLoad
from varve.jobs import (
    catch_up,
    chain,
    export,
    guard,
    ingest,
    late,
    maintenance,
    merge,
    migrate,
    onboard,
    privacy,
    quality,
    rehearse,
    reports,
    views,
)
from varve.jobs.current_table import CurrentTable
from varve.jobs.incremental_report import IncrementalReport
from varve.jobs.transactions import TransactionalLake
from varve.operators.audits import find_integrity_violations
from varve.plans.catalog import named_queries
from varve.sources.frames import history_schema, load_schema
from varve.sources.lake import Lake
from varve.sources.versioned import RETAINED_VERSIONS
from varve.streaming.changes import LiveReport, SalaryAlerts, ServingTable
from varve.streaming.file_drop import watch_landing
from varve.streaming.loads import monitor_loads, stream_to_bronze
from varve.streaming.runner import read_parquet_stream

MAX_DISPLAY_ROWS = 50


def _update_report(lake: Lake, day: date) -> None:
    """Publish the report for a date incrementally, reading only changes since the last update."""
    report = IncrementalReport(lake)
    reports.current_report_table(lake).replace(report.read(report.advance_to(day)))


def _update_current(lake: Lake, entity: Entity, day: date) -> None:
    """Merge changes up to a date into the entity's materialized current table."""
    CurrentTable(lake, entity).merge_until(day)


def _commit(lake: Lake) -> None:
    """Commit silver and gold as a single version per pending date, blocking mass deletions."""
    TransactionalLake(lake).commit_pending()


def _list_versions(lake: Lake) -> None:
    """List the committed versions of silver and gold with live key counts per entity."""
    for snapshot in TransactionalLake(lake).versions():
        live_counts = {
            entity.name: progress.n_live
            for entity, progress in snapshot.progress.items()
        }
        print(snapshot.version.number, snapshot.action, snapshot.day, live_counts)


def _roll_back(lake: Lake, version: int) -> None:
    """Roll back the versioned silver and gold tables to an earlier version."""
    TransactionalLake(lake).roll_back(version)


def _list_superseded_folders(lake: Lake, keep: int = RETAINED_VERSIONS) -> None:
    """List state folders not referenced by recent versions. Delete them only when no job is running."""
    for store in lake.stores():
        for folder in store.superseded(keep):
            print(folder.uri)


def _check_load(lake: Lake, entity: Entity, day: date, strict: bool = False) -> None:
    """Run data quality, referential integrity and completeness checks on a load."""
    if not lake.bronze(entity).has_day(day):
        raise MissingLoad(f"bronze has no {entity.name} load for {day}")
    quality.check_loads(lake, entity.on(day), day, day)
    quality.check_references(lake, entity.on(day), day, day)
    (completeness,) = guard.check_completeness_against_silver(lake, entity, day, day)
    if not completeness.accepted:
        print(
            f"The load lacks {completeness.n_missing} of the keys in silver ({completeness.missing_share:.0%})."
        )
    failures = [
        not completeness.accepted,
        _show_if_nonempty(
            quality.rule_results_table(lake, entity)
            .read_days([day])
            .filter("NOT passed")
        ),
        _show_if_nonempty(
            quality.reference_results_table(lake, entity)
            .read_days([day])
            .filter("n_dangling_rows > 0")
        ),
    ]
    if strict and any(failures):
        raise FailedChecks(f"the {entity.name} load of {day} fails its checks")


def _check_learned_rules(lake: Lake, entity: Entity, day: date | None = None) -> None:
    """Infer data quality rules from earlier loads and show those that a load violates."""
    _write_or_show(quality.check_learned_rules(lake, entity, day).filter("broken"))


def _audit(lake: Lake, entity: Entity, strict: bool = False) -> None:
    """Count integrity violations in the silver change history, by rule."""
    violations_df = find_integrity_violations(lake.silver(entity).read(), entity)
    if _show_if_nonempty(violations_df.groupBy("rule_name").count()) and strict:
        raise FailedChecks(f"the {entity.name} history fails its audit")


def _migrate(lake: Lake, entity: Entity, folder: str, layer: str = "bronze") -> None:
    """Migrate daily Parquet partitions with schema drift, casting columns to the declared types."""
    migrate.migrate(
        folder, lake.bronze(entity) if layer == "bronze" else lake.silver(entity)
    )


def _watch(
    lake: Lake,
    application: str = hr.APPLICATION,
    every: str | None = None,
    guard: bool = False,
) -> None:
    """Watch the landing zone and run the pipeline as files arrive."""
    watch_landing(lake, application, every, report=True, guard=guard).awaitTermination()


def _stream_loads(
    lake: Lake, entity: Entity, feed: str, every: str | None = None
) -> None:
    """Deduplicate a stream of load rows and write it to bronze."""
    stream_df = read_parquet_stream(lake.spark, feed, load_schema(entity))
    stream_to_bronze(lake, entity, stream_df, every).awaitTermination()


def _stream_monitor(lake: Lake, feed: str, every: str | None = None) -> None:
    """Maintain running data quality metrics for a stream of employee load rows."""
    monitor_loads(
        lake, read_parquet_stream(lake.spark, feed, load_schema(hr.EMPLOYEE)), every
    ).awaitTermination()


def _stream_current(
    lake: Lake, entity: Entity, feed: str, every: str | None = None
) -> None:
    """Maintain a serving table of current rows from a change feed."""
    changes_df = read_parquet_stream(lake.spark, feed, history_schema(entity))
    ServingTable(lake, entity).start(changes_df, every).awaitTermination()


def _stream_report(lake: Lake, feed: str, every: str | None = None) -> None:
    """Refresh the report from the change feeds in the employee and department subfolders."""
    change_streams = [
        read_parquet_stream(lake.spark, f"{feed}/{e.name}", history_schema(e))
        for e in reports.ENTITIES
    ]
    LiveReport(lake).start(
        LiveReport.combine(*change_streams), every
    ).awaitTermination()


def _stream_alerts(lake: Lake, feed: str, every: str | None = None) -> None:
    """Write an alert for each large salary change in an employee change feed."""
    SalaryAlerts(lake).start(
        read_parquet_stream(lake.spark, feed, SalaryAlerts.INPUT), every
    ).awaitTermination()


def _infer_entity(lake: Lake, name: str, file: str, key: Sequence[str] = ()) -> None:
    """Print a draft entity definition inferred from a sample file."""
    print(Registry([onboard.infer_entity(lake.spark, name, file, key)]).to_json())


def _run_sql(
    lake: Lake, statement: str, day: date | None = None, target: str | None = None
) -> None:
    """Run SQL against the lake's views, such as employee and employee_history."""
    views.create_views(lake, day)
    _write_or_show(lake.spark.sql(statement), target)


def _run_query(lake: Lake, query: str, data: str, target: str | None = None) -> None:
    """Run a named query against an extract or a lake without modifying it."""
    _write_or_show(named_queries()[query](lake.spark, data), target)


def _show_if_nonempty(df: DataFrame) -> bool:
    """Show the DataFrame and return True if it has rows; otherwise return False."""
    has_rows = not df.isEmpty()
    if has_rows:
        _write_or_show(df)
    return has_rows


def _write_or_show(df: DataFrame, target: str | None = None) -> None:
    if target:
        df.write.parquet(target)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


COMMANDS: dict[str, Callable[..., object]] = {
    # Daily pipeline
    "ingest": ingest.ingest_day,
    "ingest-all": ingest.ingest_landed,
    "merge": merge.merge_day,
    "report": reports.publish,
    "report-as-of": reports.publish_as_of,
    "run": chain.run_landed_days,
    "run-dropped": chain.run_fixed_path,
    "catch-up": catch_up.catch_up_all,
    "update-report": _update_report,
    "update-current": _update_current,
    "commit": _commit,
    # Data quality
    "check": _check_load,
    "check-learned": _check_learned_rules,
    "audit": _audit,
    # Repair and recovery
    "rebuild": merge.rebuild_history,
    "rebuild-guarded": guard.rebuild_from_sound_loads,
    "merge-late": late.merge_guarded,
    "splice": late.splice_day,
    "repair": maintenance.repair,
    "versions": _list_versions,
    "roll-back": _roll_back,
    # Maintenance
    "snapshot": maintenance.take_snapshot,
    "compact": maintenance.compact,
    "expire": maintenance.expire,
    "consolidate": maintenance.consolidate,
    "superseded": _list_superseded_folders,
    "mask": privacy.publish_masked,
    "erase": privacy.erase_leavers,
    "export": export.export_day,
    "migrate": _migrate,
    # Streaming
    "watch": _watch,
    "stream-loads": _stream_loads,
    "stream-monitor": _stream_monitor,
    "stream-current": _stream_current,
    "stream-report": _stream_report,
    "stream-alerts": _stream_alerts,
    # Development and ad hoc queries
    "rehearse": rehearse.drop_made_up_load,
    "describe": _infer_entity,
    "sql": _run_sql,
    "query": _run_query,
}

# These commands use the lake's SparkSession but none of its tables.
COMMANDS_WITHOUT_LAKE = {"describe", "query"}
