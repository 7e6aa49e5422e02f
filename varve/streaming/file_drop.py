"""Watch a landing zone and ingest each delivered file through bronze into silver."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery

from varve.jobs.chain import EntityPipeline, run_entity_pipelines
from varve.sources.lake import Lake
from varve.streaming.runner import start


def watch_landing(
    lake: Lake,
    application: str,
    every: str | None = None,
    *,
    report: bool = False,
    guard: bool = False,
) -> StreamingQuery:
    """Ingest the files for an application's entities in arrival order.

    A load must be processed as a whole, so the stream tracks file paths rather than lines. Each new
    delivery is then read in full, with parallelism that scales with its size. Processed files are
    archived by outcome, so a replayed batch skips them.

    Args:
        report: also publish the gold report for each day that both of its entities have reached.
        guard: hold back a load that deletes more than 20% of the keys.
    """
    zone = lake.landing(application)
    zone.inbox.make_folder()
    files = (
        lake.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        # Uploads keep their original modification time, so files must not be skipped based on age.
        .option("maxFileAge", "36500d")
        .load(zone.inbox.uri)
    )
    file_id = regexp_extract("path", r".*/delivery=(-?\d+)/ds=", 1).try_cast("bigint")

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        file_ids = {row.file_id for row in batch.distinct().collect()}
        _process_deliveries(lake, application, file_ids, report, guard)

    return start(
        lake,
        f"{application}_file_drop",
        files.select(file_id.alias("file_id")),
        apply_batch,
        every,
    )


def _process_deliveries(
    lake: Lake, application: str, file_ids: Collection[int], report: bool, guard: bool
) -> None:
    zone = lake.landing(application)
    entities = [entity for entity in lake.registry if entity.application == application]
    deliveries = [
        delivery for delivery in zone.deliveries() if delivery.file_id in file_ids
    ]
    for delivery in deliveries:
        if not any(entity.owns(delivery.file_name) for entity in entities):
            zone.archive(delivery, "unregistered")
    pipelines = [
        EntityPipeline(
            lake,
            entity,
            zone,
            [d for d in deliveries if entity.owns(d.file_name)],
            guard,
        )
        for entity in entities
    ]
    run_entity_pipelines(lake, pipelines, report=report)
