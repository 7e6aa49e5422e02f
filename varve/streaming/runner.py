"""Run streaming queries that apply micro-batches to the lake's tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from varve.sources.frames import Schema, to_ddl
from varve.sources.lake import Lake
from varve.sources.versioned import Tables


def read_parquet_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Recursively read Parquet files added under ``path`` as a stream with the given schema."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query using the checkpoint identified by ``name``.

    Args:
        trigger_interval: An interval such as ``"1 minute"``. If omitted, the query stops after
            processing all available data.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.checkpoint(name).uri)
        .trigger(**trigger)
        .foreachBatch(apply_batch)
        .start()
    )


class TableStream(ABC):
    """Base class for streams that store their state in tables, with one version per micro-batch.

    Per-key state must never expire, since changes can arrive arbitrarily late. State stored in tables
    is updated with joins and aggregations, which pre-aggregate a hot key before the shuffle, whereas a
    stateful function would receive all rows for that key in one task. Other jobs can also read the tables.
    """

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.name = name
        self.store = lake.store(name)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            self.lake, self.name, stream_df, self.apply_batch, trigger_interval
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch idempotently, skipping it if it is already committed."""
        parent = self.store.latest()
        if parent is None or parent.note["batch_id"] < batch_id:
            tables = self.advance(parent.tables if parent else {}, batch_df, batch_id)
            self.store.commit(parent, tables, batch_id=batch_id)
            self.store.discard_superseded()

    @abstractmethod
    def advance(self, tables: Tables, batch_df: DataFrame, batch_id: int) -> Tables:
        """Stage and return the tables with ``batch_df`` applied. ``tables`` is empty for the first batch."""

    def committed(self) -> Tables:
        """Return the tables as of the last committed batch."""
        version = self.store.latest()
        return version.tables if version else {}
