"""Replay stored tables through a streaming job in batches to simulate incoming data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from varve.concurrency import map_concurrently
from varve.sources.location import FreshFolder
from varve.sources.scratch import ScratchFolder
from varve.sources.tables import collect_distinct_days
from varve.streaming.runner import read_parquet_stream

NUM_REPLAY_BATCHES = 3


def scattered(_rows: DataFrame) -> Column:
    """Assign rows to batches round-robin, so days, keys and duplicates all arrive out of order."""
    return monotonically_increasing_id() % NUM_REPLAY_BATCHES


def in_order_of_day(rows: DataFrame) -> Column:
    """Assign rows to batches by consecutive date range, keeping each day in a single batch."""
    days = collect_distinct_days(rows)
    boundaries = [
        days[len(days) * i // NUM_REPLAY_BATCHES]
        for i in range(1, NUM_REPLAY_BATCHES)
        if days
    ]
    return sum(((col("ds") >= day).cast("int") for day in boundaries), lit(0))


def replay(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    assign_batch: Callable[[DataFrame], Column] = scattered,
) -> None:
    """Replay all rows through the query that ``start_query`` builds from one stream per table.

    The query is restarted for each batch, so every batch exercises stopping and resuming.
    """
    spark = tables[0].sparkSession
    with ScratchFolder(spark, "replay") as scratch:
        sources = map_concurrently(
            spark, lambda df: _ReplaySource(scratch, df, assign_batch(df)), tables
        )
        for batch_index in range(NUM_REPLAY_BATCHES):
            start_query(
                *[source.after_releasing(batch_index) for source in sources]
            ).awaitTermination()


class _ReplaySource:
    def __init__(self, scratch: ScratchFolder, rows: DataFrame, batch_col: Column):
        self._spark = rows.sparkSession
        self._schema = dict(rows.dtypes)
        self._waiting = FreshFolder(scratch, "waiting")
        self._inbox = FreshFolder(scratch, "inbox")
        writer = rows.withColumn("instalment", batch_col).write.partitionBy(
            "instalment"
        )
        writer.mode("append").parquet(self._waiting.uri)

    def after_releasing(self, batch_index: int) -> DataFrame:
        partition_dir = self._waiting / f"instalment={batch_index}"
        if partition_dir.exists():
            partition_dir.move_to(self._inbox / str(batch_index))
        return read_parquet_stream(self._spark, self._inbox.uri, self._schema)
