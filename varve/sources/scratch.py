"""Temporary storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from varve.errors import VarveError
from varve.sources.location import FreshFolder, Location


class ScratchFolder(FreshFolder):
    """A temporary directory under ``spark.checkpoint.dir``.

    It is deleted when its ``with`` block exits, or otherwise at application shutdown.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(Location(spark, get_checkpoint_dir(spark)), f"varve-{label}")
        self.remove_at_exit()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write the rows to Parquet and read them back, to avoid recomputation and truncate lineage."""
        folder = FreshFolder(self, "rows")
        rows.write.mode("append").parquet(folder.uri)
        return self.spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def written_out(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a block, so Spark has size statistics for join planning.

    If they fit within the broadcast threshold, Spark broadcasts them and avoids shuffling the other
    side. Otherwise it uses a shuffle join.
    """
    with ScratchFolder(rows.sparkSession, "written") as scratch:
        yield scratch.keep(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows until application shutdown, for lazy results that read them more than once."""
    return ScratchFolder(rows.sparkSession, "kept").keep(rows)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise VarveError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
