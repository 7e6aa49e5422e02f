"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Many-to-one joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Expressions are generated per declared column; recording a call site for each is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every day and batch runs the same plans. These two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(
    app_name: str = "varve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, resources and storage access come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
