from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_extract import write_extract, write_edge_case_extract
from varve import Lake
from varve.session import start_session

SAMPLES = {"sample": "sf0.001", "larger": "sf0.01"}

SPARK_CONF = {
    # Use four cores and retry a failed task once.
    "spark.master": "local[4,2]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Tests run thousands of tiny jobs, for which the JVM's optimising compiler only adds overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session("varve-tests", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class Extracts(dict):
    """Extract directories by name. Requesting a sample skips the test if ``TEST_DATA_DIR`` is unset."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample extracts")
        return str(Path(os.environ["TEST_DATA_DIR"], SAMPLES[name]))


@pytest.fixture(scope="session")
def extracts(tmp_path_factory: pytest.TempPathFactory) -> Extracts:
    """Provide the extracts for query tests: generated edge-case and empty extracts, plus the ``SAMPLES``."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    return Extracts(
        odd=write_edge_case_extract(edge_case_dir, seed=1),
        empty=write_extract(empty_dir),
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: Mapping[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture[str]) -> Callable[[DataFrame], str]:
    """Provide a function that executes a query and returns its final adaptive (AQE) plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
