"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from postveil.operators.detection import built_in_finders
from postveil.operators.redaction import Policy
from postveil.session import build_session
from tests.builders import PLACES


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Disable AQE broadcast joins and partition coalescing so small inputs run like large ones."""
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def policy(spark: SparkSession) -> Policy:
    """Return the default policy, with ``PLACES`` as its gazetteer."""
    return Policy(
        built_in_finders(
            spark.createDataFrame([(name,) for name in PLACES], "name string")
        )
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory under TEST_DATA_DIR that holds the input tables for the queries."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01"))
    )


@pytest.fixture(scope="session")
def table_rows(data_dir: str) -> Callable[[str], list[dict]]:
    """Return a function that reads a test table without Spark."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture
def duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield an in-process DuckDB connection with a view for each test table."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        yield connection
