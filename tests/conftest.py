from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from duckdb import DuckDBPyConnection
from pyspark.sql import SparkSession

from alongside.session import build_session
from alongside.sources import scratch
from tests.support import open_dataset


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session with a time zone far from UTC to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(data_dir: str) -> DuckDBPyConnection:
    return open_dataset(data_dir)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate result materialized during the test."""
    plans, original_store = [], scratch._store

    def record_plan_and_store(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args)

    monkeypatch.setattr(scratch, "_store", record_plan_and_store)
    return plans
