"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from squadlake.session import build_session
from squadlake.sources.lake import Lake, Load
from tests.support.made_up import DirtyDataGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    warehouse_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables that resemble a real club's data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables() -> dict[str, list[dict]]:
    return DirtyDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, dirty_tables) -> str:
    """Directory of small synthetic tables with many edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("dirty"), **dirty_tables)


@pytest.fixture(scope="session", params=["sample_dir", "dirty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that fails a load after it writes its files but before it commits."""

    @contextmanager
    def fail_before_commit(label: str) -> Iterator[None]:
        original_load = Lake.load

        @contextmanager
        def failing_load(lake: Lake, name: str) -> Iterator[Load]:
            with original_load(lake, name) as load:
                yield load
                if name == label:
                    load.row_counts()
                    raise OSError("stopped on purpose")

        with monkeypatch.context() as patch:
            patch.setattr(Lake, "load", failing_load)
            yield

    return fail_before_commit
