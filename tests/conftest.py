"""Shared test fixtures, including the local Spark session and datasets."""

import os
from pathlib import Path

import pytest

from mandilake.session import build_session
from mandilake.sources.warehouse import Transaction, Warehouse
from tests.builders import write_data_set
from tests.odd_rows import build_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_data_set(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_data_set(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small shuffles keep all their partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes the next transaction writing a given table fail after writing its files."""
    original_publish = Transaction._publish

    def inject_failure(table):
        def fail_once(transaction):
            if str(table) not in transaction._changes:
                return original_publish(transaction)
            transaction.read(table)
            monkeypatch.setattr(Transaction, "_publish", original_publish)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Transaction, "_publish", fail_once)

    return inject_failure
