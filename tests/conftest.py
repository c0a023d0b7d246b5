from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from factorloom import Warehouse, build_session
from tests.landing import Record, write_landing_tables
from tests.messy_market import MessyMarketGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[Record]]:
    return MessyMarketGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def messy_landing(
    tmp_path_factory: pytest.TempPathFactory, messy_tables: dict[str, list[Record]]
) -> str:
    return write_landing_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture
def warehouse_with(spark: SparkSession, tmp_path: Path) -> Callable[..., Warehouse]:
    """Return a factory that appends landing rows and reopens the test's warehouse as a new process would."""

    def open_warehouse(**tables: Iterable[Record]) -> Warehouse:
        return Warehouse(
            spark,
            write_landing_tables(tmp_path / "landing", **tables),
            str(tmp_path / "warehouse"),
        )

    return open_warehouse
