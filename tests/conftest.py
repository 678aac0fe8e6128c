import os
from pathlib import Path

import pytest

from hourmart.registry import QUERIES
from hourmart.session import build_session
from hourmart.storage.tables import Warehouse
from tests import messy_firm, small_firm
from tests.helpers import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time to expose timezone-dependent logic.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample dataset at its three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    return messy_firm.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_source(tmp_path_factory):
    """Factory that writes the `small_firm` dataset with any table overrides and returns its path."""

    def write_dataset(**overrides) -> str:
        return write_source(
            tmp_path_factory.mktemp("small"), **small_firm.tables(**overrides)
        )

    return write_dataset


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a named query on a source containing only the given rows."""
    return lambda name, **tables: QUERIES[name](
        spark, write_source(tmp_path_factory.mktemp("rows"), **tables)
    )


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
