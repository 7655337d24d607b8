"""Shared test fixtures, including the local Spark session and sample data directories."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgertide.session import build_session
from ledgertide.sources.keyed_table import KeyedTable
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Tests run many tiny plans once each, so the optimizing JIT is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose accidental time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def files_read(monkeypatch) -> set[Path]:
    """Record the input files of the key lookups made through ``KeyedTable.matching``."""
    files = set()
    original_matching = KeyedTable.matching

    def matching_spy(table, rows, on):
        matched_df = original_matching(table, rows, on)
        files.update(Path(urlparse(uri).path) for uri in matched_df.inputFiles())
        return matched_df

    monkeypatch.setattr(KeyedTable, "matching", matching_spy)
    return files
