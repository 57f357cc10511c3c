"""Shared pytest fixtures, including the Spark session and input table folders."""

import os
from pathlib import Path

import pytest

from peerlake.session import build_session
from peerlake.sources.table import Snapshot
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.rows import write_tables
from tests.support.stops import CommitFaultInjector

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use a DST zone other than UTC or the trading desk's.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Spread even small inputs over several tasks to exercise cross-partition logic.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stops(monkeypatch) -> CommitFaultInjector:
    return CommitFaultInjector(monkeypatch)


@pytest.fixture
def folders_read(monkeypatch) -> list[str]:
    """Record the path of every table folder read through `Snapshot.read`."""
    read_paths, original_read = [], Snapshot.read

    def spy_read(snapshot, folders=None):
        requested_folders = snapshot.folders if folders is None else folders
        read_paths.extend(
            f"{snapshot.table.location}/{folder}" for folder in requested_folders
        )
        return original_read(snapshot, folders)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    return read_paths
