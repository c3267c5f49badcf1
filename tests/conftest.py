import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables
from walletwatch.session import build_session
from walletwatch.sources.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Some tests aggregate stage metrics, so Spark must retain every stage during a long session.
            "spark.ui.retainedStages": "100000",
            # A time zone with daylight saving exposes any step that shifts timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), files=2, **awkward)


@pytest.fixture(scope="session")
def reordered_dir(tmp_path_factory, awkward) -> str:
    """Write the same rows as `awkward_dir` in reverse order, split across a different number of files."""
    reversed_tables = {name: rows[::-1] for name, rows in awkward.items()}
    return write_tables(
        tmp_path_factory.mktemp("reordered"), files=3, **reversed_tables
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to get the query plans used for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Provide a context manager that crashes a job after it writes its files but before it commits them."""

    def raise_crash(*_, **__):
        raise SimulatedCrash

    @contextmanager
    def crash_on_commit():
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Store, "commit", raise_crash)
            yield

    return crash_on_commit
