import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyrank.operators.skew import ROWS_PER_SLICE_SETTING
from tallyrank.session import build_session
from tests import odd_tables
from tests.builders import write_data_dir


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="also run every query on every kind of input",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--exhaustive"):
        for item in items:
            if "exhaustive" in item.keywords:
                item.add_marker(pytest.mark.skip(reason="runs only with --exhaustive"))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tallyrank tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            # Tests run thousands of small plans once each, so higher JIT tiers never pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def calls_of(monkeypatch):
    """Spy on a module's function for one test, recording the return value of each call."""

    def spy_on(module, name: str) -> list:
        original, results = getattr(module, name), []

        def wrapper(*args):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy_on


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-table plans: disable auto-broadcast and partition coalescing, and salt hot keys."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            ROWS_PER_SLICE_SETTING: "3",
        }
    )


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd tables"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
