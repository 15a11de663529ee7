import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from puzzleshelf.operators.skew import HOT_ROWS_SETTING
from puzzleshelf.plans.storage import PARTITION_KEYS_SETTING
from puzzleshelf.session import create_session
from puzzleshelf.sources.scratch import CHECKPOINT_SETTING

pytest.register_assert_rewrite("tests.helpers")

# Exercise the large-data code paths on small tables: disable automatic broadcast joins, lower the
# hot-key threshold, skip partition coalescing, and split published tables into several partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_ROWS_SETTING: "2",
    PARTITION_KEYS_SETTING: "2500",
}


def pytest_addoption(parser) -> None:
    parser.addoption(
        "--scale", default="sf0.01", help="the sample tables to use in TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, pytestconfig) -> str:
    return str(data_root / pytestconfig.getoption("scale"))


@pytest.fixture(scope="module")
def run_cases(spark: SparkSession, request):
    """Run a check for each selected parametrized case in the module, each in its own SparkSession.

    Small queries spend most of their time in single-threaded planning, so cases run concurrently.
    The yielded function submits the checks and returns their futures keyed by test name.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:

        def submit_cases(check: Callable[..., None]) -> dict[str, Future]:
            return {
                case.name: pool.submit(
                    check, spark.newSession(), **case.callspec.params
                )
                for case in request.session.items
                if case.module is request.module and hasattr(case, "callspec")
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def root(tmp_path: Path) -> str:
    """Return the path of a job output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession):
    """Override session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_SETTINGS)
