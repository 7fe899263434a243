"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from marketbars.session import create_session
from marketbars.settings import BROADCAST_BYTES, JOIN_CELL_ROWS, SLICE_ROWS
from tests.awkward_market import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_session(
        "marketbars tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """Directory of the smallest sample dataset."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def market_dir(data_root: str) -> str:
    """Directory of a sample dataset with enough companies for search and ranking tests."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of a small generated dataset with many edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(folder)
    return str(folder)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Force the code paths for large, skewed tables: sliced series and salted joins."""
    configure(SLICE_ROWS.key, 20)
    configure(BROADCAST_BYTES.key, -1)
    configure(JOIN_CELL_ROWS.key, 10)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def check_each(subtests: pytest.Subtests) -> Callable[[dict, Callable], None]:
    """Run a check as one subtest per named case, concurrently as planning dominates small jobs."""

    def run_subtests(cases: dict, check: Callable) -> None:
        with ThreadPoolExecutor(max_workers=6) as pool:
            futures = {name: pool.submit(check, case) for name, case in cases.items()}
        for name, future in futures.items():
            with subtests.test(name):
                future.result()

    return run_subtests
