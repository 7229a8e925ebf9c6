"""Fixtures for the shared Spark session and the datasets used in query comparison tests."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from routebeat.demand.boosting import DEFAULT_TREES
from routebeat.demand.queries import train_demand_model
from routebeat.session import build_session
from tests.support import dirty
from tests.support.tables import write_inputs


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="data to compare every query on: a folder of TEST_DATA_DIR, 'empty' or 'dirty-<seed>'; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("data", None) or ["dirty-1"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the directory of the smallest realistic dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which every input table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return the directory of each dataset selected with `--data`."""
    dataset_type, _, seed = request.param.partition("-")
    if dataset_type == "dirty":
        return write_inputs(tmp_path_factory.mktemp("dirty"), **dirty.tables(int(seed)))
    if dataset_type == "empty":
        return request.getfixturevalue("empty_dir")
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="session")
def trained(spark, sample_dir, tmp_path_factory):
    """Train the full model on the sample and return its `folder`, `settings` and `comparison` with the baseline."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    settings = DEFAULT_TREES
    comparison = train_demand_model(
        spark, sample_dir, model_dir, settings=settings
    ).collect()
    return SimpleNamespace(folder=model_dir, settings=settings, comparison=comparison)
