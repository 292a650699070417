import os
from pathlib import Path

import pytest

from peerlake import build_session
from peerlake.operators.ordered import MIN_SLICE_ROWS_SETTING
from peerlake.session import session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Sample dataset with about 500 peers."""
    return Dataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    """Sample dataset with about 5,000 peers."""
    return Dataset(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small edge-case dataset with many nulls, ties, duplicates and constraint violations."""
    return Dataset.write(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_dataset(tmp_path_factory):
    """Return a factory that writes rows (tuples or dicts) by table. Omitted tables are empty."""
    return lambda **tables: Dataset.write(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: split groups into slices and disable auto-broadcast."""
    settings = {
        MIN_SLICE_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
