import os
from pathlib import Path

import pytest

from tests import samples
from tests.support import start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the supplied dataset of 10,000 rooms."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, ties, duplicates, hot keys and malformed text."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})
