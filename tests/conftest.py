import os
from pathlib import Path

import pytest
from tests.support.comparison import SqlResults
from tests.support.roughen import inject_nulls_and_duplicates
from tests.support.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def raw_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of the sf0.01 tables with injected nulls and duplicate rows."""
    return inject_nulls_and_duplicates(
        data_root / "sf0.01", tmp_path_factory.mktemp("raw")
    )


@pytest.fixture(scope="session")
def sql(raw_dir) -> SqlResults:
    return SqlResults(raw_dir)
