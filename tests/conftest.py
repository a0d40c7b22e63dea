import os
from pathlib import Path

import pytest

from tickerscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tickerscope-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return str(data_root / "sf0.01")
