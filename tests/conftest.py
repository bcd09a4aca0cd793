import os
from pathlib import Path

import pytest

from pollspark import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="pollspark-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return Path(os.environ["TEST_DATA_DIR"])
