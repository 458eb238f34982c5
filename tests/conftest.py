import os

import pytest

from dimflow.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="dimflow-tests", shuffle_partitions=8)
    yield session
    session.stop()
