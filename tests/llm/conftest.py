import pytest

from dimflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="dimflow-llm-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs or (doc_id, text, source) rows.

    Its other columns have names that the operators use inside.
    """
    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "s", "x", 1, "y") for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, row string, size int, position string")

    return make
