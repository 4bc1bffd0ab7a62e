import os
import tempfile

import pytest

from feedweave.session import build_session

TABLE_NAMES = ["post_topics", "accounts", "signup_requests", "topic_messages", "post_events",
               "user_recommendations", "als_candidates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="feedweave-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_over(folder: str):
    """A DuckDB connection with each table of ``folder`` as a view of its name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    con = duck_over(folder)
    yield folder, con
    con.close()
