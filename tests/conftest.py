import os

import duckdb
import pytest

from placerank.session import build_session

TABLES = ["businesses", "reviews", "tips", "stream_messages", "dump_lines", "user_requests", "geo_requests",
          "busy_geo_requests"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", shuffle_partitions=8)
    # Tests run locally: give the session its own checkpoint folder when none is configured.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(tiny):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tiny}/{t}.parquet')")
    return con
