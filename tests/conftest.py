import datetime as dt
import os

import duckdb
import pytest

from seriesvault.session import create_session

TABLES = ["datasets", "seasonal_codes", "measure_codes", "sector_codes", "area_codes",
          "load_runs", "observations", "responses"]


@pytest.fixture(scope="session")
def spark():
    session = create_session("tests", master="local[4]",
                             conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
