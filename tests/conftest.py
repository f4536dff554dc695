"""Shared fixtures: one local Spark session and DuckDB views over the landed tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from faregate.session import local_session

TABLES = ("yellow_trips", "stored_trips", "weather_docs", "taxi_zones", "permits", "poi_docs")


def tables_dir(scale: str = "sf0.01") -> str:
    """The folder of landed tables at one scale, under TEST_DATA_DIR."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("faregate-tests", cores=4, shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return tables_dir()


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    yield con
    con.close()
