"""Shared fixtures: a local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from txsentry.session import local_session

TABLES = ["accounts", "logins", "transfers", "transfer_feed", "transfer_arrivals", "disputes", "screen_requests"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("txsentry-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txsentry-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return str(data_dir / "odd")


def duck_rows(location: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(location) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
