"""Shared fixtures: one local Spark session, the test-data folder and an in-process SQL engine."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tidemart.session import local_session

RAW_TABLES = (
    "shop_orders",
    "shop_customers",
    "shop_products",
    "shop_sellers",
    "order_items",
    "order_payments",
    "order_reviews",
)
LANDED_TABLES = tuple(f"landed_{t.removeprefix('shop_')}" for t in RAW_TABLES)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tidemart-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemart-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new, empty folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sql_engine(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process SQL engine with the raw tables of ``folder`` as views under their own names."""
    con = duckdb.connect()
    for t in RAW_TABLES + LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)
