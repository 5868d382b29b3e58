"""Shared fixtures: one local Spark session and DuckDB views over the extracts."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from flightops.schema import DETAIL_SCHEMAS, SCHEMAS
from flightops.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="flightops-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flightops-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_views(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*SCHEMAS, *DETAIL_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="flightops-test-")
