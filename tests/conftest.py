"""Shared fixtures: one local Spark session, the test tables and a DuckDB view set.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from transitlake.session import build_session


def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="transitlake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_dir() / "sf0.001")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="transitlake-test-")
