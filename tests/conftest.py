"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from textlab.session import build_session, ensure_checkpoint_dir

TABLES = ["petition_posts", "petition_votes", "petition_exports", "petition_answers", "stop_terms"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, "textlab-tests",
                            extra={"spark.ui.showConsoleProgress": "false"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(dataset: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``dataset`` registered as views."""
    if dataset not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(dataset)}/{t}.parquet')")
        _DUCK[dataset] = con
    return _DUCK[dataset]
