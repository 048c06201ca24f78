"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from hearthline.session import build_session
from hearthline.sources.tables import FEEDS, TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="hearthline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests may run where no shared checkpoint folder is configured.
        folder = session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="hearthline-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="hearthline-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in [*TABLES, *FEEDS]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[str]:
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


def assert_same_rows(df, sql: str, con) -> None:
    """The DataFrame and the SQL return the same multiset of rows (floats to 6 places)."""
    got = normalized(df.collect())
    want = normalized(con.execute(sql).fetchall())
    missing = sorted(set(want) - set(got))[:5]
    extra = sorted(set(got) - set(want))[:5]
    assert got == want, f"rows differ ({len(got)} vs {len(want)}); missing {missing}; extra {extra}"
