"""Shared fixtures: one local Spark session, the test-data folders and a row comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from feedloom.session import build_session, checkpoint_dir

LANDING_TABLES = ("league_feed", "team_feed", "standing_feed", "final_leagues", "final_teams", "final_venues",
                  "final_countrys")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="feedloom-tests",
                            extra={"spark.driver.memory": "6g"})
    checkpoint_dir(session, fallback_parent=tempfile.mkdtemp(prefix="feedloom-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duck_rows(sql: str, base: str, tables=LANDING_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(df, sql: str, base: str):
    """The Spark frame and the reference SQL hold the same multiset of rows, columns by name."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    idx = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    sc, dc = Counter(s_rows), Counter(d_rows)
    only_spark = list((sc - dc).elements())[:5]
    only_duck = list((dc - sc).elements())[:5]
    assert not only_spark and not only_duck, f"only in spark: {only_spark}\nonly in reference: {only_duck}"
    assert len(s_rows) == len(d_rows)
