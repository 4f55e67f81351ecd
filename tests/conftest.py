"""Shared fixtures: one local Spark session and DuckDB over the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and ``odd``, a small
copy with nulls, repeats and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from quarry.session import checkpoint_root

    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dirs(root: str, names=("sf0.001", "sf0.01", "odd")) -> list[str]:
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return repr(tuple(round(x, 3) if isinstance(x, float) and not math.isnan(x) else x for x in row))


def duck(sql: str, folder: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same_rows(df, sql: str, folder: str, rel: float = 1e-9):
    """``df`` and the SQL agree on column names and on rows, in any order."""
    cols, want = duck(sql, folder)
    assert df.columns == cols
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for x, y in zip(g, w):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y)), (g, w)
            else:
                assert x == y, (g, w)
