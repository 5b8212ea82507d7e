"""Shared fixtures: a local Spark session, the test-table folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tillroll.sources.tables import SCHEMAS


def data_dir(name: str) -> str:
    """Folder of one test-table set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tillroll-test-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(sql: str, root: str) -> pd.DataFrame:
    """Run DuckDB SQL over views named like the retail tables under root."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, datetime) != isinstance(b, datetime) and isinstance(a, date) and isinstance(b, date):
        a = a.date() if isinstance(a, datetime) else a
        b = b.date() if isinstance(b, datetime) else b
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a == b
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return str(a) == str(b)


def rows_of(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol=1e-9):
    """Order-insensitive comparison of a Spark result with expected rows by column name."""
    got = rows_of(spark_df)
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    exp = [{c: _norm(v) for c, v in zip(cols, row)} for row in expected.itertuples(index=False)]
    assert len(got) == len(exp), (len(got), len(exp))

    def sort_key(r):
        ks = key or cols
        return tuple((r[k] is None, str(r[k]) if not isinstance(r[k], (int, float)) else r[k]) for k in ks)

    if key is None:
        got.sort(key=lambda r: tuple((r[k] is None, repr(_round(r[k]))) for k in cols))
        exp.sort(key=lambda r: tuple((r[k] is None, repr(_round(r[k]))) for k in cols))
    else:
        got.sort(key=sort_key)
        exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        for c in cols:
            assert _close(g[c], e[c], tol), (c, g, e)


def _round(v):
    if isinstance(v, float):
        return round(v, 6)
    return v
