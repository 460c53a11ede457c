"""Shared fixtures: one local Spark session and the test lake folders.

The folder holding the sf0.001, sf0.01 and sf0.1 lakes comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from opsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="opsight-ckpt-")
    s = build_session("local[*]", 8, **{"spark.checkpoint.dir": ckpt})
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_lake(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def lake(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of a lake folder as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    return con


def _norm(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == "boolean":
            df[c] = df[c].astype(object).where(df[c].notna(), None)
        elif df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: str([x for x in v])
                if isinstance(v, (list, np.ndarray))
                else (str(v.asDict()) if hasattr(v, "asDict") else (str(v) if isinstance(v, dict) else v))
            )
    return df.sort_values(keys).reset_index(drop=True)


def assert_frames_equal(got: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9):
    """Row-for-row equality after sorting by ``keys``; floats within ``rtol``."""
    expected = expected[list(got.columns)]
    g, e = _norm(got, keys), _norm(expected, keys)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy()
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5].tolist()}"


def assert_matches_sql(df, sql: str, root: str, keys: list[str], rtol: float = 1e-9):
    assert_frames_equal(df.toPandas(), duck(root).execute(sql).df(), keys, rtol)
