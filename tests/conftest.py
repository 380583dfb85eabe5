"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest

from thermoloop.schemas import TABLES
from thermoloop.session import build_session


def data_dir(name: str) -> str:
    """A test data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thermoloop-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for the tables one test writes."""
    return tempfile.mkdtemp(prefix="thermoloop-test-")


def duck_query(sf_dir: str, sql: str):
    """Run expected-result SQL in DuckDB over the project tables of ``sf_dir``; returns pandas."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(sf_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(pdf, key):
    import pandas as pd

    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(type).eq(bool).all() and s.notna().any()):
            out[c] = s.astype("boolean")
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_float_dtype(s):
            if pd.api.types.is_float_dtype(s) and not (s.dropna() % 1 == 0).all():
                out[c] = s.astype("float64")
            else:
                out[c] = s.astype("Float64").astype("Int64")
        elif s.dtype == object and s.notna().any() and s.dropna().map(lambda v: isinstance(v, dt.date)).all():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return out.sort_values(key).reset_index(drop=True)


def assert_same_rows(spark_df, expected_pdf, key):
    """Compare a Spark result with expected rows, ignoring row order."""
    import pandas as pd

    got = _normalise(spark_df.toPandas(), key)
    exp = _normalise(expected_pdf[list(spark_df.columns)], key)
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    pd.testing.assert_frame_equal(got, exp, check_dtype=False, check_exact=False, rtol=1e-9)
