"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("instruments", "deliveries", "vendor_bars", "raw_bars", "published_bars")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        rtol: float = 1e-9, atol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual).sort_values(key, kind="mergesort").reset_index(drop=True)
    e = _normalise(expected).sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            same_nan = np.isnan(xv) == np.isnan(yv)
            assert same_nan.all(), f"{c}: NULL mismatch at rows {np.where(~same_nan)[0][:5]}"
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: value mismatch at rows {np.where(~ok)[0][:5]}"
        elif pd.api.types.is_datetime64_any_dtype(x) or pd.api.types.is_datetime64_any_dtype(y):
            assert (pd.to_datetime(x).fillna(pd.Timestamp(0)).values ==
                    pd.to_datetime(y).fillna(pd.Timestamp(0)).values).all(), f"{c}: timestamps differ"
        else:
            xs = x.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v) if not isinstance(v, tuple) else v)
            ys = y.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v) if not isinstance(v, tuple) else v)
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"{c}: mismatch at rows {bad[:5]}: {[(xs[i], ys[i]) for i in bad[:3]]}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
