"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("daily_sales", "scoring_set", "shop_directory", "item_catalog", "item_categories")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
            if any(isinstance(v, dt.date) for v in out[c]):
                out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _sorted(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return df.sort_values(
        keys, na_position="last", key=lambda s: s.astype(str) if s.dtype == object else s
    ).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, b = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in a.columns if c not in floats] + floats
    a, b = _sorted(a, keys), _sorted(b, keys)
    for c in a.columns:
        if c in floats:
            ok = np.isclose(a[c].astype(float), b[c].astype(float), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = np.array([(p is None and q is None) or p == q or (pd.isna(p) and pd.isna(q)) for p, q in zip(a[c], b[c])])
        assert ok.all(), f"column {c} differs at sorted row {int(np.argmin(ok))}"
