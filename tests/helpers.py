"""Comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("churn_labels", "members", "payment_txns", "user_logs",
          "score_requests", "prediction_log", "label_feedback")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf()


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9,
                     columns: list[str] | None = None) -> None:
    """Spark rows equal the expected rows as a multiset (floats within tolerance)."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(expected.columns) == columns or set(expected.columns) >= set(columns), (
        expected.columns, columns)
    got = _normalise(got[columns])
    exp = _normalise(expected[columns])
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    floats = [c for c in columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(exp[c])]

    def sort_key(df):
        keyed = df.copy()
        for c in columns:
            if c in floats:
                keyed[c] = pd.to_numeric(keyed[c]).round(6)
            else:
                keyed[c] = keyed[c].astype(str)
        return keyed.sort_values(columns, kind="mergesort").index

    got = got.loc[sort_key(got)].reset_index(drop=True)
    exp = exp.loc[sort_key(exp)].reset_index(drop=True)
    for c in columns:
        if c in floats:
            a = pd.to_numeric(got[c]).to_numpy(dtype=float)
            b = pd.to_numeric(exp[c]).to_numpy(dtype=float)
            ok = np.isclose(a, b, rtol=float_tol, atol=float_tol, equal_nan=True)
            assert ok.all(), f"{c}: {a[~ok][:5]} != {b[~ok][:5]}"
        else:
            a = got[c].astype(str).tolist()
            b = exp[c].astype(str).tolist()
            bad = [(x, y) for x, y in zip(a, b) if x != y]
            assert not bad, f"{c}: {bad[:5]}"
