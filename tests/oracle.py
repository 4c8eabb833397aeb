"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("plays", "subscriptions", "app_events", "messages")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d") if pd.Timestamp(v).time() == dt.time(0) else str(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(str(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _frame(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_float_dtype(out[c]):
            continue
        out[c] = [_norm_value(v) for v in out[c]]
    return out


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9) -> pd.DataFrame:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = _frame(got)
    e = _frame(expected)
    for frame in (g, e):
        for k in keys:
            frame[k] = frame[k].map(lambda v: "\x00NULL" if v is None else str(v))
    g = g.sort_values(keys).reset_index(drop=True)
    e = e.sort_values(keys).reset_index(drop=True)
    assert not g.duplicated(keys).any(), "duplicate keys in result"
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(av, bv, rtol=rtol, atol=1e-9, equal_nan=True)
            assert ok.all(), f"column {c}: {np.flatnonzero(~ok)[:5]} got {av[~ok][:5]} expected {bv[~ok][:5]}"
        else:
            bad = [i for i, (x, y) in enumerate(zip(a, b)) if not (x == y or (x is None and y is None))]
            assert not bad, f"column {c}: rows {bad[:5]} got {[a[i] for i in bad[:5]]} expected {[b[i] for i in bad[:5]]}"
    return got
