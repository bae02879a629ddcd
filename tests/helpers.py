"""Comparison helpers shared by the tests."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["load_reports", "wind_reports", "lmp_reports", "mix_daily_reports",
              "mix_yearly_reports", "offer_reports", "gas_prices", "unit_types"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _as_tuple(v):
    if isinstance(v, np.ma.MaskedArray):
        v = v.astype(float).filled(np.nan)
    if isinstance(v, (list, tuple, np.ndarray)):
        vals = [None if x is None else float(x) for x in v]
        return tuple(None if (x is None or np.isnan(x)) else x for x in vals)
    return v


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and s.map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any():
            out[c] = s.map(_as_tuple)
            continue
        if pd.api.types.is_datetime64_any_dtype(s) or (
                s.dtype == object and s.dropna().map(lambda v: hasattr(v, "year")).all()
                and len(s.dropna())):
            out[c] = pd.to_datetime(s)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol=1e-9, atol=1e-9, keys=None):
    """Same multiset of rows, floats compared with a tolerance; ``keys`` sorts by more than the exact columns."""
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normal(actual), _normal(expected)
    scalar = [c for c in a.columns
              if not a[c].map(lambda v: isinstance(v, tuple)).any()]
    keys = keys or [c for c in scalar if not pd.api.types.is_float_dtype(e[c])] or scalar
    # rows that are equal in all keys are told apart by their lists
    lists = [c for c in a.columns if c not in scalar]
    order = {"by": [*keys, *lists], "key": lambda s: s.map(repr) if s.name in lists else s}
    a = a.sort_values(**order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(**order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        if pd.api.types.is_float_dtype(e[c]) or pd.api.types.is_float_dtype(a[c]):
            x = pd.to_numeric(a[c], errors="coerce").astype("Float64").to_numpy(dtype=float, na_value=np.nan)
            y = pd.to_numeric(e[c], errors="coerce").astype("Float64").to_numpy(dtype=float, na_value=np.nan)
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), (c, a.loc[~ok].head(), e.loc[~ok].head())
        else:
            x = a[c].astype(object).where(a[c].notna(), None).tolist()
            y = e[c].astype(object).where(e[c].notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(x, y)) if p != q and str(p) != str(q)]
            assert not bad, (c, [(x[i], y[i]) for i in bad[:5]])
