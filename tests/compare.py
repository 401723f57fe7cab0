"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _nested(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_nested(e) for e in v]
    return None if v is None else round(float(v), 6)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            first = next((v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))), None)
            if isinstance(first, (list, np.ndarray)):
                out[c] = s.map(lambda v: repr(_nested(v)) if v is not None else None)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
    return out


def assert_frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6):
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a = _normalise(spark_pdf)
    b = _normalise(duck_pdf)
    for c in a.columns:
        if pd.api.types.is_datetime64_any_dtype(a[c]) or pd.api.types.is_datetime64_any_dtype(b[c]):
            a[c] = pd.to_datetime(a[c]).dt.tz_localize(None) if getattr(pd.to_datetime(a[c]).dt, "tz", None) else pd.to_datetime(a[c])
            b[c] = pd.to_datetime(b[c]).dt.tz_localize(None) if getattr(pd.to_datetime(b[c]).dt, "tz", None) else pd.to_datetime(b[c])
        elif a[c].dtype == object and b[c].dtype != object and not pd.api.types.is_numeric_dtype(b[c]):
            a[c] = a[c].astype(str)
            b[c] = b[c].astype(str)
    keys = list(a.columns)
    sort_a = a.copy()
    sort_b = b.copy()
    for c in keys:
        if pd.api.types.is_float_dtype(sort_a[c]) or pd.api.types.is_float_dtype(sort_b[c]):
            sort_a[c] = pd.to_numeric(sort_a[c], errors="coerce").round(4)
            sort_b[c] = pd.to_numeric(sort_b[c], errors="coerce").round(4)
        else:
            sort_a[c] = sort_a[c].astype(str)
            sort_b[c] = sort_b[c].astype(str)
    ia = sort_a.sort_values(keys, na_position="first").index
    ib = sort_b.sort_values(keys, na_position="first").index
    a = a.loc[ia].reset_index(drop=True)
    b = b.loc[ib].reset_index(drop=True)
    for c in keys:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = x.astype(float).to_numpy()
            yv = y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            ok = both_nan | np.isclose(xv, yv, rtol=rtol, atol=atol)
            assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = x.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
            ys = y.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
            bad = ~((xs == ys) | (xs.isna() & ys.isna()))
            assert not bad.any(), f"column {c} differs: {list(xs[bad][:5])} vs {list(ys[bad][:5])}"
