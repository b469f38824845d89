"""Order-insensitive comparison of Spark results with pandas frames."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.tz_convert("UTC").value // 1000)
    if isinstance(v, dt.date):
        return int(pd.Timestamp(v).tz_localize("UTC").value // 1000)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_=1e-9, name=""):
    """Both frames hold the same rows (any order), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), f"{name}: columns {list(actual.columns)} != {list(expected.columns)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_sort_key)
    assert len(a) == len(e), f"{name}: {len(a)} rows != {len(e)} rows"
    for ra, re_ in zip(a, e):
        ok = all(_close(x, y, rel, abs_) for x, y in zip(ra, re_))
        assert ok, f"{name}: row {ra} != {re_}"
