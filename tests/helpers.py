"""Comparison of a Spark result with a reference result, order-free and with a float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], float_tol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys).reset_index(drop=True)
    w = want.sort_values(keys).reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(g[col].tolist(), w[col].tolist())):
            a, b = _norm(a), _norm(b)
            if isinstance(a, float) and isinstance(b, (int, float)) and b is not None:
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (col, i, a, b, g.iloc[i].to_dict())
            else:
                assert a == b or (a is None and b is None), (col, i, a, b, g.iloc[i].to_dict())
