"""Conditional maximum-likelihood odds ratio with an exact interval.

For a 2×2 table with the level's events ``a``, the level's non-events ``b``,
the baseline's events ``c`` and non-events ``d``, the count X in the first
cell follows Fisher's noncentral hypergeometric law given the margins, with
odds ψ.  The estimate solves E[X] = a; the 95% limits solve P(X ≥ a) = .025
and P(X ≤ a) = .025.  All work is in log space on the support near ``a``.
These functions run inside an Arrow UDF on one row per level.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _log_comb(n: int, ks: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in ks])


def _support(a: int, b: int, c: int, d: int):
    n1, n2, m1 = a + b, c + d, a + c
    lo, hi = max(0, m1 - n2), min(n1, m1)
    spread = min(n1, n2, m1, b + d)
    reach = int(200 + 40 * math.sqrt(spread))
    ks = np.arange(max(lo, a - reach), min(hi, a + reach) + 1)
    base = _log_comb(n1, ks) + _log_comb(n2, m1 - ks)
    return ks, base, lo, hi


def _weights(ks: np.ndarray, base: np.ndarray, log_psi: float) -> np.ndarray:
    lw = base + ks * log_psi
    lw -= lw.max()
    w = np.exp(lw)
    return w / w.sum()


def _solve(f, lo: float = -60.0, hi: float = 60.0, iters: int = 200) -> float:
    """Root of an increasing function of log ψ by bisection."""
    for _ in range(iters):
        mid = 0.5 * (lo + hi)
        if f(mid) < 0:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13:
            break
    return 0.5 * (lo + hi)


def exact_odds_ratio(a: int, b: int, c: int, d: int, alpha: float = 0.05) -> tuple[float | None, float | None, float | None]:
    """(estimate, lower, upper); zero cells give 0 or infinity, zero margins give nulls."""
    if min(a + b, c + d, a + c, b + d) == 0:
        return None, None, None
    ks, base, lo, hi = _support(a, b, c, d)
    tail = alpha / 2.0

    def mean_gap(lp):
        return float(np.dot(_weights(ks, base, lp), ks)) - a

    def upper_tail_gap(lp):  # P(X >= a) - tail, increasing in ψ
        w = _weights(ks, base, lp)
        return float(w[ks >= a].sum()) - tail

    def lower_tail_gap(lp):  # tail - P(X <= a), increasing in ψ
        w = _weights(ks, base, lp)
        return tail - float(w[ks <= a].sum())

    if a == lo:
        est, lower = 0.0, 0.0
    else:
        est = math.exp(_solve(mean_gap))
        lower = math.exp(_solve(upper_tail_gap))
    if a == hi:
        est, upper = math.inf, math.inf
    else:
        if a != lo:
            est = math.exp(_solve(mean_gap))
        upper = math.exp(_solve(lower_tail_gap))
    return est, lower, upper


def odds_ratio_frame(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
    rows = [exact_odds_ratio(int(x), int(y), int(z), int(w)) for x, y, z, w in zip(a, b, c, d)]
    return pd.DataFrame(rows, columns=["odds_ratio", "or_lower", "or_upper"], dtype="float64")
