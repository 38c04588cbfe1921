"""Column expressions for tail probabilities, intervals and labels.

Spark SQL has no ``erfc`` or incomplete gamma function, so the tails call the
Apache Commons Math special functions that ship with Spark through
``reflect``.  They are only ever applied to aggregated rows (one per group),
never to subject-level data.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def z_quantile(alpha: float) -> float:
    """Two-sided critical value Φ⁻¹(1 − alpha/2), folded into plans as a literal."""
    return NormalDist().inv_cdf(1.0 - alpha / 2.0)


def erfc(x: Column) -> Column:
    """Complementary error function of a double column (null stays null)."""
    x = x.cast("double")
    value = F.reflect(F.lit(_ERF), F.lit("erfc"), x).cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x), value)


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| ≥ |z|) for a standard normal Z."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square law; dof 0 gives 1."""
    stat = stat.cast("double")
    dof_d = dof.cast("double")
    q = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), dof_d / F.lit(2.0), stat / F.lit(2.0)).cast("double")
    return (
        F.when(stat.isNull() | dof.isNull(), F.lit(None).cast("double"))
        .when(dof <= 0, F.lit(1.0))
        .when(stat <= 0, F.lit(1.0))
        .otherwise(q)
    )


def stars(p: Column) -> Column:
    """*** below .001, ** below .01, * below .05, ns otherwise, empty when missing."""
    return (
        F.when(p.isNull(), F.lit(""))
        .when(p < 0.001, F.lit("***"))
        .when(p < 0.01, F.lit("**"))
        .when(p < 0.05, F.lit("*"))
        .otherwise(F.lit("ns"))
    )


def agresti_coull(events: Column, n: Column, alpha: float) -> tuple[Column, Column]:
    """Agresti-Coull interval bounds, clipped to [0, 1]."""
    z = z_quantile(alpha)
    z2 = z * z
    n_t = n.cast("double") + F.lit(z2)
    p_t = (events.cast("double") + F.lit(z2 / 2.0)) / n_t
    half = F.lit(z) * F.sqrt(p_t * (F.lit(1.0) - p_t) / n_t)
    lower = F.greatest(F.lit(0.0), p_t - half)
    upper = F.least(F.lit(1.0), p_t + half)
    ok = n > 0
    return F.when(ok, lower), F.when(ok, upper)


def proportion_z(rate: Column, n: Column, p0: Column) -> Column:
    """One-sample z statistic of a rate against p0; null when undefined."""
    denom = F.sqrt(p0 * (F.lit(1.0) - p0) / n.cast("double"))
    return F.when((n > 0) & (p0 > 0) & (p0 < 1), (rate - p0) / denom)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or null (ANSI-safe)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def poisson_two_sided_p(observed: Column, expected: Column) -> Column:
    """Exact two-sided Poisson test of an observed count against its expectation.

    Twice the smaller tail, P(X ≤ O) = Q(O + 1, E) and P(X ≥ O) = P(O, E) with
    the regularised gamma functions, capped at 1.
    """
    o = observed.cast("double")
    e = expected.cast("double")
    lower = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), o + F.lit(1.0), e).cast("double")
    upper = F.when(o <= 0, F.lit(1.0)).otherwise(
        F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaP"), o, e).cast("double")
    )
    p = F.least(F.lit(1.0), F.lit(2.0) * F.least(lower, upper))
    return F.when(o.isNotNull() & e.isNotNull() & (e >= 0), p)


def binomial_two_sided_p(events: Column, n: Column, rate: Column) -> Column:
    """Exact two-sided binomial test of a count against a rate between 0 and 1.

    Twice the smaller tail, capped at 1, with P(X ≤ k) = I(1 − p; n − k, k + 1) and P(X ≥ k) = I(p; k, n − k + 1).
    """
    k, n, p, one = events.cast("double"), n.cast("double"), rate.cast("double"), F.lit(1.0)

    def incomplete_beta(x: Column, a: Column, b: Column) -> Column:
        return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")

    lower = F.when(k >= n, one).otherwise(incomplete_beta(one - p, n - k, k + one))
    upper = F.when(k <= 0, one).otherwise(incomplete_beta(p, k, n - k + one))
    return F.when(k.isNotNull() & n.isNotNull() & (p > 0) & (p < 1), F.least(one, F.lit(2.0) * F.least(lower, upper)))


def byar_interval(observed: Column, expected: Column, alpha: float) -> tuple[Column, Column]:
    """Byar's approximation to the exact Poisson interval of observed / expected."""
    z = z_quantile(alpha)
    o = observed.cast("double")
    o1 = o + F.lit(1.0)
    e = expected.cast("double")
    lower = F.when(o <= 0, F.lit(0.0)).otherwise(
        o * F.pow(F.lit(1.0) - F.lit(1.0) / (F.lit(9.0) * o) - F.lit(z) / (F.lit(3.0) * F.sqrt(o)), F.lit(3.0))
    )
    upper = o1 * F.pow(F.lit(1.0) - F.lit(1.0) / (F.lit(9.0) * o1) + F.lit(z) / (F.lit(3.0) * F.sqrt(o1)), F.lit(3.0))
    return F.try_divide(lower, e), F.try_divide(upper, e)
