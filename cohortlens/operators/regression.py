"""Unpenalised logistic regression with standard errors, for odds ratios adjusted for all other factors."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.stats import z_quantile
from cohortlens.operators.logistic import evaluate
from cohortlens.spec import CohortSpec
from cohortlens.storage import materialize

COLUMNS = "term string, coefficient double, std_error double, odds_ratio double, or_lower double, or_upper double, p_value double, n long"
#: Below this ratio of its smallest to its largest eigenvalue the information has no usable inverse.
LEAST_CONDITION = 1e-11


def maximum_likelihood(data: DataFrame, dim: int, tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients (intercept first) and their covariance, or None without a unique finite maximum.

    ``data`` has ``x`` (columns of about unit variance), ``label``, ``weight`` and ``fold``.  Where a combination of
    columns separates the outcomes, Newton's steps never shrink while the information fades, which ends the search.
    """
    none, partitions = np.array([-2]), data.rdd.getNumPartitions()
    theta, step, best = np.zeros(dim + 1), np.zeros(dim + 1), math.inf
    while True:
        loss, grad, info = (part[0] for part in evaluate(data, (theta + step)[None], none, partitions))
        if loss > best + 1e-12 * abs(best):
            step /= 2
            continue
        theta, best = theta + step, loss
        values = np.linalg.eigvalsh(info)
        if not values[0] > LEAST_CONDITION * values[-1]:
            return None
        step = -np.linalg.solve(info, grad)
        if np.abs(step).max() < tol:
            return theta, np.linalg.inv(info)


def separating_levels(cells: Sequence[dict], features: Sequence[str], outcome: str) -> set[tuple[str, object]]:
    """Levels left with only events or only non-events, found again and again as their patients are left out."""
    out: set[tuple[str, object]] = set()
    while True:
        seen: dict[tuple[str, object], set[int]] = {}
        for cell in cells:
            for f in features:
                seen.setdefault((f, cell[f]), set()).add(cell[outcome])
        one_sided = {level for level, outcomes in seen.items() if len(outcomes) == 1}
        if not one_sided:
            return out
        out |= one_sided
        cells = [c for c in cells if not any((f, c[f]) in one_sided for f in features)]


def adjusted_odds_ratios(cohort: DataFrame, spec: CohortSpec, alpha: float = 0.05) -> DataFrame:
    """One row per term: coefficient, standard error, odds ratio with its interval, p-value and the patients fitted.

    Only patients with all features and an age from 0 to 120 count.  While a level of a category has only events or
    only non-events, its patients are left out.  Terms are the numbers, the flags and each level but the baseline;
    terms that do not vary are omitted.  Without a unique finite maximum, all values but ``n`` are null.
    """
    spark, categories = cohort.sparkSession, list(spec.categorical)
    complete = cohort.select(*spec.features, spec.outcome).dropna().where(F.col("age").between(0, 120))
    complete = materialize(complete)
    cells = [r.asDict() for r in complete.groupBy(*categories, spec.outcome).count().collect()]  # at most the product of the level counts
    left_out = separating_levels(cells, categories, spec.outcome)
    for feature in categories:
        if gone := [level for f, level in left_out if f == feature]:
            complete = complete.where(~F.col(feature).isin(gone))
    cells = [c for c in cells if not any((f, c[f]) in left_out for f in categories)]
    levels = {f: sorted({c[f] for c in cells}) for f in categories}
    terms = {f: F.col(f).cast("double") for f in (*spec.numeric, *spec.flags)}
    for f in spec.string_levels:
        baseline = spec.baselines.get(f) if spec.baselines.get(f) in levels[f] else next(iter(levels[f]), None)
        terms |= {f"{f}_{level}": (F.col(f) == level).cast("double") for level in levels[f] if level != baseline}
    measured = complete.agg(F.count("*"), *(stat(x) for x in terms.values() for stat in (F.avg, F.stddev_pop, F.min, F.max))).first()
    n = measured[0]
    moments = {t: measured[1 + 4 * i : 5 + 4 * i] for i, t in enumerate(terms)}
    varying = [t for t, (_, _, low, high) in moments.items() if low != high]
    names = ["(intercept)", *varying]
    mean, deviation = (np.array([moments[t][i] for t in varying]) for i in (0, 1))
    x = F.array(*((terms[t] - float(m)) / float(d) for t, m, d in zip(varying, mean, deviation, strict=True))).cast("array<double>")
    data = complete.select(x.alias("x"), F.col(spec.outcome).alias("label"), F.lit(1.0).alias("weight"), F.lit(None).cast("int").alias("fold"))
    fit = maximum_likelihood(materialize(data), len(varying)) if n else None
    if fit is None:
        return spark.createDataFrame([(t, *[None] * 6, n) for t in names], COLUMNS)
    # Back from standardised columns to the units of the terms.
    back = np.diag(np.append(1.0, 1 / deviation))
    back[0, 1:] = -mean / deviation
    coefficients, errors = back @ fit[0], np.sqrt(np.diag(back @ fit[1] @ back.T))
    reach = z_quantile(alpha) * errors
    p = [math.erfc(abs(b / e) / math.sqrt(2)) for b, e in zip(coefficients, errors, strict=True)]
    values = [coefficients, errors, np.exp(coefficients), np.exp(coefficients - reach), np.exp(coefficients + reach), p]
    return spark.createDataFrame([(t, *map(float, row), n) for t, *row in zip(names, *values, strict=True)], COLUMNS)
