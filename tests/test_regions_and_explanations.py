"""Models per held-out region and merged importances.  All patients are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from cohortlens.plans import modeling

NAMES = ("age", "avg_glucose_level", "bmi", "hypertension")


@pytest.fixture(scope="module")
def people() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(50, 15, 900), rng.normal(110, 40, 900), rng.normal(28, 6, 900), rng.integers(0, 2, 900)])
    y = (rng.random(900) < 1 / (1 + np.exp(5 - 0.07 * x[:, 0] - x[:, 3]))).astype(int)
    return x, y, rng.integers(0, 3, 900)


def fitted(spark, x, y, region) -> dict[str, np.ndarray]:
    known = []
    for r in range(3):
        at = region == r
        moments = {f"{kind}_{n}": f(x[at, j]) for j, n in enumerate(NAMES[:3]) for kind, f in (("mean", np.mean), ("var", np.var))}
        known.append({"region": f"r{r}", "n": int(at.sum()), "events": int(y[at].sum()), **moments})
    rows = [(x[i].tolist(), int(y[i]), 1.0, int(region[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, "x array<double>, label int, weight double, fold int")
    return modeling.region_models(df, NAMES, known, 0.05, 0.3)


def test_held_out_outcomes_do_not_matter(spark, people):
    x, y, region = people
    changed = np.where(region == 1, 1 - y, y)
    a, b = (fitted(spark, x, labels, region)["r1"] for labels in (y, changed))
    assert a == pytest.approx(b, abs=1e-9)
