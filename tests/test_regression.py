"""Adjusted odds ratios against closed forms and a direct fit.  All patients are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortlens.operators.regression import adjusted_odds_ratios
from cohortlens.plans import statistics
from cohortlens.spec import CohortSpec

SPEC = CohortSpec(id_col="id", outcome="event", features=("age", "flag", "work"), string_levels={"work": ("a", "b", "c")}, flags=("flag",), numeric=("age",), baselines={"work": "b"})
SCHEMA = "id long, age double, flag int, work string, event int"


def fitted(spark, rows: list[tuple]) -> dict:
    return {r.term: r for r in adjusted_odds_ratios(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA), SPEC).collect()}


def patients(n: int, unit: float = 1.0) -> list[tuple]:
    rng = random.Random(7)
    out = []
    for _ in range(n):
        age, flag, work = rng.uniform(20, 90), rng.randint(0, 1), rng.choice("abc")
        chance = 1 / (1 + math.exp(4 - 0.04 * age - flag + 0.5 * (work == "a")))
        out.append((age * unit, flag, work, int(rng.random() < chance)))
    return out


def test_one_factor_has_the_closed_form(spark):
    got = fitted(spark, [(50.0, 1, "a", 1)] * 12 + [(50.0, 1, "a", 0)] * 30 + [(50.0, 0, "a", 1)] * 9 + [(50.0, 0, "a", 0)] * 70)
    assert set(got) == {"(intercept)", "flag"}  # constant terms are omitted
    assert got["flag"].odds_ratio == pytest.approx(12 * 70 / (30 * 9))
    assert got["flag"].std_error == pytest.approx(math.sqrt(1 / 12 + 1 / 30 + 1 / 9 + 1 / 70))
    assert got["(intercept)"].coefficient == pytest.approx(math.log(9 / 70))
    assert got["(intercept)"].std_error == pytest.approx(math.sqrt(1 / 9 + 1 / 70))
    assert got["flag"].n == 121


def test_fit_meets_the_likelihood_equations(spark):
    rows = patients(800)
    got = fitted(spark, [*rows, (None, 1, "a", 1), (30.0, 1, None, 1), (999.0, 0, "a", 1)])
    names = ["(intercept)", "age", "flag", "work_a", "work_c"]
    x = np.array([[1, a, f, w == "a", w == "c"] for a, f, w, _ in rows], float)
    p = 1 / (1 + np.exp(-x @ [got[t].coefficient for t in names]))
    assert set(got) == set(names)
    assert np.abs(x.T @ (p - [r[3] for r in rows])).max() < 1e-5
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    assert [got[t].std_error for t in names] == pytest.approx(list(errors))
    assert all(math.log(r.or_upper) - r.coefficient == pytest.approx(1.959964 * r.std_error) for r in got.values())


def test_units_do_not_matter(spark):
    a, b = fitted(spark, patients(300)), fitted(spark, patients(300, unit=0.01))
    assert [a[t].p_value for t in a if t != "age"] == pytest.approx([b[t].p_value for t in a if t != "age"])
    assert (a["age"].p_value, a["age"].coefficient) == pytest.approx((b["age"].p_value, b["age"].coefficient / 100))


def test_levels_with_one_outcome_are_left_out(spark):
    rows = [r for r in patients(300) if r[2] != "c"]
    got = fitted(spark, [*rows, (40.0, 0, "c", 1), (45.0, 1, "c", 1)])
    assert set(got) == {"(intercept)", "age", "flag", "work_a"}
    assert got["age"].n == len(rows)


def test_separated_or_missing_patients_give_nulls(spark):
    separated = fitted(spark, [(float(a), a % 2, "ab"[a // 2 % 2], int(a > 60)) for a in range(20, 100)])
    assert separated["age"].n == 80
    assert all(r.coefficient is None and r.p_value is None for r in separated.values())
    empty = fitted(spark, [(None, 1, "a", 1)])
    assert [tuple(r) for r in empty.values()] == [("(intercept)", *[None] * 6, 0)]


def test_job_covers_the_cohort(spark, data_root):
    got = {r.term: r for r in statistics.multivariable_odds_ratios(spark, f"{data_root}/sf0.01").collect()}
    assert got["age"].odds_ratio > 1 and got["age"].p_value < 1e-6
    assert "work_type_Private" not in got and "smoking_status_smokes" in got
