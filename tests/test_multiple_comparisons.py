"""Paired AUC tests, exact binomial tests and false-discovery values against plain loops.  All rows are made up for the test."""

from __future__ import annotations

import math
import random
from itertools import combinations
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import ranking
from cohortlens.functions.stats import binomial_two_sided_p
from cohortlens.operators.multiple_testing import adjust_p_values
from cohortlens.operators.paired_auc import compare_auc
from cohortlens.plans import evaluation, statistics


def plain_test(a: dict, b: dict, label: dict) -> tuple:
    """DeLong's test by comparing every event with every non-event."""
    shared = sorted(a.keys() & b.keys())
    events, others = [i for i in shared if label[i]], [i for i in shared if not label[i]]

    def won(s: dict, i: int, j: int) -> float:
        return (s[i] > s[j]) + (s[i] == s[j]) / 2

    if not events or not others:
        return len(others), len(events), None, None, None
    auc = [mean(won(s, i, j) for i in events for j in others) for s in (a, b)]
    if min(len(events), len(others)) < 2:
        return len(others), len(events), *auc, None
    of_events = [mean(won(a, i, j) - won(b, i, j) for j in others) for i in events]
    of_others = [mean(won(a, i, j) - won(b, i, j) for i in events) for j in others]
    v = variance(of_events) / len(events) + variance(of_others) / len(others)
    return len(others), len(events), *auc, (auc[0] - auc[1]) / math.sqrt(v) if v > 1e-20 else None


def test_paired_aucs_equal_plain_pairs(spark):
    rng = random.Random(1)
    label = {i: int(rng.random() < 0.3) for i in range(150)}
    scores = {m: {i: rng.choice([0.1, 0.5, label[i] * 0.3 + rng.random()]) for i in range(low, high)} for m, low, high in (("a", 0, 100), ("b", 20, 120), ("c", 0, 100), ("far", 140, 150))}
    scores["same as a"] = {i: 10 * s**3 for i, s in scores["a"].items()}  # only the order of scores matters
    scores["points"] = {i: float(rng.randint(0, 2)) for i in range(150)}
    rows = [(m, i, label[i], s) for m, given in scores.items() for i, s in given.items()] + [("a", 149, 1, None)]
    got = {(r.model_a, r.model_b): r for r in compare_auc(spark.createDataFrame(rows, "model string, patient_id long, label int, score double")).collect()}
    assert set(got) == set(combinations(sorted(scores), 2))
    for (a, b), r in got.items():
        want = plain_test(scores[a], scores[b], label)
        assert tuple(r)[2:7] == pytest.approx(want, abs=1e-9), (a, b)
        assert r.p_value == (None if want[4] is None else pytest.approx(math.erfc(abs(want[4]) / math.sqrt(2))))
    assert got["a", "same as a"].z_stat is None


def test_binomial_tails_equal_sums(spark):
    cases = [(k, n, p) for n in (1, 7, 40) for k in range(0, n + 1, 3) for p in (0.02, 0.3, 0.5, 0.97)]

    def plain(k: int, n: int, p: float) -> float:
        chance = [math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(n + 1)]
        return min(1, 2 * min(sum(chance[: k + 1]), sum(chance[k:])))

    df = spark.createDataFrame(cases, "k long, n long, p double").withColumn("got", binomial_two_sided_p(F.col("k"), F.col("n"), F.col("p")))
    for r in df.collect():
        assert r.got == pytest.approx(plain(r.k, r.n, r.p), rel=1e-9)


@pytest.mark.parametrize("rows_per_bucket", [7, 1 << 21])
def test_false_discovery_values_equal_a_plain_loop(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(ranking.running_totals, "__defaults__", (rows_per_bucket,))
    monkeypatch.setattr(ranking.running_minima, "__defaults__", (rows_per_bucket,))
    rng = random.Random(4)
    p = [rng.choice([1.0, 0.04, rng.random() ** 4]) for _ in range(120)]
    ranks = {x: sum(y <= x for y in p) for x in p}
    want = {x: min(1, *(len(p) * y / ranks[y] for y in p if y >= x)) for x in p}
    got = adjust_p_values(spark.createDataFrame([*enumerate(p), (-1, None)], "id long, p_value double")).collect()
    assert sorted(r.id for r in got) == list(range(len(p)))
    for r in got:
        assert r.q_value == pytest.approx(want[r.p_value])
        assert r.p_value <= r.q_value + 1e-15 and r.q_value <= r.p_bonferroni + 1e-15


def test_jobs_cover_all_pairs_and_groups(spark, data_root):
    folder = f"{data_root}/sf0.001"
    auc = {r.model: r.auc for r in evaluation.roc_auc(spark, folder).collect()}
    pairs = evaluation.compare_model_auc(spark, folder).collect()
    assert {(r.model_a, r.model_b) for r in pairs} == set(combinations(sorted(auc), 2))
    alerts = statistics.site_risk_alerts(spark, folder).collect()
    scanned = {(r.site_id, r.feature, r.level): (r.n, r.events) for r in statistics.risk_scan_by_site(spark, folder).collect()}
    assert all(scanned[r.site_id, r.feature, r.level] == (r.n, r.events) for r in alerts)
    assert all((r.direction is None) == (not r.alert) for r in alerts)
