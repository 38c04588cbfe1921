"""Risk combinations, drift by month and scorings before the event, against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import inference
from cohortlens.operators.counts import group_levels, level_counts
from cohortlens.operators.drift import drift_by_period
from cohortlens.plans import evaluation, monitoring, statistics, tables
from cohortlens.plans.cohort import utc_month
from cohortlens.spec import STROKE


def test_risk_combinations(spark, data_root):
    cohort = tables.cohort(spark, f"{data_root}/sf0.001")
    rows = cohort.select("stroke", *[v.alias(f) for f, v in group_levels(cohort, STROKE).items()]).collect()
    members = defaultdict(list)
    for r in rows:
        groups = [f"{f}={r[f]}" for f in STROKE.features if r[f] is not None]
        for size in (1, 2, 3):
            for chosen in combinations(groups, size):
                members[chosen].append(r.stroke)
    want = {" & ".join(k): (k, v) for k, v in members.items() if len(k) > 1}
    got = statistics.find_risk_combinations(spark, f"{data_root}/sf0.001").collect()
    assert {r.combination for r in got} == set(want) and len(got) == len(want)
    p0 = mean(r.stroke for r in rows)
    for r in got:
        groups, outcomes = want[r.combination]
        assert (r.parts, r.n, r.events) == (len(groups), len(outcomes), sum(outcomes))
        rest = max(mean(members[tuple(g for g in groups if g != left)]) for left in groups)
        assert r.excess == pytest.approx(mean(outcomes) - rest, abs=1e-12)
        assert r.p_value <= r.q_value <= 1
        assert r.stands_out == (r.n >= 30 and r.rate > p0 and r.excess > 0 and r.q_value < 0.05)


def test_drift_equals_the_two_group_tests(spark, data_root):
    """Each month's rows equal the usual tests with the month in place of the outcome."""
    folder = f"{data_root}/sf0.001"
    cohort = tables.cohort(spark, folder).withColumn("month", F.trunc(utc_month(F.col("recorded_at")), "year")).cache()
    got = {(r.month, r.feature): r for r in drift_by_period(cohort, STROKE, "month").collect()}
    months = sorted(r.month for r in cohort.select("month").distinct().collect())
    assert set(got) == {(m, f) for m in months[1:] for f in STROKE.features}
    for month in (months[1], months[-1]):
        groups = cohort.where(F.col("month") <= month).withColumn("stroke", (F.col("month") == month).cast("int"))
        chi = inference.cramers_v(inference.chi_square(level_counts(groups, STROKE))).collect()
        want = {r.feature: (r.p_value, r.v) for r in chi}
        d = {r.feature: r.d for r in inference.cohens_d(groups, STROKE).collect()}
        want |= {r.feature: (r.p_value, d[r.feature]) for r in inference.mann_whitney(groups, STROKE).collect()}
        people = groups.collect()
        for f in STROKE.features:
            r = got[month, f]
            for g in (0, 1):
                values = [p[f] for p in people if p.stroke == g]
                assert r[f"n{g}"] == sum(v is not None for v in values)
                assert r[f"missing{g}"] == pytest.approx(sum(v is None for v in values) / len(values))
            assert (r.p_value, r.effect) == pytest.approx(want[f], rel=1e-8), (month, f)


def test_drift_of_few_and_constant_values(spark):
    rows = [(1, 50.0, None), (1, 50.0, None), (2, 50.0, 20.0), (3, 60.0, 21.0), (3, 62.0, None)]  # made up for the test
    others = [F.lit(None).cast("string" if f in STROKE.string_levels else "double").alias(f) for f in STROKE.features if f not in ("age", "bmi")]
    cohort = spark.createDataFrame(rows, "month int, age double, bmi double").select("*", F.lit(0).alias("stroke"), *others)
    got = {(r.month, r.feature): r for r in drift_by_period(cohort, STROKE, "month").collect()}
    assert len(got) == 20
    assert (got[2, "age"].p_value, got[2, "age"].effect) == (None, None)  # all values are equal
    pooled = variance([60.0, 62.0]) / 3
    assert got[3, "age"].effect == pytest.approx(11 / pooled**0.5)
    assert (got[2, "bmi"].n0, got[2, "bmi"].missing0, got[2, "bmi"].p_value) == (0, 1.0, None)
    assert (got[3, "gender"].n1, got[3, "gender"].p_value, got[3, "gender"].effect) == (0, None, None)


def test_scorings_before_the_event(spark, data_root):
    folder = f"{data_root}/sf0.001"
    label = {r.patient_id: r.stroke for r in tables.cohort(spark, folder).collect()}
    event: dict = {}
    for r in spark.read.parquet(f"{folder}/patients.parquet").where("stroke = 1").collect():
        event[r.patient_id] = min(r.recorded_at, event.get(r.patient_id, r.recorded_at))
    latest = {}
    for r in sorted(spark.read.parquet(f"{folder}/risk_scores.parquet").collect(), key=lambda r: (r.scored_at, r.score_id)):
        if r.patient_id not in event or event[r.patient_id] > r.scored_at:
            latest[r.model, r.patient_id] = r
    threshold = {r.model: r.threshold for r in evaluation.youden_threshold(spark, folder).collect()}
    hindsight = {r.model: r.auc for r in evaluation.roc_auc(spark, folder).collect()}
    want = defaultdict(lambda: ([], []))
    for (model, patient), r in latest.items():
        if r.score is not None and patient in label:
            want[model][label[patient]].append(r)
    got = {r.model: r for r in monitoring.validate_before_event(spark, folder).collect()}
    assert set(got) == set(want)
    for model, (others, events) in want.items():
        r, t = got[model], threshold.get(model)
        assert (r.n0, r.n1, r.hindsight_auc) == (len(others), len(events), pytest.approx(hindsight[model]))
        pairs = [(a.score > b.score) + (a.score == b.score) / 2 for a in events for b in others]
        assert r.auc == (pytest.approx(mean(pairs)) if pairs else None)
        assert r.sensitivity == (pytest.approx(mean(e.score >= t for e in events)) if events and t is not None else None)
        assert r.specificity == (pytest.approx(mean(o.score < t for o in others)) if others and t is not None else None)
        lead = [(event[e.patient_id] - e.scored_at).total_seconds() / 86400 for e in events]
        assert r.mean_lead_days == (pytest.approx(mean(lead)) if lead else None)
