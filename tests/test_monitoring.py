"""Monitoring jobs against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators import evaluation as ev
from cohortlens.plans import cohort, evaluation, monitoring


def test_cohort_history_by_month(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/patients.parquet").selectExpr(
        "patient_id", "(recorded_at, received_at, record_id) as version", "stroke", "year(received_at) * 12 + month(received_at) - 1 as month"
    ).collect()
    got = monitoring.cohort_history_by_month(spark, folder).orderBy("month").collect()
    before: dict = {}
    for r, m in zip(got, range(min(r.month for r in rows), max(r.month for r in rows) + 1), strict=True):
        chosen = {}
        for v in sorted((v for v in rows if v.month <= m), key=lambda v: tuple(v.version)):
            chosen[v.patient_id] = v.stroke
        assert r.month == date(m // 12, m % 12 + 1, 1)
        assert (r.patients, r.events, r.new_patients) == (len(chosen), sum(chosen.values()), len(chosen) - len(before))
        assert r.rate == pytest.approx(r.events / r.patients)
        assert r.outcome_changed == sum(chosen[p] != y for p, y in before.items())
        before = chosen
    whole = cohort.cohort_overview(spark, folder).first()
    assert (got[-1].patients, got[-1].events) == (whole.patients, whole.events)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:  # months are those of UTC in any session
        assert monitoring.cohort_history_by_month(spark, folder).orderBy("month").collect() == got
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_performance_by_group(spark, data_root):
    folder = f"{data_root}/sf0.001"
    people = {r.patient_id: r for r in cohort.build_current_cohort(spark, folder).collect()}
    region = {r.site_id: r.region for r in spark.read.parquet(f"{folder}/sites.parquet").collect()}
    threshold = {r.model: r.threshold for r in evaluation.youden_threshold(spark, folder).collect()}
    want = defaultdict(list)
    for r in evaluation.scored(spark, folder).collect():
        p = people[r.patient_id]
        want[r.model, "region", region.get(p.site_id, "unknown")].append((r.label, r.score))
        for f in ("gender", "hypertension"):
            if p[f] is not None:
                want[r.model, f, str(p[f])].append((r.label, r.score))
    got = {(r.model, r.feature, r.level): r for r in monitoring.performance_by_group(spark, folder).collect()}
    assert {k for k in got if k[1] in ("region", "gender", "hypertension")} == set(want)
    assert {k[1] for k in got} >= {"age", "bmi", "avg_glucose_level", "work_type"}
    for key, rows in want.items():
        events, others = [s for y, s in rows if y == 1], [s for y, s in rows if y == 0]
        r, t = got[key], threshold.get(key[0])
        assert (r.n, r.events) == (len(rows), len(events))
        pairs = [(a > b) + (a == b) / 2 for a in events for b in others]
        assert r.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        assert r.sensitivity == (pytest.approx(sum(s >= t for s in events) / len(events)) if events and t is not None else None)
        assert r.specificity == (pytest.approx(sum(s < t for s in others) / len(others)) if others and t is not None else None)


def test_groups_judged_over_many_ranges_of_scores(spark):
    rng = np.random.default_rng(6)
    rows = [(i, m, int(rng.random() < 0.3), float(rng.integers(0, 60)) / 60) for i in range(900) for m in ("a", "b")]
    scored = spark.createDataFrame(rows, "id long, model string, label int, score double")
    subjects = spark.range(900).selectExpr("id", "cast(id % 3 as string) as g", "if(id % 7 = 0, null, 'x') as h")
    groups = F.expr("array(struct('g' as feature, g as level), struct('h' as feature, h as level))")
    thresholds = spark.createDataFrame([("a", 0.5)], "model string, threshold double")
    few, many = (
        {(r.model, r.feature, r.level): r for r in ev.performance_in_groups(scored, subjects, "id", groups, thresholds, n).collect()}
        for n in (100_000, 40)
    )
    assert set(few) == set(many) and len(few) == 8
    for (model, feature, level), r in many.items():
        mine = [(y, s) for i, m, y, s in rows if m == model and (str(i % 3) == level if feature == "g" else i % 7)]
        events, others = [s for y, s in mine if y], [s for y, s in mine if not y]
        auc = sum((a > b) + (a == b) / 2 for a in events for b in others) / len(events) / len(others)
        assert (r.n, r.events, r.auc) == (len(mine), len(events), pytest.approx(auc))
        assert few[model, feature, level].auc == pytest.approx(auc)
        assert r.sensitivity == (pytest.approx(sum(s >= 0.5 for s in events) / len(events)) if model == "a" else None)
