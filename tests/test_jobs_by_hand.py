"""Jobs against plain Python over the same rows: scans, rates, thresholds, linear scores and record checks."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import NormalDist, mean, variance

import pytest

from cohortlens.plans import cohort, evaluation, linear, statistics
from cohortlens.spec import STROKE


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def patients(spark, folder):
    return [r.asDict() for r in cohort.build_current_cohort(spark, folder).collect()]


@pytest.fixture(scope="module")
def scores(spark, folder):
    """(label, score, split) of every evaluated patient, by model."""
    out = defaultdict(list)
    for r in evaluation.scored(spark, folder).collect():
        out[r.model].append((r.label, r.score, r.split))
    return out


def groups(rows):
    """(feature, level) -> outcomes, with right-closed bins; the lowest value lies in the first bin."""
    out = defaultdict(list)
    for f in STROKE.categorical:
        for r in rows:
            if r[f] is not None:
                out[f, str(r[f])].append(r["stroke"])
    for f, w in STROKE.widths.items():
        seen = [r for r in rows if r[f] is not None]
        first = min((math.floor(r[f] / w) for r in seen), default=0)
        for r in seen:
            k = max(math.ceil(r[f] / w) - 1, first)
            out[f, f"{round(k * w)}–{round((k + 1) * w)}"].append(r["stroke"])
    return out


def check_rates(got, outcomes, p0):
    n, events = len(outcomes), sum(outcomes)
    assert (got["n"], got["events"]) == (n, events)
    z = NormalDist().inv_cdf(0.975)
    centre = (events + z * z / 2) / (n + z * z)
    half = z * math.sqrt(centre * (1 - centre) / (n + z * z))
    assert got["ci_lower"] == pytest.approx(max(0, centre - half))
    assert got["ci_upper"] == pytest.approx(min(1, centre + half))
    if not 0 < p0 < 1:
        assert got["p_value"] is None and not got["significant"]
        return
    stat = (events / n - p0) / math.sqrt(p0 * (1 - p0) / n)
    assert got["z_stat"] == pytest.approx(stat)
    assert got["p_value"] == pytest.approx(math.erfc(abs(stat) / math.sqrt(2)))
    assert got["significant"] == (got["p_value"] < 0.05)
    assert got["direction"] == (("higher" if stat > 0 else "lower") if got["significant"] else None)
    assert got["small"] == (n < 30)


def test_risk_scan(spark, folder, patients):
    want = groups(patients)
    p0 = mean(r["stroke"] for r in patients)
    got = {(r.feature, r.level): r.asDict() for r in statistics.risk_scan(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        check_rates(row, want[key], p0)
    for job, feature in ((statistics.rate_by_level, "gender"), (statistics.rate_by_bin, "age")):
        part = {r.level: r.asDict() for r in job(spark, folder).collect()}
        assert part == {lv: {c: got[f, lv].get(c, part[lv].get(c)) for c in part[lv]} for f, lv in got if f == feature}
    listed = statistics.significant_groups(spark, folder).orderBy("pos").collect()
    assert [(r.feature, r.level) for r in listed] == sorted((k for k in got if got[k]["significant"]), key=lambda k: (got[k]["p_value"], k))
    assert {r.tested for r in listed} <= {len(got)}


def test_risk_scan_by_site(spark, folder, patients):
    sites = defaultdict(list)
    for r in patients:
        sites[r["site_id"]].append(r)
    want = {(s, *k): (v, mean(r["stroke"] for r in rows)) for s, rows in sites.items() for k, v in groups(rows).items()}
    got = {(r.site_id, r.feature, r.level): r.asDict() for r in statistics.risk_scan_by_site(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        check_rates(row, *want[key])


def test_cohens_d(spark, folder, patients):
    for r in statistics.cohens_d(spark, folder).collect():
        a, b = ([p[r.feature] for p in patients if p["stroke"] == y and p[r.feature] is not None] for y in (0, 1))
        pooled = ((len(a) - 1) * variance(a) + (len(b) - 1) * variance(b)) / (len(a) + len(b) - 2)
        assert r.d == pytest.approx((mean(b) - mean(a)) / math.sqrt(pooled))


def rates_at(rows, t):
    events, others = [s for y, s, _ in rows if y == 1], [s for y, s, _ in rows if y == 0]
    return sum(s >= t for s in events) / len(events), sum(s < t for s in others) / len(others)


def test_thresholds_and_metrics(spark, folder, scores):
    tuned = {}
    for r in evaluation.youden_threshold(spark, folder).collect():
        train = [x for x in scores[r.model] if x[2] == "train"]
        best = max((round(0.6 * a + 0.4 * b, 12), t) for t in {s for _, s, _ in train} for a, b in [rates_at(train, t)])
        assert (round(r.j, 12), r.threshold) == pytest.approx(best)
        tuned[r.model] = r.threshold
    for r in evaluation.sensitivity_threshold(spark, folder).collect():
        assert r.threshold == max(t for t in {s for _, s, _ in scores[r.model]} if rates_at(scores[r.model], t)[0] >= 0.85)
    matrix = {(r.model, r.kind): r for r in evaluation.confusion_matrix(spark, folder).collect()}
    assert set(matrix) == {(m, "default") for m in scores} | {(m, "optimal") for m in tuned}
    for r in evaluation.threshold_metrics(spark, folder).collect():
        rows, m = scores[r.model], matrix[r.model, r.kind]
        t = 0.5 if r.kind == "default" else tuned[r.model]
        count = [sum(y == want and (s >= t) == hit for y, s, _ in rows) for want, hit in ((0, False), (0, True), (1, False), (1, True))]
        assert [m.tn, m.fp, m.fn, m.tp] == count
        assert r.sensitivity == pytest.approx(rates_at(rows, t)[0], abs=6e-5)
        assert r.specificity == pytest.approx(rates_at(rows, t)[1], abs=6e-5)
        assert r.accuracy == pytest.approx((m.tn + m.tp) / len(rows), abs=6e-5)


def test_linear_scores_and_contributions(spark, folder, patients):
    model = {r.feature: r for r in linear.models_table(spark, folder).where("model = 'lr_elasticnet_v1'").collect()}

    def inputs(p):
        coded = {**p, "ever_married": p["ever_married"] == "Yes", "Residence_type": p["Residence_type"] == "Urban"}
        coded |= {f"{f}_{level}": p[f] == level for f in STROKE.string_levels for level in STROKE.string_levels[f]}
        return {f: coded[f] for f in model if f != "(intercept)"}

    needed = [f for f in STROKE.features if any(m == f or m.startswith(f"{f}_") for m in model)]
    full = {p["patient_id"]: p for p in patients if all(p[f] is not None for f in needed)}
    logit = {i: model["(intercept)"].coefficient + sum(model[f].coefficient * (v - model[f].center) / model[f].scale for f, v in inputs(p).items()) for i, p in full.items()}
    got = {r.patient_id: r.score for r in linear.score_with_linear_model(spark, folder).where("model = 'lr_elasticnet_v1'").collect()}
    assert len(got) == len(patients)
    for i, z in logit.items():
        assert got[i] == pytest.approx(1 / (1 + math.exp(-z)))
    total = defaultdict(float)
    for r in linear.explain_linear_model(spark, folder).collect():
        total[r.patient_id] += r.phi
    assert set(total) == set(logit)
    average = mean(logit.values())  # contributions add up to the distance from the average patient
    assert all(total[i] == pytest.approx(z - average, abs=1e-9) for i, z in logit.items())


def test_record_corrections_and_site_quality(spark, folder):
    rows = list({r.record_id: r for r in spark.read.parquet(f"{folder}/patients.parquet").collect()}.values())
    versions = defaultdict(list)
    for r in rows:
        versions[r.patient_id].append(r)
    want = {p: len(v) for p, v in versions.items() if len(v) > 1}
    got = {r.patient_id: r for r in cohort.record_corrections(spark, folder).collect()}
    assert {p: r.versions for p, r in got.items()} == want
    for p, r in got.items():
        first, *_, last = sorted(versions[p], key=lambda v: (v.recorded_at, v.received_at, v.record_id))
        assert r.outcome_changed == (first.stroke != last.stroke) == ("stroke" in r.changed_columns)
    delivered = defaultdict(int)
    for r in spark.read.parquet(f"{folder}/patients.parquet").select("site_id").collect():
        delivered[r.site_id] += 1
    quality = {r.site_id: r for r in cohort.site_data_quality(spark, folder).collect()}
    assert {s: r.records for s, r in quality.items()} == delivered
    for s, r in quality.items():
        mine = [v for v in rows if v.site_id == s]
        assert r.repeated == r.records - len(mine)
        assert r.late == sum((v.received_at - v.recorded_at).total_seconds() > 30 * 86400 for v in mine)
