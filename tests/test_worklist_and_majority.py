"""The follow-up worklist and majority fills against plain loops over the stored tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from cohortlens.operators import cleaning
from cohortlens.plans import cohort, tables
from cohortlens.plans import linear as jobs
from cohortlens.spec import CohortSpec


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_worklist_equals_a_full_sort(spark, data_root, folder):
    data_dir, model = f"{data_root}/{folder}", "lr_elasticnet_v2"
    valid = {r.record_id for r in cohort.ingest_patient_records(spark, data_dir).where("valid").collect()}
    people = {r.patient_id: r for r in tables.cohort(spark, data_dir).collect() if r.stroke == 0 and r.record_id in valid}
    by_site = defaultdict(list)
    for r in jobs.score_with_linear_model(spark, data_dir).where(f"model = '{model}' and score is not null").collect():
        if r.patient_id in people:
            by_site[people[r.patient_id].site_id].append((-round(r.score, 12), r.patient_id))
    factors = defaultdict(list)
    for r in jobs.explain_linear_model(spark, data_dir, model).collect():
        factors[r.patient_id].append((-round(r.phi, 12), r.feature))
    names = {r.site_id: r.site_name for r in spark.read.parquet(f"{data_dir}/sites.parquet").collect()}
    want = {(site, pos, names.get(site), p, min(factors[p])[1]) for site, rows in by_site.items() for pos, (_, p) in enumerate(sorted(rows)[:5], 1)}
    got = jobs.follow_up_worklist(spark, data_dir, k=5)
    assert {(r.site_id, r.pos, r.site_name, r.patient_id, r.main_factor) for r in got.collect()} == want


def test_majority_equals_a_plain_vote(spark):
    """Made-up patients with few donors, so that ties and votes of fewer than five occur."""
    spec = CohortSpec(id_col="id", outcome="event", features=("size", "flag", "kind"), string_levels={"kind": ("a", "b", "c")}, flags=("flag",), numeric=("size",))
    rng = random.Random(11)
    rows = [(i, float(rng.randint(0, 30)), rng.choice([0, 1, 1, None]), rng.choice(["a", "b", "c", None])) for i in range(60)]
    few = [(i, float(i), None, "b" if i == 3 else None) for i in range(5)]  # one donor for kind, none for flag
    for people in (rows, few):
        df = spark.createDataFrame(people, "id long, size double, flag int, kind string")
        got = {(r.id, r.feature): r for r in cleaning.fill_by_majority(df, df.select("id", "size"), spec).collect()}
        codes = [(i, size, flag, None if kind is None else "abc".index(kind)) for i, size, flag, kind in people]
        assert set(got) == {(r[0], f) for r in codes for f, x in (("flag", r[2]), ("kind", r[3])) if x is None}
        for (i, feature), r in got.items():
            at, me = (2 if feature == "flag" else 3), next(c for c in codes if c[0] == i)
            near = []
            for c in codes:
                shared = [(x - y) ** 2 for k, (x, y) in enumerate(zip(me, c, strict=True)) if k and x is not None and y is not None]
                if c[at] is not None and shared:
                    near.append((3 / len(shared) * sum(shared), c[0], c[at]))
            votes = Counter(code for _, _, code in sorted(near)[:5])
            code, n = min(votes.items(), key=lambda v: (-v[1], v[0]), default=(None, 0))
            assert (r.by_majority, r.votes) == (None if code is None else str(code) if feature == "flag" else "abc"[code], n)
            assert not r.differs or len(votes) != 1
