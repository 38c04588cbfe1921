"""Brute-force twins and invariants for imputation, splits, the logistic solver, Shapley values and networks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.ranking import running_totals
from cohortlens.operators import knn
from cohortlens.operators.features import stratified_folds, stratified_split
from cohortlens.operators.knn import knn_fill, knn_fill_many

FEATS = ["c1", "c2", "n1", "n2", "t"]


def _brute(rows, target=-1, k=5):
    """Mean target of the k nearest donors, distance over shared present coordinates, ties by id."""
    t = len(FEATS) if target == -1 else target + 1
    out = {}
    donors = [r for r in rows if r[t] is not None]
    for q in rows:
        if q[t] is not None:
            continue
        cands = []
        for d in donors:
            pairs = [(a, b) for i, (a, b) in enumerate(zip(q[1:], d[1:]), start=1)
                     if i != t and a is not None and b is not None]
            if not pairs:
                continue
            d2 = len(FEATS) / len(pairs) * sum((a - b) ** 2 for a, b in pairs)
            cands.append((d2, d[0], d[t]))
        cands.sort()
        top = cands[:k]
        out[q[0]] = np.mean([c[2] for c in top]) if top else np.mean([d[t] for d in donors])
    return out


def test_knn_equals_brute_force_with_nulls_ties_and_copies(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        c1 = None if rng.random() < 0.05 else float(rng.integers(0, 3))
        c2 = None if rng.random() < 0.05 else float(rng.integers(0, 2))
        n1 = None if rng.random() < 0.1 else float(rng.integers(0, 40))
        n2 = None if rng.random() < 0.1 else float(rng.integers(50, 120))
        t = None if rng.random() < 0.2 else float(rng.normal(25, 5))
        rows.append((i, c1, c2, n1, n2, t))
    # Exact copies of one vector, and a row with no grid coordinate.
    rows += [(1000 + j, 1.0, 0.0, 20.0, 80.0, None if j % 3 == 0 else 30.0 + j) for j in range(12)]
    rows.append((2000, 1.0, None, None, None, None))
    df = spark.createDataFrame(rows, "id long, c1 double, c2 double, n1 double, n2 double, t double")
    got = {r["id"]: r["filled"] for r in knn_fill(df, "id", "t", FEATS, ["n1", "n2"], k=5, base_width=0.5).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-9), key
    many = knn_fill_many(df, "id", ["n1", "t", "c1"], FEATS, ["n1", "n2"], k=5, base_width=0.5).collect()
    for name, idx in (("n1", 2), ("t", 4), ("c1", 0)):
        got = {r["id"]: r["filled"] for r in many if r["target"] == name}
        want = _brute(rows, idx)
        assert set(got) == set(want), name
        for key, value in want.items():
            assert got[key] == pytest.approx(value, abs=1e-9), (name, key)


def test_knn_over_many_regions_equals_brute_force(spark, monkeypatch):
    from cohortlens.operators import knn

    monkeypatch.setattr(knn, "REGION_ROWS", 20)
    rng = np.random.default_rng(9)
    lost = rng.random((700, 5)) < [0.1, 0.05, 0.15, 0.15, 0.2]
    values = np.column_stack([rng.integers(0, 3, 700), rng.integers(0, 2, 700), rng.integers(0, 40, 700), rng.normal(90, 20, 700).round(1), rng.integers(0, 4, 700)])
    rows = [(i, *(None if n else float(v) for v, n in zip(x, gone))) for i, (x, gone) in enumerate(zip(values, lost))]
    rows += [(3000, 1.0, 0.0, 999.0, 500.0, None), (3001, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, c1 double, c2 double, n1 double, n2 double, t double")
    got = knn_fill_many(df, "id", FEATS, FEATS, ["n1", "n2"]).collect()
    for i, name in enumerate(FEATS):
        want = _brute(rows, i)
        assert {r["id"]: r["filled"] for r in got if r["target"] == name} == pytest.approx(want, abs=1e-9), name
        assert all(r["neighbours"] == (0 if r["id"] == 3001 else 5) for r in got if r["target"] == name)


def test_search_in_boxes_equals_sorting_all_donors():
    from cohortlens.operators import knn

    rng = np.random.default_rng(5)
    donors, x = rng.uniform(0, 100, (20_000, 3)), rng.uniform(0, 100, (50, 3))
    x[:, 2] = np.nan
    row, donor, dist = knn._search(donors, x, np.full(50, np.inf), 5, 8.0)
    d2 = 1.5 * ((x[:, None, :2] - donors[None, :, :2]) ** 2).sum(2)
    for i in range(50):
        assert donor[row == i].tolist() == np.argsort(d2[i], kind="stable")[:5].tolist()


def test_search_is_exact_beside_huge_values():
    """Made-up donors whose values differ by far less than the rounding of the largest one's square."""
    rng = np.random.default_rng(3)
    donors = np.vstack((1e6 + rng.integers(0, 40, (600, 3)) / 1024, [[1e12, -1e12, 0.0]], [[np.inf, 1e6, 1e6]]))
    donors[rng.random(donors.shape) < 0.1] = np.nan
    x = 1e6 + rng.integers(0, 40, (90, 3)) / 1024
    row, donor, dist = knn._search(donors, x, np.full(90, np.inf), 5, 8.0)
    for i in range(90):
        m = (~np.isnan(donors)).sum(1)
        d2 = np.where(m > 0, 3 / np.maximum(m, 1) * np.nansum((x[i] - donors) ** 2, axis=1), np.inf)
        best = np.lexsort((np.arange(len(donors)), d2))[:5]
        assert sorted(donor[row == i]) == sorted(best)
        assert sorted(dist[row == i]) == pytest.approx(sorted(d2[best]))


def test_bucketed_running_totals_equal_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5003).alias("v"), F.lit(1).alias("one"))
    small = running_totals(df, ["g"], ["v"], {"cum": "one"}, rows_per_bucket=50).select("g", "v", "cum")
    big = running_totals(df, ["g"], ["v"], {"cum": "one"}).select("g", "v", F.col("cum").alias("cum2"))
    joined = small.join(big, ["g", "v"])
    assert joined.count() == 5000
    assert joined.where("cum <> cum2").count() == 0


def test_split_quotas_and_folds_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 2000).select(F.col("id"), (F.col("id") % 17 == 0).cast("int").alias("y"))
    a = stratified_split(base.repartition(3), "id", "y", 0.2, 11)
    b = stratified_split(base.repartition(11), "id", "y", 0.2, 11)
    assert a.where("split = 'test'").count() == 400
    assert a.exceptAll(b).count() == 0
    folds = stratified_folds(a.where("split = 'train'"), "id", "label", 5, 3)
    sizes = folds.groupBy("label", "fold").count().groupBy("label").agg((F.max("count") - F.min("count")).alias("d"))
    assert sizes.agg(F.max("d")).first()[0] <= 1


def test_sliced_nearest_equals_single_window_with_ties(spark):
    from cohortlens.operators.knn import _nearest

    rng = np.random.default_rng(11)
    # Few distinct distances, so many candidates tie and the donor id decides.
    rows = [(int(t), int(q), int(d), float(rng.integers(0, 4)), float(rng.integers(0, 3)))
            for t in range(2) for q in range(6) for d in rng.choice(500, size=60, replace=False)]
    scored = spark.createDataFrame(rows, "_ti int, _qid long, _did long, _t double, _d2 double")
    cols = ["_ti", "_qid", "_did", "_t", "_d2"]
    want = sorted(tuple(r) for r in _nearest(scored, 5, 1).select(*cols).collect())
    got = sorted(tuple(r) for r in _nearest(scored, 5, 7).select(*cols).collect())
    assert got == want
    assert len(want) == 2 * 6 * 5


def test_running_totals_without_groups_equal_one_window(spark):
    df = spark.range(500).select(F.col("id"), ((F.col("id") * 37) % 101).alias("v"), (F.col("id") % 7).alias("w"))
    small = running_totals(df, [], ["v", "id"], {"cum": "w"}, rows_per_bucket=20)
    rows, total = sorted(small.collect(), key=lambda r: (r.v, r.id)), 0
    assert small.columns == ["id", "v", "w", "cum"]
    for r in rows:
        total += r.w
        assert r.cum == total


def test_small_regions_are_searched_by_tasks_of_their_own(spark):
    side = spark.range(64).selectExpr("id", "cast(id % 16 as int) AS _region")
    out = knn._per_region(side, side, 16, lambda d, r: pa.table({"_region": d["_region"][:1], "n": [len(d) * len(r)]}), "_region int, n long")
    assert out.rdd.getNumPartitions() == 16
    assert sorted(map(tuple, out.collect())) == [(i, 16) for i in range(16)]


def test_search_in_shared_boxes_equals_search_among_donors():
    rng = np.random.default_rng(3)
    donors = np.where(rng.random((3000, 4)) < 0.1, np.nan, rng.integers(0, 40, (3000, 4)).astype(float))
    x = np.column_stack([rng.integers(0, 40, (200, 3)).astype(float), np.full(200, np.nan)])
    having = np.flatnonzero(~np.isnan(donors[:, 3]))
    boxes = [b for b in knn._boxes(donors, 64) if not np.isnan(donors[b[0], 3])]
    row, donor, dist = knn._search(donors[having], x, np.full(200, np.inf), 5, 8.0)
    shared = knn._search(donors, x, np.full(200, np.inf), 5, 8.0, boxes)
    assert sorted(zip(row, having[donor], dist)) == sorted(zip(*shared))
