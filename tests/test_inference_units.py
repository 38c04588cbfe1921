"""Statistics on small tables built here, with published golden values and hand-worked cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.oddsratio import exact_odds_ratio
from cohortlens.operators import inference, quality, transforms
from cohortlens.operators.counts import level_counts
from cohortlens.operators.evaluation import metrics_from_counts, roc_auc
from cohortlens.operators.features import largest_remainder
from cohortlens.spec import CohortSpec

SPEC = CohortSpec(
    id_col="id", outcome="y", features=("grp", "flag", "v"), string_levels={"grp": ("a", "b")},
    flags=("flag",), numeric=("v",), widths={"v": 10.0},
)


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, grp string, flag int, v double, y int")


@pytest.mark.parametrize("cells,published", [
    ((66, 432, 183, 4429), (3.70, 2.70, 5.02)),
    ((47, 229, 202, 4632), (4.70, 3.26, 6.69)),
    ((220, 3133, 29, 1728), (4.18, 2.82, 6.42)),
])
def test_exact_odds_ratio_matches_published(cells, published):
    est, lo, hi = exact_odds_ratio(*cells)
    assert (round(est, 2), round(lo, 2), round(hi, 2)) == published


def test_odds_ratio_zero_cell_and_zero_margin():
    est, lo, hi = exact_odds_ratio(0, 10, 5, 20)
    assert est == 0.0 and lo == 0.0 and math.isfinite(hi)
    assert exact_odds_ratio(0, 0, 5, 20) == (None, None, None)


def _two_by_two(spark, base, other):
    rows, i = [], 0
    for grp, (n0, n1) in (("a", base), ("b", other)):
        for y, n in ((0, n0), (1, n1)):
            for _ in range(n):
                rows.append((i, grp, 0, 1.0, y))
                i += 1
    return _table(spark, rows)


def test_chi_square_uses_yates_correction(spark):
    df = _two_by_two(spark, (4429, 183), (432, 66))
    chi = inference.cramers_v(inference.chi_square(level_counts(df, SPEC, ["grp"]))).where("feature = 'grp'").first()
    assert round(chi["statistic"], 3) == 81.605
    assert chi["dof"] == 1
    assert round(chi["v"], 3) == 0.126


def test_single_level_gives_zero_statistic(spark):
    df = _table(spark, [(1, "a", 0, 1.0, 0), (2, "a", 0, 2.0, 1)])
    chi = inference.cramers_v(inference.chi_square(level_counts(df, SPEC, ["grp"]))).where("feature = 'grp'").first()
    assert chi["statistic"] == 0.0 and chi["p_value"] == 1.0 and chi["v"] is None


def test_mann_whitney_and_auc_hand_case(spark):
    rows = [(1, "a", 0, 1.0, 0), (2, "a", 0, 2.0, 0), (3, "a", 0, 2.0, 0), (4, "a", 0, 2.0, 1), (5, "a", 0, 3.0, 1)]
    df = _table(spark, rows)
    mw = inference.mann_whitney(df, SPEC, ["v"]).first()
    assert mw["u"] == 1.0 and mw["n0"] == 3 and mw["n1"] == 2
    scored = df.select(F.col("y").alias("label"), F.col("v").alias("score"))
    assert roc_auc(scored).first()["auc"] == pytest.approx(5 / 6)


def test_bins_edges_and_labels(spark):
    df = _table(spark, [(1, "a", 0, 0.0, 0), (2, "a", 0, 10.0, 0), (3, "a", 0, 10.1, 0), (4, "a", 0, None, 0)])
    got = {r["id"]: r["label"] for r in transforms.bin_fixed_width(df, "v", 10.0, "id").collect()}
    assert got == {1: "0–10", 2: "0–10", 3: "10–20"}
    df2 = _table(spark, [(1, "a", 0, 55.0, 0), (2, "a", 0, 100.0, 0)])
    assert {r["label"] for r in transforms.bin_fixed_width(df2, "v", 50.0, "id").collect()} == {"50–100"}
    df3 = _table(spark, [(1, "a", 0, 10.0, 0), (2, "a", 0, 10.0, 1)])
    assert {r["label"] for r in transforms.bin_fixed_width(df3, "v", 10.0, "id").collect()} == {"10–20"}


def test_fences_and_flags(spark):
    df = _table(spark, [(i, "a", 0, v, 0) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])])
    f = quality.iqr_fences(df, ["v"]).first()
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (1.75, 3.25, -0.5, 5.5)
    flagged = quality.flag_outliers(df, {"v": "v_out"}, quality.iqr_fences(df, ["v"]))
    assert flagged.where("v_out").count() == 0


def test_threshold_metrics_match_published_confusion(spark):
    cm = spark.createDataFrame([("default", 0.5, 710, 262, 9, 41)], "kind string, threshold double, tn long, fp long, fn long, tp long")
    r = metrics_from_counts(cm, None).first()
    assert (r["accuracy"], r["sensitivity"], r["specificity"], r["precision"], r["npv"], r["f1"]) == (
        0.7348, 0.82, 0.7305, 0.1353, 0.9875, 0.2323)


def test_split_quotas_match_published_counts():
    assert largest_remainder(1022, {0: 4861, 1: 249}) == {0: 972, 1: 50}
