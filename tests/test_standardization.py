"""Indirect standardisation against a brute-force computation on rows built here."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from cohortlens.functions.stats import byar_interval, z_quantile
from cohortlens.operators.standardize import age_band, indirect_standardization
from cohortlens.spec import CohortSpec
from tests.helpers import assert_same_rows

SPEC = CohortSpec(id_col="id", outcome="y", features=("age",), numeric=("age",))

# Rows built for the test: a hot site, a null site, null / NaN / 999 / -1 ages,
# fractional infant ages, band edges and repeated (site, age) keys.
ROWS = [
    *[(i, 1, 70.0 + (i % 15), int(i % 4 == 0)) for i in range(60)],
    *[(100 + i, 2, 30.0 + (i % 25), int(i % 11 == 0)) for i in range(40)],
    (200, 2, 80.0, 1), (201, 2, 79.99, 0), (202, 2, 0.5, 0), (203, 2, 1.25, 1),
    (204, 3, None, 1), (205, 3, float("nan"), 0), (206, 3, 999.0, 1), (207, 3, -1.0, 0),
    (208, 3, 45.0, 0), (209, 3, 45.0, 0), (210, 3, 45.0, 0),
    (211, None, 62.0, 1), (212, None, None, 0),
    (213, 4, 20.0, 0), (214, 4, 21.0, 0),
]


def _band(a):
    if a is None or math.isnan(a) or a < 0 or a >= 130:
        return "unknown"
    start = int(math.floor(a / 10) * 10)
    return "80+" if start >= 80 else f"{start}-{start + 9}"


def _poisson_cdf(k: int, mu: float) -> float:
    if mu == 0:
        return 1.0
    return sum(math.exp(i * math.log(mu) - mu - math.lgamma(i + 1)) for i in range(k + 1))


def _brute(rows, alpha=0.05):
    df = pd.DataFrame(rows, columns=["id", "site", "age", "y"])
    df["band"] = [_band(a) for a in df["age"]]
    rates = df.groupby("band")["y"].mean().to_dict()
    p0 = df["y"].mean()
    z = z_quantile(alpha)
    out = []
    for site, g in df.groupby("site", dropna=False):
        o = int(g["y"].sum())
        e = float(sum(rates[b] for b in g["band"]))
        le = _poisson_cdf(o, e)
        ge = 1.0 if o == 0 else 1.0 - _poisson_cdf(o - 1, e)
        p = min(1.0, 2.0 * min(le, ge))
        # A group whose strata never had an event expects none: its ratios are undefined.
        div = (lambda a: a / e) if e > 0 else (lambda a: None)
        lo = div(0.0 if o == 0 else o * (1 - 1 / (9 * o) - z / (3 * math.sqrt(o))) ** 3)
        hi = div((o + 1) * (1 - 1 / (9 * (o + 1)) + z / (3 * math.sqrt(o + 1))) ** 3)
        smr = div(o)
        out.append({
            "site": None if pd.isna(site) else int(site), "n": len(g), "events": o, "crude_rate": o / len(g),
            "expected": e, "smr": smr, "smr_lower": lo, "smr_upper": hi, "p_value": p,
            "adjusted_rate": None if smr is None else smr * p0, "significant": p < alpha,
        })
    return pd.DataFrame(out)


def test_indirect_standardization_equals_brute_force(spark):
    cohort = spark.createDataFrame(ROWS, "id long, site long, age double, y int")
    got = indirect_standardization(cohort, SPEC, "site", age_band(F.col("age"))).toPandas()
    want = _brute(ROWS)
    # The null site is a group of its own; give it a sortable key on both sides.
    for t in (got, want):
        t["site"] = t["site"].astype("float").fillna(-1).astype("int64")
    assert_same_rows(got, want, ["site"], float_tol=1e-7)
    # Every subject is in its own stratum, so expected events add up to observed events.
    assert abs(got["expected"].sum() - got["events"].sum()) < 1e-9


def test_age_bands_keep_every_row():
    ages = [None, float("nan"), -1.0, 0.0, 0.5, 9.99, 10.0, 79.99, 80.0, 129.0, 130.0, 999.0]
    assert [_band(a) for a in ages] == [
        "unknown", "unknown", "unknown", "0-9", "0-9", "0-9", "10-19", "70-79", "80+", "80+", "unknown", "unknown",
    ]


def test_age_band_column_matches_rule(spark):
    ages = [None, float("nan"), -1.0, 0.0, 0.5, 9.99, 10.0, 79.99, 80.0, 129.0, 130.0, 999.0]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "i int, age double")
    got = [r["b"] for r in df.select("i", age_band(F.col("age")).alias("b")).orderBy("i").collect()]
    assert got == [_band(a) for a in ages]


def test_byar_interval_is_close_to_exact_poisson_limits(spark):
    # Exact (Garwood) 95% limits for 10 observed events: 4.7954 and 18.3904.
    row = spark.range(1).select(*[c.alias(n) for c, n in zip(byar_interval(F.lit(10), F.lit(1.0), 0.05), ["lo", "hi"])]).first()
    assert abs(row["lo"] - 4.7954) < 0.01
    assert abs(row["hi"] - 18.3904) < 0.01
