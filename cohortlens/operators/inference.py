"""Event rates, group tests, effect sizes and odds ratios.

Every test here runs on small aggregated tables: level counts, bin counts or
counts per distinct value.  Subject rows are scanned once per job by
``counts.level_counts`` / ``counts.bin_counts`` (or one conditional
aggregate), so the cost of a test does not grow with the number of levels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.oddsratio import odds_ratio_frame
from cohortlens.functions.ranking import running_totals
from cohortlens.functions.stats import (
    agresti_coull,
    chi2_upper_tail,
    erfc,
    normal_two_sided_p,
    proportion_z,
    stars,
)
from cohortlens.operators.counts import ALL, bin_counts, bin_label, level_counts
from cohortlens.spec import CohortSpec

RATE_COLUMNS = [
    "n", "events", "rate", "ci_lower", "ci_upper", "z_stat", "p_value", "sig", "significant", "direction", "small",
]


def add_rate_tests(counts: DataFrame, p0: Column, alpha: float = 0.05, small_n: int = 30) -> DataFrame:
    """Rate, Agresti-Coull interval, z-test against p0, stars, significance and direction."""
    n, events = F.col("n"), F.col("events")
    rate = F.try_divide(events.cast("double"), n.cast("double"))
    lower, upper = agresti_coull(events, n, alpha)
    out = counts.withColumn("rate", rate).withColumn("ci_lower", lower).withColumn("ci_upper", upper)
    out = out.withColumn("z_stat", proportion_z(F.col("rate"), n, p0))
    out = out.withColumn("p_value", normal_two_sided_p(F.col("z_stat")))
    significant = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    direction = F.when(significant, F.when(F.col("rate") > p0, "higher").when(F.col("rate") < p0, "lower"))
    return (
        out.withColumn("sig", F.when(F.col("p_value").isNull(), F.lit("ns")).otherwise(stars(F.col("p_value"))))
        .withColumn("significant", significant)
        .withColumn("direction", direction)
        .withColumn("small", n < small_n)
    )


def rates_from_counts(levels: DataFrame, bins: DataFrame | None, by: Sequence[str], alpha: float) -> DataFrame:
    """Rate rows for level counts (and bin counts), tested against the whole-group rate p0."""
    by = list(by)
    overall = levels.where(F.col("feature") == ALL).select(
        *by, F.try_divide(F.col("n1").cast("double"), F.col("n").cast("double")).alias("_p0")
    )
    cat = levels.where(F.col("feature") != ALL).select(
        *by, "feature", "level", F.lit(None).cast("double").alias("bin_lo"),
        F.lit(None).cast("double").alias("bin_hi"), "sort_key", "n", F.col("n1").alias("events"),
    )
    parts = cat
    if bins is not None:
        num = bins.select(
            *by, "feature", bin_label(F.col("bin_lo"), F.col("bin_hi"), F.col("w")).alias("level"),
            F.col("bin_lo").cast("double"), F.col("bin_hi").cast("double"),
            F.format_string("%025.6f", F.col("bin_lo") + F.lit(1e15)).alias("sort_key"),
            "n", F.col("n1").alias("events"),
        )
        parts = cat.unionByName(num)
    joined = parts.join(overall, by, "left") if by else parts.crossJoin(overall)
    return add_rate_tests(joined, F.col("_p0"), alpha).drop("_p0")


def rate_by_level(cohort: DataFrame, spec: CohortSpec, feature: str, alpha: float = 0.05) -> DataFrame:
    """Event rate per non-null level, with interval and test against the whole-cohort rate."""
    rates = rates_from_counts(level_counts(cohort, spec, [feature]), None, (), alpha)
    return rates.select("level", *RATE_COLUMNS)


def rate_by_bin(cohort: DataFrame, spec: CohortSpec, feature: str, width: float | None = None, alpha: float = 0.05) -> DataFrame:
    """Event rate per non-empty fixed-width bin; rows without a value count in p0 only."""
    width = width if width is not None else spec.widths[feature]
    levels = level_counts(cohort, spec, [])
    rates = rates_from_counts(levels, bin_counts(cohort, spec, {feature: width}), (), alpha)
    return rates.select("level", "bin_lo", "bin_hi", *RATE_COLUMNS)


def risk_scan(
    cohort: DataFrame,
    spec: CohortSpec,
    widths: dict[str, float] | None = None,
    alpha: float = 0.05,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rates and tests for every level of every category and every bin of every number, stacked.

    With ``by`` keys (for example a site) every statistic, p0 and the bin
    origin are computed within each group, in the same two aggregations.
    """
    widths = widths or {f: spec.widths[f] for f in spec.numeric}
    levels = level_counts(cohort, spec, spec.categorical, by)
    bins = bin_counts(cohort, spec, widths, by)
    rates = rates_from_counts(levels, bins, by, alpha)
    return rates.select(*by, "feature", "level", *RATE_COLUMNS, "bin_lo", "bin_hi", "sort_key")


def label_results(results: DataFrame, p0: Column, alpha: float = 0.05) -> DataFrame:
    """Stars (empty when p is missing), significance and direction for a table of test results."""
    significant = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    return (
        results.withColumn("sig", stars(F.col("p_value")))
        .withColumn("significant", significant)
        .withColumn(
            "direction",
            F.when(significant, F.when(F.col("rate") > p0, "higher").when(F.col("rate") < p0, "lower")),
        )
    )


def significant_groups(scan: DataFrame) -> DataFrame:
    """Significant scan rows ordered by p, feature and level, with scan-wide counts."""
    totals = scan.agg(
        F.count(F.lit(1)).alias("tested"),
        F.count_if("significant").alias("n_significant"),
        F.count_if(F.col("significant") & (F.col("direction") == "higher")).alias("n_higher"),
        F.count_if(F.col("significant") & (F.col("direction") == "lower")).alias("n_lower"),
    )
    sig = scan.where("significant").select("feature", "level", "rate", "p_value", "direction")
    # The significant rows are a subset of the aggregated scan: a small table.
    pos = F.row_number().over(Window.orderBy("p_value", "feature", "level")).cast("int")
    return sig.withColumn("pos", pos).crossJoin(totals).select(
        "feature", "level", "rate", "p_value", "direction", "pos",
        *[F.col(c).cast("bigint").alias(c) for c in ["tested", "n_significant", "n_higher", "n_lower"]],
    )


def proportion_ci(counts: DataFrame, alpha: float = 0.05, small_n: int = 30) -> DataFrame:
    """Agresti-Coull interval for each row of a table with ``events`` and ``n``."""
    lower, upper = agresti_coull(F.col("events"), F.col("n"), alpha)
    return counts.withColumn("rate", F.try_divide(F.col("events").cast("double"), F.col("n").cast("double"))).withColumn(
        "ci_lower", lower).withColumn("ci_upper", upper).withColumn("small", F.col("n") < small_n)


def rates_by_group(cohort: DataFrame, spec: CohortSpec, group: str) -> DataFrame:
    """(group, n, events) over the cohort."""
    return cohort.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(spec.outcome) == 1).alias("events")
    )


def proportion_test(cohort: DataFrame, spec: CohortSpec, group: str) -> DataFrame:
    """Two-sided z-test of each group's event rate against the whole-cohort rate."""
    counts = rates_by_group(cohort, spec, group)
    overall = counts.agg((F.sum("events") / F.sum("n")).alias("_p0"))
    rate = F.try_divide(F.col("events").cast("double"), F.col("n").cast("double"))
    out = counts.crossJoin(overall).withColumn("rate", rate)
    out = out.withColumn("z_stat", proportion_z(F.col("rate"), F.col("n"), F.col("_p0")))
    return out.withColumn("p_value", normal_two_sided_p(F.col("z_stat"))).select(
        group, F.col("n").cast("bigint"), F.col("events").cast("bigint"), "rate", "z_stat", "p_value"
    )


# ---------------------------------------------------------------- numeric tests


def value_counts(cohort: DataFrame, spec: CohortSpec, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., feature, value, c0, c1): subjects per distinct non-null value and outcome."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    long = cohort.select(*by, F.col(spec.outcome).alias("_y"), F.inline(F.array(*entries))).where(
        F.col("value").isNotNull()
    )
    return long.groupBy(*by, "feature", "value").agg(
        F.count_if(F.col("_y") == 0).alias("c0"), F.count_if(F.col("_y") == 1).alias("c1")
    )


def rank_sum_test(u: Column, n0: Column, n1: Column, ties: Column) -> tuple[Column, Column]:
    """z and p-value of a U statistic; ``ties`` sums t³ − t over the counts t of equal values."""
    big_n = n0 + n1
    sigma2 = n0 * n1 / 12.0 * (big_n + 1.0 - F.try_divide(ties, big_n * (big_n - 1.0)))
    ok = (n0 > 0) & (n1 > 0) & (sigma2 > 0)
    z = F.when(ok, (F.abs(u - n0 * n1 / 2.0) - 0.5) / F.sqrt(sigma2))
    return z, F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / F.lit(math.sqrt(2.0)))))


def mann_whitney(cohort: DataFrame, spec: CohortSpec, features: Sequence[str] | None = None) -> DataFrame:
    """U of the non-event group with the tie-corrected, continuity-corrected normal p-value."""
    features = list(features or spec.numeric)
    vc = value_counts(cohort, spec, features)
    cum = running_totals(vc, ["feature"], ["value"], {"_cum1": "c1"})
    c0, c1 = F.col("c0").cast("double"), F.col("c1").cast("double")
    t = c0 + c1
    per = cum.groupBy("feature").agg(
        F.sum(c0).alias("n0"),
        F.sum(c1).alias("n1"),
        F.sum(c0 * (F.col("_cum1").cast("double") - c1 / 2.0)).alias("u"),
        F.sum(t * t * t - t).alias("_ties"),
    )
    n0, n1 = F.col("n0"), F.col("n1")
    z, p_value = rank_sum_test(F.col("u"), n0, n1, F.col("_ties"))
    out = per.withColumn("z", z).withColumn("p_value", p_value)
    return out.select(
        "feature", n0.cast("bigint").alias("n0"), n1.cast("bigint").alias("n1"),
        F.when((n0 > 0) & (n1 > 0), F.col("u")).alias("u"), "z", "p_value",
    )


def magnitude(d: Column) -> Column:
    a = F.abs(d)
    return F.when(d.isNull(), None).when(a < 0.2, "negligible").when(a < 0.5, "small").when(a < 0.8, "medium").otherwise("large")


def pooled_difference(n0: Column, m0: Column, v0: Column, n1: Column, m1: Column, v1: Column) -> Column:
    """Difference of two means over their pooled standard deviation, from counts, means and variances."""
    pooled = F.sqrt(F.try_divide((n0 - 1) * v0 + (n1 - 1) * v1, n0 + n1 - 2))
    return F.when(pooled > 0, (m1 - m0) / pooled)


def cohens_d(cohort: DataFrame, spec: CohortSpec, features: Sequence[str] | None = None) -> DataFrame:
    """Pooled-SD standardised mean difference (events minus non-events) per numeric feature."""
    features = list(features or spec.numeric)
    y = F.col(spec.outcome)
    aggs = []
    for f in features:
        for g in (0, 1):
            v = F.when(y == g, F.col(f))
            aggs += [F.count(v).alias(f"{f}__n{g}"), F.avg(v).alias(f"{f}__m{g}"), F.var_samp(v).alias(f"{f}__v{g}")]
    wide = cohort.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            *[F.col(f"{f}__{s}{g}").alias(f"{s}{g}") for s in ("n", "m", "v") for g in (0, 1)],
        )
        for f in features
    ]
    long = wide.select(F.inline(F.array(*rows)))
    d = pooled_difference(*(F.col(f"{s}{g}") for g in (0, 1) for s in ("n", "m", "v")))
    return long.withColumn("d", d).select("feature", "d", magnitude(F.col("d")).alias("magnitude"))


# ------------------------------------------------------------ categorical tests


def chi_square(levels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Independence test per feature from level counts (Yates' correction when dof = 1).

    Returns (by..., feature, n, statistic, dof, p_value, n_levels, n_outcomes).
    """
    by = list(by)
    lv = levels.where((F.col("feature") != ALL) & (F.col("n") > 0))
    w = Window.partitionBy(*by, "feature")
    t = (
        lv.withColumn("_t0", F.sum("n0").over(w))
        .withColumn("_t1", F.sum("n1").over(w))
        .withColumn("_nn", F.sum("n").over(w))
        .withColumn("_levels", F.count(F.lit(1)).over(w))
    )
    k = (F.col("_t0") > 0).cast("int") + (F.col("_t1") > 0).cast("int")
    t = t.withColumn("_k", k).withColumn("_dof", (F.col("_levels") - 1) * (F.col("_k") - 1))

    def cell(obs: str, col_total: str) -> Column:
        e = F.col("n").cast("double") * F.col(col_total).cast("double") / F.col("_nn").cast("double")
        dev = F.abs(F.col(obs).cast("double") - e)
        yates = F.greatest(dev - 0.5, F.lit(0.0))
        contrib = F.when(F.col("_dof") == 1, yates * yates / e).otherwise(dev * dev / e)
        return F.when(F.col(col_total) > 0, contrib).otherwise(F.lit(0.0))

    t = t.withColumn("_cell", cell("n0", "_t0") + cell("n1", "_t1"))
    agg = t.groupBy(*by, "feature").agg(
        F.first("_nn").alias("n"),
        F.sum("_cell").alias("_stat"),
        F.first("_dof").alias("dof"),
        F.first("_levels").alias("n_levels"),
        F.first("_k").alias("n_outcomes"),
    )
    stat = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_stat"))
    return agg.withColumn("statistic", stat).withColumn(
        "p_value", chi2_upper_tail(F.col("statistic"), F.col("dof"))
    ).select(*by, "feature", F.col("n").cast("bigint"), "statistic", F.col("dof").cast("int"), "p_value", "n_levels", "n_outcomes")


def cramers_v(chi: DataFrame) -> DataFrame:
    """V = sqrt(χ²/(n·(min(levels, outcomes) − 1))), null when that minimum is 1."""
    m = F.least(F.col("n_levels"), F.col("n_outcomes"))
    v = F.when(m > 1, F.sqrt(F.col("statistic") / (F.col("n").cast("double") * (m - 1))))
    return chi.withColumn("v", v)


_OR_SCHEMA = T.StructType([
    T.StructField("odds_ratio", T.DoubleType()),
    T.StructField("or_lower", T.DoubleType()),
    T.StructField("or_upper", T.DoubleType()),
])


@F.pandas_udf(_OR_SCHEMA)
def exact_or_udf(a, b, c, d):
    return odds_ratio_frame(a, b, c, d)


def _baseline_levels(levels: DataFrame, spec: CohortSpec) -> DataFrame:
    """Per feature: the configured baseline if observed, else the first level in sorted order."""
    lv = levels.where((F.col("feature") != ALL))
    configured = F.create_map(*[x for f, b in spec.baselines.items() for x in (F.lit(f), F.lit(b))]) if spec.baselines else None
    pref = F.try_element_at(configured, F.col("feature")) if configured is not None else F.lit(None).cast("string")
    is_pref = F.coalesce(F.col("level") == pref, F.lit(False))
    ranked = lv.withColumn("_pref", is_pref).groupBy("feature").agg(
        F.min_by("level", F.struct((~F.col("_pref")).alias("_np"), F.col("sort_key"))).alias("baseline")
    )
    return ranked


def level_odds_ratios(levels: DataFrame, spec: CohortSpec, features: Sequence[str] | None = None) -> DataFrame:
    """Exact odds ratio of every level against its feature's baseline level."""
    features = list(features or spec.categorical)
    lv = levels.where(F.col("feature").isin(*features))
    base = _baseline_levels(lv, spec)
    base_counts = lv.join(base, "feature").where(F.col("level") == F.col("baseline")).select(
        "feature", F.col("n0").alias("_b0"), F.col("n1").alias("_b1")
    )
    joined = lv.join(base, "feature").join(base_counts, "feature")
    is_base = F.col("level") == F.col("baseline")
    ors = exact_or_udf(F.col("n1"), F.col("n0"), F.col("_b1"), F.col("_b0"))
    out = joined.withColumn("is_baseline", is_base).withColumn("_or", F.when(~is_base, ors))
    return out.select(
        "feature", "level", F.col("n0").cast("bigint"), F.col("n1").cast("bigint"), "is_baseline",
        F.when(F.col("is_baseline"), F.lit(1.0)).otherwise(F.col("_or.odds_ratio")).alias("odds_ratio"),
        F.col("_or.or_lower").alias("or_lower"),
        F.col("_or.or_upper").alias("or_upper"),
        "sort_key",
    )


def binary_odds_ratios(levels: DataFrame, spec: CohortSpec) -> DataFrame:
    """One exact odds ratio per two-level feature: second sorted level against the first."""
    lv = levels.where((F.col("feature") != ALL) & F.col("feature").isin(*spec.categorical))
    w = Window.partitionBy("feature")
    ranked = lv.withColumn("_levels", F.count(F.lit(1)).over(w)).withColumn(
        "_pos", F.row_number().over(w.orderBy("sort_key"))
    ).where(F.col("_levels") == 2)
    first = ranked.where(F.col("_pos") == 1).select("feature", F.col("n0").alias("_b0"), F.col("n1").alias("_b1"))
    second = ranked.where(F.col("_pos") == 2).join(first, "feature")
    ors = exact_or_udf(F.col("n1"), F.col("n0"), F.col("_b1"), F.col("_b0"))
    return second.withColumn("_or", ors).select(
        "feature", "level", F.col("_or.odds_ratio").alias("odds_ratio"),
        F.col("_or.or_lower").alias("or_lower"), F.col("_or.or_upper").alias("or_upper"),
    )
