"""Statistical jobs over the current cohort: rates, scans, group tests and odds ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.stats import binomial_two_sided_p
from cohortlens.operators import combinations, describe, inference, multiple_testing, regression, standardize
from cohortlens.operators.counts import ALL, level_counts
from cohortlens.plans import tables
from cohortlens.spec import STROKE, CohortSpec
from cohortlens.storage import materialize, small_side

RISK_COLUMNS = ["feature", "level", *inference.RATE_COLUMNS]


def rate_by_level(spark: SparkSession, data_dir: str, feature: str = "gender", alpha: float = 0.05) -> DataFrame:
    return inference.rate_by_level(tables.cohort(spark, data_dir, columns=[feature, STROKE.outcome]), STROKE, feature, alpha)


def rate_by_bin(spark: SparkSession, data_dir: str, feature: str = "age", width: float | None = None, alpha: float = 0.05) -> DataFrame:
    return inference.rate_by_bin(tables.cohort(spark, data_dir, columns=[feature, STROKE.outcome]), STROKE, feature, width, alpha)


def proportion_ci(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    counts = inference.rates_by_group(tables.cohort(spark, data_dir, columns=["site_id", STROKE.outcome]), STROKE, "site_id")
    out = inference.proportion_ci(counts, alpha)
    return out.select("site_id", F.col("n").cast("bigint"), F.col("events").cast("bigint"), "rate", "ci_lower", "ci_upper", "small")


def proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.proportion_test(tables.cohort(spark, data_dir, columns=["site_id", STROKE.outcome]), STROKE, "site_id")


def risk_scan(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Rates, intervals and tests for every level and bin of every feature, in one table."""
    return inference.risk_scan(tables.cohort(spark, data_dir), STROKE, alpha=alpha).select(*RISK_COLUMNS)


def risk_scan_by_site(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """The risk scan within every hospital, each with its own p0 and bin origin."""
    scan = inference.risk_scan(tables.cohort(spark, data_dir), STROKE, alpha=alpha, by=["site_id"])
    # sites is a fixed lookup table of hospitals.
    regions = F.broadcast(tables.sites(spark, data_dir).select("site_id", "region"))
    return scan.join(regions, "site_id", "left").select("site_id", "region", *RISK_COLUMNS)


def site_risk_alerts(spark: SparkSession, data_dir: str, level: float = 0.05) -> DataFrame:
    """Patient groups at unusual risk within their hospital, corrected for all groups of all hospitals tested at once."""
    cohort = materialize(tables.cohort(spark, data_dir))
    scan = inference.risk_scan(cohort, STROKE, by=["site_id"]).select("site_id", "feature", "level", F.col("n").cast("long"), F.col("events").cast("long"))
    rates = cohort.groupBy("site_id").agg(F.avg(STROKE.outcome).alias("p0")).where("p0 > 0 and p0 < 1")
    groups = scan.join(small_side(rates), "site_id").withColumn("p_value", binomial_two_sided_p(F.col("events"), F.col("n"), F.col("p0")))
    tested = multiple_testing.adjust_p_values(groups).withColumn("expected", F.col("n") * F.col("p0")).withColumn("alert", F.col("q_value") < level)
    direction = F.when(F.col("alert"), F.when(F.col("events") > F.col("expected"), "higher").otherwise("lower"))
    # sites is a fixed lookup table of hospitals.
    regions = F.broadcast(tables.sites(spark, data_dir).select("site_id", "region"))
    return tested.join(regions, "site_id", "left").select(
        "site_id", "feature", "level", "region", "n", "events", "expected", "p_value", "p_bonferroni", "q_value", "alert", direction.alias("direction"),
    )


def find_risk_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of two or three risk factors whose patients have more events than any of them explains alone."""
    return combinations.risk_combinations(tables.cohort(spark, data_dir, columns=[*STROKE.features, STROKE.outcome]), STROKE)


def site_effect_on_rate(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Each hospital's event rate adjusted for the age make-up of its patients.

    Indirect standardisation over ten-year age bands (unknown ages form their
    own band): observed against expected events, the SMR with its interval and
    exact Poisson p-value, and the adjusted rate, so a site's own effect can be
    told apart from treating older patients.
    """
    c = tables.cohort(spark, data_dir, columns=["site_id", "age", STROKE.outcome])
    out = standardize.indirect_standardization(c, STROKE, "site_id", standardize.age_band(F.col("age")), alpha)
    # sites is a fixed lookup table of hospitals.
    regions = F.broadcast(tables.sites(spark, data_dir).select("site_id", "region"))
    return out.join(regions, "site_id", "left").select("site_id", "region", *[c for c in out.columns if c != "site_id"])


def significant_groups(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    return inference.significant_groups(risk_scan(spark, data_dir, alpha))


def label_results(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Stars, significance and direction for the level rates of every category."""
    c = tables.cohort(spark, data_dir)
    levels = level_counts(c, STROKE)
    scan = inference.rates_from_counts(levels, None, (), alpha)
    p0 = levels.where(F.col("feature") == ALL).select((F.col("n1") / F.col("n")).alias("_p0"))
    labelled = inference.label_results(scan.select("feature", "level", "rate", "p_value").crossJoin(p0), F.col("_p0"), alpha)
    return labelled.select("feature", "level", "p_value", "sig", "significant", "direction")


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.mann_whitney(tables.cohort(spark, data_dir, columns=[*STROKE.numeric, STROKE.outcome]), STROKE)


def cohens_d(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.cohens_d(tables.cohort(spark, data_dir, columns=[*STROKE.numeric, STROKE.outcome]), STROKE)


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    chi = inference.chi_square(level_counts(tables.cohort(spark, data_dir), STROKE))
    return chi.select("feature", "n", "statistic", "dof", "p_value")


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    chi = inference.chi_square(level_counts(tables.cohort(spark, data_dir), STROKE))
    return inference.cramers_v(chi).select("feature", "v")


def level_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = level_counts(tables.cohort(spark, data_dir), STROKE)
    return inference.level_odds_ratios(levels, STROKE).drop("sort_key")


def binary_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = level_counts(tables.cohort(spark, data_dir), STROKE)
    return inference.binary_odds_ratios(levels, STROKE)


def multivariable_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of every risk factor adjusted for all the others."""
    return regression.adjusted_odds_ratios(tables.cohort(spark, data_dir), STROKE)


def table_one_from(cohort: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """Characteristics by outcome: category headers with the chi-square p, level counts, then numbers."""
    levels = level_counts(cohort, spec)
    chi = inference.chi_square(levels).select("feature", "p_value")
    cont = describe.contingency(levels)
    order = F.create_map(*[x for i, f in enumerate(spec.features) for x in (F.lit(f), F.lit(i))])
    cat_order = F.create_map(*[x for i, f in enumerate(spec.categorical) for x in (F.lit(f), F.lit(i))])
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    headers = chi.select(
        F.try_element_at(cat_order, F.col("feature")).alias("_g"), F.lit(0).alias("_s"), F.lit("").alias("_k"),
        "feature", F.lit(None).cast("string").alias("level"), null_l.alias("n0"), null_l.alias("n1"),
        null_d.alias("pct0"), null_d.alias("pct1"), null_d.alias("mean0"), null_d.alias("sd0"), null_d.alias("mean1"),
        null_d.alias("sd1"), "p_value",
    )
    level_rows = cont.select(
        F.try_element_at(cat_order, F.col("feature")).alias("_g"), F.lit(1).alias("_s"), F.col("sort_key").alias("_k"),
        "feature", "level", "n0", "n1", F.col("pct_of_non_events").alias("pct0"), F.col("pct_of_events").alias("pct1"),
        null_d.alias("mean0"), null_d.alias("sd0"), null_d.alias("mean1"), null_d.alias("sd1"), null_d.alias("p_value"),
    )
    gs = describe.group_summary(cohort, spec)
    wide = gs.groupBy("feature").agg(
        F.max(F.when(F.col("outcome") == 0, F.col("mean"))).alias("mean0"),
        F.max(F.when(F.col("outcome") == 0, F.col("sd"))).alias("sd0"),
        F.max(F.when(F.col("outcome") == 1, F.col("mean"))).alias("mean1"),
        F.max(F.when(F.col("outcome") == 1, F.col("sd"))).alias("sd1"),
    )
    mw = inference.mann_whitney(cohort, spec).select("feature", "p_value")
    ncat = len(spec.categorical)
    num_rows = wide.join(mw, "feature", "left").select(
        (F.lit(ncat) + F.try_element_at(order, F.col("feature"))).alias("_g"), F.lit(0).alias("_s"), F.lit("").alias("_k"),
        "feature", F.lit(None).cast("string").alias("level"), null_l.alias("n0"), null_l.alias("n1"),
        null_d.alias("pct0"), null_d.alias("pct1"), "mean0", "sd0", "mean1", "sd1", "p_value",
    )
    rows = headers.unionByName(level_rows).unionByName(num_rows)
    # At most a few dozen rows: one per feature and level.
    pos = F.row_number().over(Window.orderBy("_g", "_s", "_k")).cast("int")
    return rows.withColumn("pos", pos).select(
        "pos", "feature", "level", "n0", "n1", "pct0", "pct1", "mean0", "sd0", "mean1", "sd1", "p_value"
    )


def table_one(spark: SparkSession, data_dir: str) -> DataFrame:
    # Four aggregations read the cohort: it is computed once.
    return table_one_from(materialize(tables.cohort(spark, data_dir)))


def odds_forest_from(cohort: DataFrame, spec: CohortSpec = STROKE, level_features=("work_type", "smoking_status", "gender")) -> DataFrame:
    """Level and binary odds ratios in one table with baselines and a direction."""
    levels = level_counts(cohort, spec)
    lvl = inference.level_odds_ratios(levels, spec, list(level_features))
    finite = F.col("odds_ratio").isNotNull() & (F.col("odds_ratio") > 0) & (F.col("odds_ratio") < float("inf"))
    lvl_rows = lvl.where(F.col("is_baseline") | finite).select(
        F.lit("level").alias("group"), "feature", "level", "odds_ratio", "or_lower", "or_upper",
        F.when(F.col("is_baseline"), "baseline").when(F.col("or_lower") > 1, "higher")
        .when(F.col("or_upper") < 1, "lower").otherwise("none").alias("direction"),
    )
    chi = inference.chi_square(levels).select("feature", F.col("p_value").alias("_p"))
    bin_rows = inference.binary_odds_ratios(levels, spec).join(chi, "feature", "left").where(finite).select(
        F.lit("binary").alias("group"), "feature", "level", "odds_ratio", "or_lower", "or_upper",
        F.when(F.col("_p") < 0.05, F.when(F.col("odds_ratio") > 1, "higher").when(F.col("odds_ratio") < 1, "lower")
               .otherwise("none")).otherwise("none").alias("direction"),
    )
    rows = lvl_rows.unionByName(bin_rows)
    # A few dozen rows at most.
    pos = F.row_number().over(Window.orderBy(F.col("group").desc(), "odds_ratio", "feature", "level")).cast("int")
    return rows.withColumn("pos", pos)


def odds_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds_forest_from(materialize(tables.cohort(spark, data_dir)))
