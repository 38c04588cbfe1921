"""The group comparison of events with non-events on the clean cohort, and what follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.stats import stars
from cohortlens.operators import describe, inference, transforms
from cohortlens.operators.counts import level_counts
from cohortlens.plans.cleaning import clean_table
from cohortlens.spec import STROKE, CohortSpec
from cohortlens.storage import new_output_dir, write_and_reload

REPORT_COLUMNS = [
    "feature", "order", "test", "n0", "n1", "statistic", "dof", "p_value", "effect", "magnitude",
    "odds_ratio", "or_lower", "or_upper", "sig",
]


def group_comparison_from(clean: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """One row per feature, numbers first: test, group sizes, statistic, p, effect and odds ratio."""
    order = F.create_map(*[x for i, f in enumerate([*spec.numeric, *spec.categorical]) for x in (F.lit(f), F.lit(i + 1))])
    mw = inference.mann_whitney(clean, spec)
    d = inference.cohens_d(clean, spec)
    nulld = F.lit(None).cast("double")
    numbers = mw.join(d, "feature").select(
        "feature", F.lit("mann_whitney").alias("test"), "n0", "n1", F.col("u").alias("statistic"),
        F.lit(None).cast("int").alias("dof"), "p_value", F.col("d").alias("effect"), "magnitude",
        nulld.alias("odds_ratio"), nulld.alias("or_lower"), nulld.alias("or_upper"),
    )
    levels = level_counts(clean, spec)
    chi = inference.cramers_v(inference.chi_square(levels))
    groups = levels.where(F.col("feature").isin(*spec.categorical)).groupBy("feature").agg(
        F.sum("n0").cast("bigint").alias("n0"), F.sum("n1").cast("bigint").alias("n1")
    )
    ors = inference.binary_odds_ratios(levels, spec).where(F.col("feature").isin(*spec.binary())).select(
        "feature", "odds_ratio", "or_lower", "or_upper"
    )
    cats = chi.join(groups, "feature").join(ors, "feature", "left").select(
        "feature", F.lit("chi_square").alias("test"), "n0", "n1", "statistic", "dof", "p_value",
        F.col("v").alias("effect"), F.lit(None).cast("string").alias("magnitude"), "odds_ratio", "or_lower", "or_upper",
    )
    out = numbers.unionByName(cats)
    return out.withColumn("order", F.try_element_at(order, F.col("feature")).cast("int")).withColumn(
        "sig", F.when(F.col("p_value").isNull(), F.lit("ns")).otherwise(stars(F.col("p_value")))
    ).select(*REPORT_COLUMNS)


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_comparison_from(clean_table(spark, data_dir))


def group_comparison_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare events with non-events on every feature; write and return the comparison table."""
    out_dir = out_dir or new_output_dir(spark, "group_comparison")
    return write_and_reload(comparison_table(spark, data_dir), f"{out_dir}/comparison")


def rank_findings_from(report: DataFrame, clean: DataFrame, spec: CohortSpec = STROKE, top: int = 3, alpha: float = 0.05) -> DataFrame:
    """Rank significant features by |effect| (3 decimals) into primary and secondary findings."""
    med = describe.group_summary(clean, spec).groupBy("feature").agg(
        F.max(F.when(F.col("outcome") == 0, F.col("median"))).alias("_m0"),
        F.max(F.when(F.col("outcome") == 1, F.col("median"))).alias("_m1"),
    )
    r = report.join(med, "feature", "left")
    strength = F.round(F.abs(F.col("effect")), 3)
    sig = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    r = r.withColumn("strength", strength).withColumn("_sig", sig)
    # One row per feature: a tiny table.
    w = Window.partitionBy("_sig").orderBy(F.col("strength").desc_nulls_last(), "feature")
    r = r.withColumn("rank", F.when(F.col("_sig"), F.row_number().over(w)).cast("int"))
    tier = F.when(~F.col("_sig"), "not significant").when(F.col("rank") <= top, "primary").otherwise("secondary")
    binary = F.col("feature").isin(*spec.binary())
    direction = (
        F.when(F.col("test") == "mann_whitney",
               F.when(F.col("_m1") > F.col("_m0"), "higher").when(F.col("_m1") < F.col("_m0"), "lower")
               .when(F.col("_m1") == F.col("_m0"), "equal"))
        .when(binary, F.when(F.col("odds_ratio") > 1, "higher").when(F.col("odds_ratio") < 1, "lower"))
    )
    return r.select("feature", "strength", "rank", tier.alias("tier"), direction.alias("direction"))


def rank_findings(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return rank_findings_from(group_comparison_from(clean), clean, STROKE, top)


def comparison_summary_from(report: DataFrame, alpha: float = 0.05) -> DataFrame:
    return report.agg(
        F.count(F.lit(1)).cast("bigint").alias("tested"),
        F.count_if(F.col("p_value") < alpha).cast("bigint").alias("significant"),
        F.count_if((F.col("test") == "mann_whitney") & (F.abs("effect") >= 0.8)).cast("bigint").alias("large_effect"),
        F.count_if(F.col("odds_ratio") > 2).cast("bigint").alias("high_odds"),
    )


def comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison_summary_from(comparison_table(spark, data_dir))


def select_features_from(report: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Features whose comparison test is significant, with their position in the report."""
    return report.where(F.col("p_value") < alpha).select("feature", "test", "p_value", F.col("order").alias("pos"))


def select_features(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    return select_features_from(comparison_table(spark, data_dir), alpha)


def format_results_from(report: DataFrame, clean: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """Display strings: p-value, mean (SD) and median [q1-q3] per group, n (%) and odds ratio (interval)."""
    gs = describe.group_summary(clean, spec)
    wide = gs.groupBy("feature").agg(*[
        F.max(F.when(F.col("outcome") == g, transforms.mean_sd_text(F.col("mean"), F.col("sd")))).alias(f"mean_sd_{g}")
        for g in (0, 1)
    ], *[
        F.max(F.when(F.col("outcome") == g, transforms.median_iqr_text(F.col("median"), F.col("q1"), F.col("q3")))).alias(f"median_iqr_{g}")
        for g in (0, 1)
    ])
    total = F.col("n0") + F.col("n1")
    return report.join(wide, "feature", "left").select(
        "feature", "order", "test",
        transforms.p_text(F.col("p_value")).alias("p_value_text"),
        transforms.n_pct_text(F.col("n0"), 100.0 * F.col("n0") / total).alias("non_events_n_pct"),
        transforms.n_pct_text(F.col("n1"), 100.0 * F.col("n1") / total).alias("events_n_pct"),
        F.col("mean_sd_0").alias("non_events_mean_sd"), F.col("mean_sd_1").alias("events_mean_sd"),
        F.col("median_iqr_0").alias("non_events_median_iqr"), F.col("median_iqr_1").alias("events_median_iqr"),
        F.format_string("%.3f", F.col("effect")).alias("effect_text"),
        transforms.or_text(F.col("odds_ratio"), F.col("or_lower"), F.col("or_upper")).alias("odds_ratio_text"),
        "sig",
    )


def format_results(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return format_results_from(group_comparison_from(clean), clean)
