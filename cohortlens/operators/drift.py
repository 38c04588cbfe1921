"""Comparison of each period's subjects with those of all earlier periods together.

Every subject belongs to one period.  What a period's test needs of the earlier ones are running totals of
counts per level and per distinct value, so no subject is read again for each later period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ranking import running_totals
from cohortlens.operators.counts import ALL, level_counts
from cohortlens.operators.inference import chi_square, cramers_v, pooled_difference, rank_sum_test
from cohortlens.spec import CohortSpec
from cohortlens.storage import materialize


def _earlier(*keys: str, period: str) -> Window:
    return Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)


def present_values(cohort: DataFrame, spec: CohortSpec, period: str) -> DataFrame:
    """(period, feature, n0, n1, missing0, missing1) of every period but the first."""
    per = cohort.groupBy(period).agg(F.count("*").alias("all1"), *(F.count(f).alias(f) for f in spec.features))
    long = per.select(period, "all1", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("n1")) for f in spec.features])))
    before = _earlier("feature", period=period)
    long = long.withColumn("n0", F.sum("n1").over(before)).withColumn("all0", F.sum("all1").over(before)).where("all0 is not null")
    missing = [((F.col(f"all{g}") - F.col(f"n{g}")) / F.col(f"all{g}")).alias(f"missing{g}") for g in (0, 1)]
    return long.select(period, "feature", "n0", "n1", *missing)


def category_drift(cohort: DataFrame, spec: CohortSpec, period: str) -> DataFrame:
    """(period, feature, p_value, effect): chi-square test and Cramér's V of period against level."""
    counts = materialize(level_counts(cohort, spec, by=[period]).select(period, "feature", "level", "n"))
    # One row per period and level: a level seen only earlier counts in later tests too.
    grid = counts.select(period).distinct().crossJoin(counts.where(F.col("feature") != ALL).select("feature", "level").distinct())
    levels = grid.join(counts, [period, "feature", "level"], "left").select(period, "feature", "level", F.coalesce("n", F.lit(0)).alias("n1"))
    levels = levels.withColumn("n0", F.coalesce(F.sum("n1").over(_earlier("feature", "level", period=period)), F.lit(0)))
    tests = cramers_v(chi_square(levels.withColumn("n", F.col("n0") + F.col("n1")), [period]))
    return tests.select(period, "feature", "p_value", F.col("v").alias("effect"))


def number_drift(cohort: DataFrame, spec: CohortSpec, period: str) -> DataFrame:
    """(period, feature, p_value, effect): Mann-Whitney test and Cohen's d of a period against the earlier ones."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in spec.numeric]
    values = cohort.select(period, F.inline(F.array(*entries))).where("value is not null")
    values = materialize(values.groupBy("feature", "value", period).agg(F.count("*").alias("n")))
    periods = [r[0] for r in values.select(period).distinct().orderBy(period).collect()]  # calendar periods, however many subjects
    # below_k: subjects of periods before the k-th whose value is smaller, or equal and so earlier in this order.
    parts = values.select("*", *[F.when(F.col(period) < p, F.col("n")).otherwise(0).alias(f"n_{k}") for k, p in enumerate(periods)])
    ranked = running_totals(parts, ["feature"], ["value", period], {f"below_{k}": f"n_{k}" for k in range(len(periods))})
    below = F.coalesce(*[F.when(F.col(period) == p, F.col(f"below_{k}")) for k, p in enumerate(periods)], F.lit(0))
    equal = F.coalesce(F.sum("n").over(_earlier("feature", "value", period=period)), F.lit(0)).cast("double")
    ranked = ranked.select("feature", "value", period, "n", below.alias("below"), equal.alias("equal"))
    centre = F.broadcast(values.groupBy("feature").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("centre")))  # a row per feature
    n, e, x = F.col("n").cast("double"), F.col("equal"), F.col("value") - F.col("centre")
    per = ranked.join(centre, "feature").groupBy("feature", period).agg(
        F.sum(n).alias("n1"), F.sum(n * x).alias("s1"), F.sum(n * x * x).alias("q1"), F.min("value").alias("lo1"), F.max("value").alias("hi1"),
        F.sum(n * (F.col("below") - e / 2)).alias("u"),
        F.sum((e + n) * (e + n) * (e + n) - e * e * e - n).alias("new_ties"),
    )
    before = _earlier("feature", period=period)
    so_far = Window.partitionBy("feature").orderBy(period)
    per = per.select(
        "*", *[F.sum(f"{c}1").over(before).alias(f"{c}0") for c in "nsq"], F.min("lo1").over(before).alias("lo0"), F.max("hi1").over(before).alias("hi0"),
        F.sum("new_ties").over(so_far).alias("ties"),
    )

    def variance(g: int) -> F.Column:
        n, s, q = (F.col(f"{c}{g}") for c in "nsq")
        return F.when(n > 1, F.when(F.col(f"lo{g}") == F.col(f"hi{g}"), 0.0).otherwise((q - s * s / n) / (n - 1)))

    _, p_value = rank_sum_test(F.col("u"), F.col("n0"), F.col("n1"), F.col("ties"))
    effect = pooled_difference(F.col("n0"), F.col("s0") / F.col("n0"), variance(0), F.col("n1"), F.col("s1") / F.col("n1"), variance(1))
    return per.select(period, "feature", p_value.alias("p_value"), effect.alias("effect"))


def drift_by_period(cohort: DataFrame, spec: CohortSpec, period: str) -> DataFrame:
    """One row per feature and period but the first: how its subjects differ from all earlier ones."""
    cohort = materialize(cohort.select(period, spec.outcome, *spec.features))
    tests = category_drift(cohort, spec, period).union(number_drift(cohort, spec, period))
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    return present_values(cohort, spec, period).join(tests, [period, "feature"], "left").select(
        period, "feature", "n0", "n1", "missing0", "missing1", *[F.when(both, F.col(c)).alias(c) for c in ("p_value", "effect")]
    )
