"""Event rates of subjects who share two or three risk factors."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.stats import binomial_two_sided_p
from cohortlens.operators.counts import group_levels
from cohortlens.operators.multiple_testing import adjust_p_values
from cohortlens.spec import CohortSpec
from cohortlens.storage import materialize


def combination_counts(cohort: DataFrame, spec: CohortSpec, most: int = 3) -> DataFrame:
    """(groups, n, events) of every set of one to ``most`` groups of different features that some subject is in.

    Subjects are first counted per whole profile, so the sets are formed once for all who are alike.
    """
    group = {f: F.concat(F.lit(f + "="), level).alias(f) for f, level in group_levels(cohort, spec).items()}
    profiles = cohort.select(spec.outcome, *group.values()).groupBy(*spec.features).agg(F.count("*").alias("n"), F.sum(spec.outcome).alias("events"))
    sets = [F.array(*chosen) for size in range(1, most + 1) for chosen in combinations(spec.features, size)]
    rows = profiles.select("n", "events", F.explode(F.array(*sets)).alias("groups"))
    return rows.where(~F.exists("groups", F.isnull)).groupBy("groups").agg(F.sum("n").alias("n"), F.sum("events").alias("events"))


def risk_combinations(cohort: DataFrame, spec: CohortSpec, least: int = 30, level: float = 0.05) -> DataFrame:
    """Every combination of two or three groups, tested against the whole cohort and against itself less one group.

    ``excess`` is the rate beyond the highest one that is left when a group is dropped.
    """
    cohort = materialize(cohort)
    counts = materialize(combination_counts(cohort, spec).withColumn("rate", F.col("events") / F.col("n")))
    several = counts.where(F.size("groups") > 1)
    without_one = several.select("groups", F.explode(F.transform("groups", lambda g: F.array_remove("groups", g))).alias("rest"))
    rest = without_one.join(counts.select(F.col("groups").alias("rest"), F.col("rate").alias("rest_rate")), "rest")
    explained = rest.groupBy("groups").agg(F.max("rest_rate").alias("explained"))
    overall = cohort.agg(F.avg(spec.outcome).alias("p0"))
    # With nobody or everybody having an event, every count is the expected one.
    p_value = F.coalesce(binomial_two_sided_p(F.col("events"), F.col("n"), F.col("p0")), F.lit(1.0))
    tested = adjust_p_values(several.join(explained, "groups").crossJoin(overall).withColumn("p_value", p_value))
    excess = F.col("rate") - F.col("explained")
    stands_out = (F.col("n") >= least) & (F.col("rate") > F.col("p0")) & (excess > 0) & (F.col("q_value") < level)
    return tested.select(
        F.array_join("groups", " & ").alias("combination"), F.size("groups").alias("parts"), "n", F.col("events").cast("long"), "rate",
        excess.alias("excess"), "p_value", "q_value", stands_out.alias("stands_out"),
    )
