"""Indirect standardisation: event rates of groups adjusted for case mix.

A group's crude event rate mixes its own effect with the make-up of its
patients (a hospital that treats older patients sees more strokes).  Indirect
standardisation takes stratum rates from the whole cohort, works out how many
events each group would have had at those rates given its own strata counts
(expected), and compares them with the events it had (observed).  The ratio
O / E is the standardised morbidity ratio (SMR); SMR × the overall rate is the
case-mix adjusted rate.

The subject rows are read once, in a (group, stratum) aggregation that Spark
combines map-side, so a group holding a third of all rows costs no more than
any other.  The cells are stored once and everything after them runs on
groups × strata rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.stats import byar_interval, poisson_two_sided_p, safe_div
from cohortlens.spec import CohortSpec
from cohortlens.storage import materialize

UNKNOWN_BAND = "unknown"


def age_band(age: Column, width: int = 10, top: int = 80, oldest: float = 130.0) -> Column:
    """Band label of an age: "0-9", "10-19", ..., "80+"; null, NaN or impossible ages are "unknown"."""
    a = age.cast("double")
    start = (F.floor(a / F.lit(width)) * F.lit(width)).cast("int")
    label = F.when(start >= top, F.concat(F.lit(str(top)), F.lit("+"))).otherwise(
        F.concat(start.cast("string"), F.lit("-"), (start + F.lit(width - 1)).cast("string"))
    )
    valid = a.isNotNull() & ~F.isnan(a) & (a >= 0) & (a < F.lit(oldest))
    return F.when(valid, label).otherwise(F.lit(UNKNOWN_BAND))


def indirect_standardization(
    cohort: DataFrame, spec: CohortSpec, group: str, stratum: Column, alpha: float = 0.05
) -> DataFrame:
    """Per group: n, events, crude_rate, expected, smr, smr_lower, smr_upper, p_value, adjusted_rate, significant.

    expected = Σ over strata of the group's subjects × the whole-cohort stratum
    rate; the interval is Byar's, the p-value the exact two-sided Poisson test
    of observed against expected.  Every subject counts in its own stratum,
    so the groups' expected events add up to the cohort's events.
    """
    # groups × strata cells, computed once: the three uses below would otherwise each rescan the subjects.
    cells = materialize(cohort.groupBy(F.col(group), stratum.alias("_stratum")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(spec.outcome) == 1).alias("_e")
    ))
    # One row per stratum.  Strata come from the caller, so the join side is left to adaptive
    # execution, which broadcasts it only when its measured size is under the session's threshold.
    rates = cells.groupBy("_stratum").agg(safe_div(F.sum("_e"), F.sum("_n")).alias("_r"))
    per_group = cells.join(rates, "_stratum").groupBy(group).agg(
        F.sum("_n").alias("n"), F.sum("_e").alias("events"), F.sum(F.col("_n") * F.col("_r")).alias("expected")
    )
    overall = cells.agg(safe_div(F.sum("_e"), F.sum("_n")).alias("_p0"))
    o, e = F.col("events"), F.col("expected")
    lower, upper = byar_interval(o, e, alpha)
    p = poisson_two_sided_p(o, e)
    out = per_group.crossJoin(overall).select(
        group,
        F.col("n").cast("bigint").alias("n"),
        F.col("events").cast("bigint").alias("events"),
        safe_div(o, F.col("n")).alias("crude_rate"),
        e.alias("expected"),
        safe_div(o, e).alias("smr"),
        lower.alias("smr_lower"),
        upper.alias("smr_upper"),
        p.alias("p_value"),
        (safe_div(o, e) * F.col("_p0")).alias("adjusted_rate"),
    )
    return out.withColumn("significant", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))
