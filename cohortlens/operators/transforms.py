"""Row-level projections: profiles, ordinal codes, fixed-width bins and display strings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.counts import bin_label, raw_bin
from cohortlens.spec import CohortSpec


def profile_condition(profile: Mapping, spec: CohortSpec) -> Column:
    """AND of equalities and inclusive ranges; missing never matches; empty matches all."""
    conds = []
    for feature, want in profile.items():
        c = F.col(feature)
        if isinstance(want, (tuple, list)):
            lo, hi = want
            conds.append(c.between(F.lit(float(lo)), F.lit(float(hi))))
        else:
            conds.append(c == F.lit(want))
    if not conds:
        return F.lit(True)
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def filter_profile(cohort: DataFrame, profile: Mapping, spec: CohortSpec) -> DataFrame:
    return cohort.where(profile_condition(profile, spec))


def code_of(feature: str, spec: CohortSpec) -> Column:
    """Integer code of a category (flags keep their value); unmapped values become null."""
    if spec.is_flag(feature):
        return F.col(feature).cast("int")
    levels = spec.string_levels[feature]
    lookup = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
    return F.try_element_at(lookup, F.col(feature))


def ordinal_encode(df: DataFrame, spec: CohortSpec) -> DataFrame:
    """Replace each string category by its fixed integer code; other columns are copied."""
    return df.select(*[
        code_of(c, spec).alias(c) if c in spec.string_levels else F.col(c) for c in df.columns
    ])


def rounded_code(code: Column) -> Column:
    """A code rounded half up; whole ones, which are most, need no rounding in decimals."""
    code = code.cast("double")
    return F.when(code == F.floor(code), code).otherwise(F.round(code, 0)).cast("int")


def label_of_code(code: Column, feature: str, spec: CohortSpec) -> Column:
    """Round a (fractional) code half up, clip it into the code range and map it to its label."""
    lo, hi = spec.code_range(feature)
    clipped = F.greatest(F.lit(lo), F.least(F.lit(hi), rounded_code(code)))
    if spec.is_flag(feature):
        return F.when(code.isNotNull(), clipped)
    labels = F.array(*[F.lit(lv) for lv in spec.string_levels[feature]])
    return F.when(code.isNotNull(), F.element_at(labels, clipped + 1))


def ordinal_decode(df: DataFrame, spec: CohortSpec, outcome_labels: tuple[str, str] = ("No Stroke", "Stroke")) -> DataFrame:
    """Labels for coded categories; the outcome gets a text label too."""
    out = []
    for c in df.columns:
        if c in spec.string_levels or spec.is_flag(c):
            out.append(label_of_code(F.col(c), c, spec).alias(c))
        elif c == spec.outcome:
            out.append(F.when(F.col(c) == 1, outcome_labels[1]).when(F.col(c) == 0, outcome_labels[0]).alias("outcome_label"))
        else:
            out.append(F.col(c))
    return df.select(*out)


def bin_fixed_width(df: DataFrame, column: str, width: float, id_col: str) -> DataFrame:
    """Right-closed bins aligned to multiples of ``width``; the lowest bin also holds its left edge."""
    vals = df.select(id_col, F.col(column).cast("double").alias("value")).where(F.col("value").isNotNull())
    m = vals.agg(F.floor(F.min("value") / F.lit(float(width))).cast("bigint").alias("_kmin"))
    k = F.greatest(raw_bin(F.col("value"), width), F.col("_kmin"))
    w = F.lit(float(width))
    out = vals.crossJoin(m).withColumn("_k", k)
    return out.select(
        id_col, "value", (F.col("_k") * w).alias("bin_lo"), ((F.col("_k") + 1) * w).alias("bin_hi"),
        bin_label(F.col("_k") * w, (F.col("_k") + 1) * w, w).alias("label"),
    )


def p_text(p: Column) -> Column:
    """p-value for display: '<0.001' below a thousandth, else three decimals."""
    return F.when(p.isNull(), F.lit("")).when(p < 0.001, F.lit("<0.001")).otherwise(F.format_string("%.3f", p))


def mean_sd_text(mean: Column, sd: Column) -> Column:
    return F.format_string("%.1f (%.1f)", mean, sd)


def median_iqr_text(median: Column, q1: Column, q3: Column) -> Column:
    return F.format_string("%.1f [%.1f-%.1f]", median, q1, q3)


def n_pct_text(n: Column, pct: Column) -> Column:
    return F.format_string("%d (%.1f%%)", n.cast("bigint"), pct)


def or_text(odds: Column, lo: Column, hi: Column) -> Column:
    return F.when(odds.isNotNull(), F.format_string("%.2f (%.2f-%.2f)", odds, lo, hi))
