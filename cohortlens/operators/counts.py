"""Shared aggregation: one scan of the cohort gives every level and bin count.

Each subject row is unpivoted into one entry per feature (plus one "all rows"
entry), then a single grouped aggregation with map-side partial combine
counts subjects and events per (feature, level) or per raw numeric bin.  All
tests of the inference module run on this small table, never on subject rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.spec import CohortSpec

ALL = "__all__"


def level_key(spec: CohortSpec, feature: str) -> Column:
    """Level as a string ('0'/'1' for flags)."""
    return F.col(feature).cast("string")


def level_sort_key(spec: CohortSpec, feature: str) -> Column:
    """Sort key in the level's own type: numbers numerically, strings by code point."""
    if spec.is_flag(feature):
        return F.format_string("%020d", F.col(feature).cast("bigint") + F.lit(10**15))
    return F.col(feature).cast("string")


def level_counts(
    cohort: DataFrame,
    spec: CohortSpec,
    features: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """(by..., feature, level, sort_key, n, n1) for each non-null level; feature ALL holds all rows."""
    features = list(features) if features is not None else list(spec.categorical)
    y = F.col(spec.outcome)
    entries = [
        F.struct(F.lit(f).alias("feature"), level_key(spec, f).alias("level"), level_sort_key(spec, f).alias("sort_key"))
        for f in features
    ]
    entries.append(F.struct(F.lit(ALL).alias("feature"), F.lit("").alias("level"), F.lit("").alias("sort_key")))
    long = cohort.select(*by, y.alias("_y"), F.inline(F.array(*entries)))
    return (
        long.where(F.col("level").isNotNull())
        .groupBy(*by, "feature", "level")
        .agg(
            F.min("sort_key").alias("sort_key"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("_y") == 1).alias("n1"),
        )
        .withColumn("n0", F.col("n") - F.col("n1"))
    )


def raw_bin(x: Column, width: float) -> Column:
    """Index of the right-closed bin (k·w, (k+1)·w] that holds x, before the lowest-bin rule."""
    return (F.ceil(x / F.lit(float(width))) - F.lit(1)).cast("bigint")


def bin_counts(
    cohort: DataFrame,
    spec: CohortSpec,
    widths: dict[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """(by..., feature, k, bin_lo, bin_hi, n, n1) per non-empty fixed-width bin.

    Values are first counted per raw bin with their minimum; the lowest-bin
    rule k = max(ceil(x/w) - 1, floor(min/w)) is then applied to that small
    table, so the scan needs no separate pass for the minimum.
    """
    y = F.col(spec.outcome)
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(float(w)).alias("w"),
            raw_bin(F.col(f), w).alias("k"),
            F.col(f).cast("double").alias("x"),
        )
        for f, w in widths.items()
    ]
    long = cohort.select(*by, y.alias("_y"), F.inline(F.array(*entries))).where(F.col("x").isNotNull())
    raw = long.groupBy(*by, "feature", "w", "k").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_y") == 1).alias("n1"),
        F.min("x").alias("_min"),
    )
    mins = raw.groupBy(*by, "feature").agg(F.min("_min").alias("_m"))
    fixed = raw.join(mins, [*by, "feature"]).withColumn(
        "k", F.greatest(F.col("k"), F.floor(F.col("_m") / F.col("w")).cast("bigint"))
    )
    return (
        fixed.groupBy(*by, "feature", "w", "k")
        .agg(F.sum("n").alias("n"), F.sum("n1").alias("n1"))
        .withColumn("bin_lo", F.col("k") * F.col("w"))
        .withColumn("bin_hi", (F.col("k") + 1) * F.col("w"))
        .withColumn("n0", F.col("n") - F.col("n1"))
    )


def bin_label(lo: Column, hi: Column, width: Column) -> Column:
    """'lo–hi' with an en dash; integers when the width is at least 1, else one decimal."""
    as_int = F.concat(
        F.round(lo, 0).cast("bigint").cast("string"), F.lit("–"), F.round(hi, 0).cast("bigint").cast("string")
    )
    one_dec = F.concat(F.format_string("%.1f", lo), F.lit("–"), F.format_string("%.1f", hi))
    return F.when(width >= 1, as_int).otherwise(one_dec)


def group_levels(cohort: DataFrame, spec: CohortSpec) -> dict[str, Column]:
    """Per feature, the level or the label of the fixed-width bin that a subject is in; null without a value."""
    lowest = cohort.agg(*[F.min(f).alias(f) for f in spec.numeric]).first()

    def label(f: str) -> Column:
        width = spec.widths[f]
        k = F.greatest(raw_bin(F.col(f), width), F.lit(math.floor((lowest[f] or 0) / width)).cast("bigint"))
        return F.when(F.col(f).isNotNull(), bin_label(k * width, (k + 1) * width, F.lit(width)))

    return {f: label(f) if f in spec.numeric else level_key(spec, f) for f in spec.features}
