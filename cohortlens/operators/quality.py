"""Data quality: interquartile fences, outlier flags, missing-value profiles.

The quartiles use Spark's exact ``percentile`` (linear interpolation between
order statistics).  Its partial aggregation buffer is a map from distinct
value to count, so its size is set by the measurement resolution of a
column, not by the number of subjects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.spec import CohortSpec


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """(column, q1, q3, iqr, lower, upper) over the non-null values of each column."""
    aggs = [F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"_{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"_{i}")[0].alias("q1"), F.col(f"_{i}")[1].alias("q3"))
        for i, c in enumerate(columns)
    ]
    long = wide.select(F.inline(F.array(*rows)))
    iqr = F.col("q3") - F.col("q1")
    return long.select(
        "column", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper")
    )


def flag_outliers(df: DataFrame, flags: dict[str, str], fences: DataFrame, any_col: str | None = "any_outlier") -> DataFrame:
    """Add one flag per column: true strictly outside the fences, false inside or missing.

    The fences are one row per column (a fixed-size table), pivoted to one row and
    cross-joined, so the flags stay in the scan's pipeline.
    """
    wide = fences.agg(*[
        x for i, c in enumerate(flags)
        for x in (F.max(F.when(F.col("column") == c, F.col("lower"))).alias(f"_lo{i}"),
                  F.max(F.when(F.col("column") == c, F.col("upper"))).alias(f"_hi{i}"))
    ])
    out = df.crossJoin(F.broadcast(wide))
    for i, (c, flag) in enumerate(flags.items()):
        v = F.col(c)
        out = out.withColumn(flag, F.coalesce((v < F.col(f"_lo{i}")) | (v > F.col(f"_hi{i}")), F.lit(False)))
    if any_col:
        out = out.withColumn(any_col, F.greatest(*[F.col(f) for f in flags.values()]) if len(flags) > 1 else F.col(list(flags.values())[0]))
    return out.drop(*[f"_lo{i}" for i in range(len(flags))], *[f"_hi{i}" for i in range(len(flags))])


def outlier_summary(flagged: DataFrame, flags: dict[str, str], any_col: str = "any_outlier") -> DataFrame:
    """Flagged count, percentage, smallest and largest flagged value per column, plus 'any'."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, (c, flag) in enumerate(flags.items()):
        aggs += [
            F.count_if(F.col(flag)).alias(f"_c{i}"),
            F.min(F.when(F.col(flag), F.col(c))).alias(f"_mn{i}"),
            F.max(F.when(F.col(flag), F.col(c))).alias(f"_mx{i}"),
        ]
    aggs.append(F.count_if(F.col(any_col)).alias("_any"))
    wide = flagged.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("count"),
                 F.col(f"_mn{i}").cast("double").alias("min_value"), F.col(f"_mx{i}").cast("double").alias("max_value"))
        for i, c in enumerate(flags)
    ]
    rows.append(F.struct(F.lit("any").alias("column"), F.col("_any").alias("count"),
                         F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("max_value")))
    long = wide.select("_total", F.inline(F.array(*rows)))
    return long.select(
        "column", F.col("count").cast("bigint"),
        F.try_divide(100.0 * F.col("count"), F.col("_total").cast("double")).alias("pct"), "min_value", "max_value",
    )


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing values per column and in total, with percentages of the row count."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").cast("bigint").alias("missing"),
                     F.col("_rows").cast("double").alias("_den")) for i, c in enumerate(columns)]
    total = sum((F.col(f"_m{i}") for i in range(len(columns))), F.lit(0))
    rows.append(F.struct(F.lit("total").alias("column"), total.cast("bigint").alias("missing"),
                         (F.col("_rows") * len(columns)).cast("double").alias("_den")))
    long = wide.select(F.inline(F.array(*rows)))
    return long.select("column", "missing", F.try_divide(100.0 * F.col("missing"), F.col("_den")).alias("pct"))
