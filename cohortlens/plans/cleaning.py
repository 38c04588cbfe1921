"""The cleaning job and its reports: outlier flags, nearest-neighbour fills, quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cleaning as clean_ops
from cohortlens.operators import quality
from cohortlens.plans import stages, tables
from cohortlens.plans.cohort import flagged_cohort
from cohortlens.spec import STROKE, CohortSpec
from cohortlens.storage import materialize, new_output_dir, write_and_reload, write_table


def imputation_shift_from(before: DataFrame, after: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """Values filled and mean / sample SD before and after, per numeric feature."""
    b = before.select(spec.id_col, *[F.col(c).alias(f"b_{c}") for c in spec.numeric])
    a = after.select(spec.id_col, *[F.col(c).alias(f"a_{c}") for c in spec.numeric])
    j = b.join(a, spec.id_col)
    aggs = []
    for c in spec.numeric:
        aggs += [
            F.count_if(F.col(f"b_{c}").isNull() & F.col(f"a_{c}").isNotNull()).alias(f"{c}__f"),
            F.avg(f"b_{c}").alias(f"{c}__mb"), F.stddev_samp(f"b_{c}").alias(f"{c}__sb"),
            F.avg(f"a_{c}").alias(f"{c}__ma"), F.stddev_samp(f"a_{c}").alias(f"{c}__sa"),
        ]
    wide = j.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__f").cast("bigint").alias("filled"),
                 F.col(f"{c}__mb").alias("mean_before"), F.col(f"{c}__sb").alias("sd_before"),
                 F.col(f"{c}__ma").alias("mean_after"), F.col(f"{c}__sa").alias("sd_after"))
        for c in spec.numeric
    ]
    return wide.select(F.inline(F.array(*rows)))


def imputation_breakdown_from(before: DataFrame, after: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """How many missing values became each canonical level, zero counts included."""
    cats = list(spec.categorical)
    b = before.select(spec.id_col, *[F.col(c).isNull().alias(f"b_{c}") for c in cats])
    a = after.select(spec.id_col, *[F.col(c).cast("string").alias(f"a_{c}") for c in cats])
    j = b.join(a, spec.id_col)
    aggs, rows = [], []
    for c in cats:
        for i, lv in enumerate(spec.levels_of(c)):
            name = f"{cats.index(c)}_{i}"
            aggs.append(F.count_if(F.col(f"b_{c}") & (F.col(f"a_{c}") == lv)).alias(name))
            rows.append(F.struct(F.lit(c).alias("column"), F.lit(lv).alias("level"), F.col(name).cast("bigint").alias("filled")))
    return j.agg(*aggs).select(F.inline(F.array(*rows)))


def _lit(v) -> F.Column:
    return v if isinstance(v, F.Column) else F.lit(v)


def _entry(section, item, metric, value) -> F.Column:
    """One report row (section, item, metric, value) as a struct."""
    lit = _lit
    return F.struct(
        lit(section).cast("string").alias("section"), lit(item).cast("string").alias("item"),
        lit(metric).cast("string").alias("metric"), lit(value).cast("double").alias("value"),
    )


def quality_report_from(before: DataFrame, after: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """(section, item, metric, value) rows describing what cleaning found and changed."""
    n_before = before.agg(F.count(F.lit(1)).alias("r"))
    n_after = after.agg(F.count(F.lit(1)).alias("r"))
    shape = n_before.select(F.inline(F.array(
        _entry("shape", "before", "rows", F.col("r")), _entry("shape", "before", "columns", float(len(before.columns))),
    ))).unionByName(n_after.select(F.inline(F.array(
        _entry("shape", "after", "rows", F.col("r")), _entry("shape", "after", "columns", float(len(after.columns))),
    ))))
    summary = quality.outlier_summary(flagged_cohort(before, spec=spec), spec.outlier_flags)
    per_col = summary.where(F.col("column") != "any").select(F.inline(F.array(
        _entry("outliers", F.col("column"), "count", F.col("count")),
        _entry("outliers", F.col("column"), "pct", F.col("pct")),
        _entry("outliers", F.col("column"), "min", F.col("min_value")),
        _entry("outliers", F.col("column"), "max", F.col("max_value")),
    )))
    any_row = summary.where(F.col("column") == "any").select(
        F.inline(F.array(_entry("outliers", "any_column", "count", F.col("count"))))
    )
    shift = imputation_shift_from(before, after, spec).select(F.inline(F.array(*[
        _entry("numbers_filled", F.col("column"), m, F.col(m))
        for m in ["filled", "mean_before", "sd_before", "mean_after", "sd_after"]
    ])))
    brk = imputation_breakdown_from(before, after, spec).select(F.inline(F.array(
        _entry("categories_filled", F.concat_ws(":", "column", "level"), "filled", F.col("filled"))
    )))
    left = after.agg(sum((F.count_if(F.col(c).isNull()) for c in spec.features), F.lit(0)).alias("m"))
    check = left.select(F.inline(F.array(
        _entry("check", "missing_after", "count", F.col("m")),
        _entry("check", "missing_after", "pass", F.when(F.col("m") == 0, 1.0).otherwise(0.0)),
    )))
    return shape.unionByName(per_col).unionByName(any_row).unionByName(shift).unionByName(brk).unionByName(check)


def current_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cohort before cleaning, stored once for the cleaning job and its reports."""
    return stages.reuse(spark, "current_cohort", data_dir, lambda: materialize(tables.cohort(spark, data_dir)))


def _run_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "clean_cohort")
    before = current_cohort(spark, data_dir)
    stored = write_and_reload(clean_ops.clean_cohort(before, STROKE), f"{out_dir}/clean_cohort")
    write_table(quality_report_from(before, stored), f"{out_dir}/quality_report")
    return stored


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean cohort of this data folder (written by the cleaning job on first use)."""
    return stages.reuse(spark, "clean_cohort", data_dir, lambda: _run_cleaning(spark, data_dir))


def clean_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers, fill every missing feature by nearest neighbours, write the clean
    cohort and its quality report, and return the stored clean cohort."""
    return clean_table(spark, data_dir)


def quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    before = current_cohort(spark, data_dir)
    report = quality_report_from(before, clean_table(spark, data_dir))
    return write_and_reload(report, f"{out_dir or new_output_dir(spark, 'quality_report')}/quality_report")


def imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation_shift_from(current_cohort(spark, data_dir), clean_table(spark, data_dir))


def imputation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation_breakdown_from(current_cohort(spark, data_dir), clean_table(spark, data_dir))


def knn_impute_numeric(spark: SparkSession, data_dir: str, target: str = "bmi", k: int = 5) -> DataFrame:
    return clean_ops.impute_numeric(current_cohort(spark, data_dir), STROKE, target, k)


def knn_impute_category(spark: SparkSession, data_dir: str, target: str = "smoking_status", k: int = 5) -> DataFrame:
    c = current_cohort(spark, data_dir)
    numbers = clean_table(spark, data_dir).select(STROKE.id_col, *STROKE.numeric)
    return clean_ops.impute_category(c, STROKE, target, k, numbers=numbers)


def fill_categories_by_majority(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Fill missing categories with the most common level among the nearest patients, and compare with the clean cohort.

    Writes the cohort filled this way and the returned table of fills.
    """
    out_dir = out_dir or new_output_dir(spark, "majority_fills")
    before = current_cohort(spark, data_dir)
    numbers = clean_table(spark, data_dir).select(STROKE.id_col, *STROKE.numeric)
    fills = write_and_reload(clean_ops.fill_by_majority(before, numbers, STROKE, k), f"{out_dir}/fills")
    wide = fills.groupBy(STROKE.id_col).agg(*(F.max(F.when(F.col("feature") == f, F.col("by_majority"))).alias(f"filled_{f}") for f in STROKE.categorical))
    filled = before.drop(*STROKE.numeric).join(numbers, STROKE.id_col).join(wide, STROKE.id_col, "left")
    values = (F.coalesce(f, F.col(f"filled_{f}").cast(before.schema[f].dataType)).alias(f) if f in STROKE.categorical else F.col(f) for f in before.columns)
    write_table(filled.select(*values), f"{out_dir}/cohort")
    return fills
