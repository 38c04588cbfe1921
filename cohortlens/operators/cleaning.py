"""The cleaning job: outlier flags on raw values, then two nearest-neighbour fill passes.

Pass 1 fills each missing number from the donors that have it, with distances
on the original values.  Pass 2 starts from the filled numbers and the
original category codes and fills each missing category with the donors'
mean code, rounded half up and kept within the level codes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import quality, transforms
from cohortlens.operators.knn import knn_fill, knn_fill_many
from cohortlens.spec import CohortSpec
from cohortlens.storage import materialize


def _coded(cohort: DataFrame, spec: CohortSpec) -> DataFrame:
    return transforms.ordinal_encode(cohort.select(spec.id_col, *spec.features), spec).select(
        spec.id_col, *[F.col(c).cast("double").alias(c) for c in spec.features]
    )


def coded_with_numbers(cohort: DataFrame, spec: CohortSpec, k: int = 5, targets=None) -> DataFrame:
    """(id, <features>) as codes, with every missing number filled (pass 1)."""
    coded = materialize(_coded(cohort, spec))
    targets = list(targets or spec.numeric)
    filled = knn_fill_many(coded, spec.id_col, targets, spec.features, spec.numeric, k=k)
    wide = filled.groupBy(spec.id_col).agg(
        *[F.max(F.when(F.col("target") == t, F.col("filled"))).alias(f"_f_{t}") for t in targets]
    )
    out = coded.join(wide, spec.id_col, "left").select(
        spec.id_col, *[F.coalesce(F.col(c), F.col(f"_f_{c}")).alias(c) if c in targets else F.col(c) for c in spec.features]
    )
    return materialize(out)


def fill_numbers(cohort: DataFrame, spec: CohortSpec, k: int = 5, targets=None) -> DataFrame:
    """(id, <numeric features>) with every missing number filled (pass 1)."""
    return coded_with_numbers(cohort, spec, k, targets).select(spec.id_col, *spec.numeric)


def impute_numeric(cohort: DataFrame, spec: CohortSpec, target: str, k: int = 5) -> DataFrame:
    """(id, filled, neighbours) for rows missing ``target``; distances on original values."""
    coded = materialize(_coded(cohort, spec))
    return knn_fill(coded, spec.id_col, target, spec.features, spec.numeric, k=k)


def impute_category(cohort: DataFrame, spec: CohortSpec, target: str, k: int = 5, numbers: DataFrame | None = None) -> DataFrame:
    """(id, code, level) for rows missing category ``target``, on filled numbers and original codes."""
    numbers = numbers if numbers is not None else fill_numbers(cohort, spec, k)
    coded = _coded(cohort, spec).drop(*spec.numeric).join(numbers, spec.id_col)
    coded = materialize(coded.select(spec.id_col, *spec.features))
    mean = knn_fill(coded, spec.id_col, target, spec.features, spec.numeric, k=k)
    lo, hi = spec.code_range(target)
    code = F.greatest(F.lit(lo), F.least(F.lit(hi), transforms.rounded_code(F.col("filled"))))
    out = mean.withColumn("code", F.when(F.col("filled").isNotNull(), code))
    return out.select(spec.id_col, "code", transforms.label_of_code(F.col("code"), target, spec).cast("string").alias("level"))


def category_neighbours(coded: DataFrame, spec: CohortSpec, k: int = 5) -> DataFrame:
    """The nearest donors' codes for every missing category of a coded cohort with filled numbers."""
    return knn_fill_many(coded, spec.id_col, list(spec.categorical), spec.features, spec.numeric, k=k)


def mean_code(feature: str, spec: CohortSpec) -> Column:
    """The donors' mean code, rounded half up and kept within the codes of ``feature``."""
    lo, hi = spec.code_range(feature)
    return F.when(F.col("filled").isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), transforms.rounded_code(F.col("filled")))))


def fill_by_majority(cohort: DataFrame, numbers: DataFrame, spec: CohortSpec, k: int = 5) -> DataFrame:
    """One row per missing category: the most common level among the nearest donors beside the level of their mean code.

    ``numbers`` has every patient's filled numbers.  Ties go to the smaller code; without a donor there is no majority.
    """
    coded = materialize(_coded(cohort, spec).drop(*spec.numeric).join(numbers, spec.id_col).select(spec.id_col, *spec.features))
    found = category_neighbours(coded, spec, k)
    votes = F.transform(F.array_distinct("values"), lambda v: F.struct(F.size(F.filter("values", lambda x: x == v)).alias("votes"), (-v).alias("smaller")))
    found = found.withColumn("most", F.array_max(votes))

    def level(code: Callable[[str], Column]) -> Column:
        return F.coalesce(*(F.when(F.col("target") == f, transforms.label_of_code(code(f), f, spec).cast("string")) for f in spec.categorical))

    majority, mean = level(lambda f: (-F.col("most.smaller")).cast("int")), level(lambda f: mean_code(f, spec))
    out = found.select(
        spec.id_col, F.col("target").alias("feature"), majority.alias("by_majority"), F.coalesce("most.votes", F.lit(0)).cast("int").alias("votes"), mean.alias("by_mean"),
    )
    return out.withColumn("differs", ~F.col("by_majority").eqNullSafe(F.col("by_mean")))


def clean_cohort(cohort: DataFrame, spec: CohortSpec, k: int = 5, fence_k: float = 1.5) -> DataFrame:
    """Outlier flags plus a cohort with no missing feature (both passes).

    ``cohort`` is read several times, so pass a stored table.
    """
    fences = quality.iqr_fences(cohort, spec.numeric, fence_k)
    flagged = quality.flag_outliers(cohort, spec.outlier_flags, fences, any_col=None)
    coded = coded_with_numbers(cohort, spec, k)
    cats = list(spec.categorical)
    wide = category_neighbours(coded, spec, k).groupBy(spec.id_col).agg(
        *[F.max(F.when(F.col("target") == c, mean_code(c, spec).cast("double"))).alias(f"_f_{c}") for c in cats]
    )
    out = coded.join(wide, spec.id_col, "left").select(
        spec.id_col, *[F.coalesce(F.col(c), F.col(f"_f_{c}")).alias(c) if c in cats else F.col(c) for c in spec.features]
    )
    decoded = out.select(
        spec.id_col,
        *[
            (transforms.label_of_code(F.col(c), c, spec) if c in spec.string_levels else
             F.col(c).cast("int") if spec.is_flag(c) else F.col(c)).alias(c)
            for c in spec.features
        ],
    )
    rest = flagged.select(spec.id_col, spec.site_col, spec.outcome, *spec.outlier_flags.values())
    return rest.join(decoded, spec.id_col).select(
        spec.id_col, spec.site_col, *spec.features, spec.outcome, *spec.outlier_flags.values()
    )
