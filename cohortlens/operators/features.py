"""Model inputs: stratified split and folds, class weights, scaling, indicators, the feature matrix.

Splits and folds rank each class by a seeded 64-bit hash of the subject id
(ties by id), so membership is repeatable for one seed and independent of
partitioning; the ranks are exact and computed in range buckets rather than
by one window over a whole class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ranking import rank_by_hash
from cohortlens.spec import CohortSpec


def largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``total`` among classes in proportion to their sizes, remainders by largest remainder."""
    n = sum(counts.values())
    exact = {c: total * k / n for c, k in counts.items()}
    quota = {c: int(math.floor(v)) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def _seeded_hash(seed: int, salt: str, id_col: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(id_col))


def stratified_split(df: DataFrame, id_col: str, label_col: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """(id, split, label) with exactly ceil(test_size·N) test rows shared among classes by largest remainder."""
    keyed = df.select(id_col, F.col(label_col).alias("label"), _seeded_hash(seed, "split", id_col).alias("_h"))
    ranked, counts = rank_by_hash(keyed, "label", "_h", id_col, name="_rank")
    n_test = int(math.ceil(test_size * sum(counts.values())))
    quota = largest_remainder(n_test, counts)
    q = F.create_map(*[x for c, v in quota.items() for x in (F.lit(c), F.lit(v))])
    split = F.when(F.col("_rank") <= F.try_element_at(q, F.col("label")), "test").otherwise("train")
    return ranked.select(id_col, split.alias("split"), F.col("label").cast("int"))


def stratified_folds(train: DataFrame, id_col: str, label_col: str = "label", k: int = 5, seed: int = 42) -> DataFrame:
    """(id, fold, label): within each class, fold sizes differ by at most one."""
    keyed = train.select(id_col, F.col(label_col).alias("label"), _seeded_hash(seed, "fold", id_col).alias("_h"))
    ranked, _ = rank_by_hash(keyed, "label", "_h", id_col, name="_rank")
    return ranked.select(id_col, ((F.col("_rank") - 1) % k).cast("int").alias("fold"), F.col("label").cast("int"))


def class_weights(train: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights N/(2·n_class) and the event/non-event weight ratio."""
    counts = train.groupBy(F.col(label_col).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy()  # one row per class
    w = counts.withColumn("weight", F.sum("n").over(every) / (F.count(F.lit(1)).over(every) * F.col("n")))
    events, others = (F.max(F.when(F.col("label") == v, F.col("weight"))).over(every) for v in (1, 0))
    return w.select("label", F.col("n").cast("bigint"), "weight", (events / others).alias("ratio"))


def split_balance(split: DataFrame) -> DataFrame:
    counts = split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    tot = counts.groupBy("split").agg(F.sum("n").alias("_t"))
    return counts.join(tot, "split").select("split", "label", F.col("n").cast("bigint"), (100.0 * F.col("n") / F.col("_t")).alias("pct"))


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population SD of each column over the training rows (SD 0 becomes 1)."""
    row = train.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (float(row[f"m_{c}"]), float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0) for c in cols}


def observed_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted observed levels of each category (a small, domain-bounded list)."""
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in cols]).first()
    return {c: list(row[c] or []) for c in cols}


@dataclass(frozen=True)
class FeatureLayout:
    """Model input columns in order, with the scaling fitted on training rows."""
    names: tuple[str, ...]
    scaler: dict[str, tuple[float, float]]
    plain: tuple[str, ...]
    indicators: tuple[tuple[str, str], ...]

    def columns(self, spec: CohortSpec, binary_codes: dict[str, str]) -> list[Column]:
        out = []
        for f in self.plain:
            if f in self.scaler:
                m, s = self.scaler[f]
                out.append(((F.col(f) - F.lit(m)) / F.lit(s)).alias(f))
            elif f in binary_codes:
                out.append((F.col(f) == binary_codes[f]).cast("double").alias(f))
            else:
                out.append(F.col(f).cast("double").alias(f))
        for f, lv in self.indicators:
            out.append((F.col(f).cast("string") == lv).cast("double").alias(f"{f}_{lv}"))
        return out


BINARY_CODES = {"ever_married": "Yes", "Residence_type": "Urban"}
INDICATOR_ORDER = ("work_type", "smoking_status", "gender")


def feature_layout(clean: DataFrame, train: DataFrame, selected: Sequence[str], spec: CohortSpec) -> FeatureLayout:
    sel = set(selected)
    multi = [f for f in INDICATOR_ORDER if f in sel]
    plain = tuple(f for f in spec.features if f in sel and f not in multi)
    numeric = [f for f in plain if f in spec.numeric]
    scaler = fit_scaler(train, numeric) if numeric else {}
    levels = observed_levels(clean, multi)
    indicators = tuple((f, lv) for f in multi for lv in levels[f])
    names = plain + tuple(f"{f}_{lv}" for f, lv in indicators)
    return FeatureLayout(names, scaler, plain, indicators)


def feature_vectors(clean: DataFrame, layout: FeatureLayout, spec: CohortSpec) -> DataFrame:
    """(id, label, x array<double>) in layout order."""
    cols = layout.columns(spec, BINARY_CODES)
    return clean.select(spec.id_col, F.col(spec.outcome).cast("int").alias("label"), F.array(*cols).alias("x"))


def long_matrix(vectors: DataFrame, layout: FeatureLayout, id_col: str) -> DataFrame:
    names = F.array(*[F.lit(n) for n in layout.names])
    return vectors.select(
        id_col, "label", F.posexplode(F.arrays_zip(names.alias("feature"), F.col("x").alias("value"))).alias("_p", "_e")
    ).select(id_col, (F.col("_p") + 1).cast("int").alias("pos"), F.col("_e.feature").alias("feature"),
             F.col("_e.value").alias("value"), "label")
