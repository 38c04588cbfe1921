"""Evaluation of scores against outcomes, for many models or segments in one job.

Every operator takes a table with ``label`` (0/1) and ``score`` plus optional
``by`` keys.  Scores are first counted per distinct value; ROC points and the
rank-sum AUC come from exact running totals over those counts (see
``functions.ranking``), so no group is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ranking import bucket_cuts, running_totals
from cohortlens.storage import small_side


def score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., score, c0, c1) per distinct non-null score."""
    return scored.where(F.col("score").isNotNull()).groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 0).alias("c0"), F.count_if(F.col("label") == 1).alias("c1")
    )


def roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., threshold, tp, fp, n1, n0, tpr, fpr): counts with score ≥ threshold, per distinct score."""
    by = list(by)
    counts = score_counts(scored, by).withColumn("_neg", -F.col("score"))
    cum = running_totals(counts, by, ["_neg"], {"tp": "c1", "fp": "c0"})
    totals = counts.groupBy(*by).agg(F.sum("c1").alias("n1"), F.sum("c0").alias("n0"))
    out = cum.join(small_side(totals), by) if by else cum.crossJoin(totals)
    return out.select(
        *by, F.col("score").alias("threshold"), "tp", "fp", "n1", "n0",
        F.try_divide(F.col("tp").cast("double"), F.col("n1").cast("double")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("n0").cast("double")).alias("fpr"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return roc_points(scored, by).select(*by, "threshold", "tpr", "fpr")


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n0, n1, auc): P(event scores higher) + half P(tie), null when a class is empty."""
    by = list(by)
    counts = score_counts(scored, by)
    cum = running_totals(counts, by, ["score"], {"_cum0": "c0"})
    c0, c1 = F.col("c0").cast("double"), F.col("c1").cast("double")
    agg = cum.groupBy(*by).agg(
        F.sum("c0").cast("bigint").alias("n0"), F.sum("c1").cast("bigint").alias("n1"),
        F.sum(c1 * (F.col("_cum0").cast("double") - c0 + c0 / 2.0)).alias("_u"),
    )
    auc = F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.col("_u") / (F.col("n0").cast("double") * F.col("n1").cast("double")))
    return agg.select(*by, "n0", "n1", auc.alias("auc"))


def performance_in_groups(
    scored: DataFrame, subjects: DataFrame, id_col: str, groups: Column, thresholds: DataFrame, rows_per_bucket: int = 200_000
) -> DataFrame:
    """(model, feature, level, n, events, auc, sensitivity, specificity) within each of many overlapping groups of subjects.

    ``groups`` is an array of (feature, level) structs over the columns of ``subjects``.  Scored rows are dealt to ranges
    of scores and only there expanded to their groups, so each crosses the network once however many groups it is in.
    A range adds the pairs inside it, and its events times the non-events of all lower ranges.
    """
    cuts = bucket_cuts(scored.select("model", "score"), ["model"], "score", rows_per_bucket)
    rows = scored.select(id_col, "model", "label", "score")
    bucket = F.lit(0)
    if cuts is not None:
        rows, bucket = rows.join(F.broadcast(cuts), "model", "left"), F.size(F.filter("_cuts", lambda c: c < F.col("score")))
    rows = rows.withColumn("_bucket", bucket).drop("_cuts").join(subjects, id_col).drop(id_col).repartition("model", "_bucket")
    member = rows.select("model", "_bucket", "label", "score", F.inline(groups)).where("level is not null")
    group = ["model", "feature", "level"]
    counts = score_counts(member, [*group, "_bucket"]).join(small_side(thresholds), "model", "left")
    lower = Window.partitionBy(*group, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    hit, c0, c1 = (F.col("score") >= F.col("threshold")).cast("long"), F.col("c0").cast("double"), F.col("c1").cast("double")
    parts = counts.withColumn("_lower", F.coalesce(F.sum("c0").over(lower), F.lit(0))).groupBy(*group, "_bucket").agg(
        F.sum("c0").alias("n0"), F.sum("c1").alias("n1"), F.sum(c1 * (F.col("_lower") + c0 / 2.0)).alias("_u"),
        F.sum(F.col("c1") * hit).alias("tp"), F.sum(F.col("c0") * (1 - hit)).alias("tn"),
    )
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    parts = parts.withColumn("_u", F.col("_u") + F.col("n1").cast("double") * F.coalesce(F.sum("n0").over(before), F.lit(0)))
    n0, n1 = F.sum("n0"), F.sum("n1")
    return parts.groupBy(*group).agg(
        (n0 + n1).alias("n"), n1.alias("events"), F.try_divide(F.sum("_u"), n0.cast("double") * n1.cast("double")).alias("auc"),
        F.try_divide(F.sum("tp").cast("double"), n1.cast("double")).alias("sensitivity"),
        F.try_divide(F.sum("tn").cast("double"), n0.cast("double")).alias("specificity"),
    )


def youden_threshold(scored: DataFrame, weight: float = 0.6, by: Sequence[str] = ()) -> DataFrame:
    """Threshold maximising w·sensitivity + (1 − w)·specificity; the highest threshold wins ties."""
    pts = roc_points(scored, by)
    j = F.lit(weight) * F.col("tpr") + F.lit(1.0 - weight) * (F.lit(1.0) - F.col("fpr"))
    pts = pts.withColumn("j", j).withColumn("_jr", F.round(F.col("j"), 12)).where(F.col("j").isNotNull())
    best = pts.groupBy(*by).agg(
        F.max_by(F.struct("threshold", "tpr", "fpr", "j"), F.struct("_jr", "threshold")).alias("_b")
    )
    return best.select(
        *by, F.col("_b.threshold").alias("threshold"), F.col("_b.tpr").alias("sensitivity"),
        (F.lit(1.0) - F.col("_b.fpr")).alias("specificity"), F.col("_b.j").alias("j"),
    )


def sensitivity_threshold(scored: DataFrame, floor: float = 0.85, by: Sequence[str] = ()) -> DataFrame:
    """Highest threshold whose sensitivity reaches ``floor``."""
    pts = roc_points(scored, by)
    ok = F.col("tpr") >= floor
    best = pts.groupBy(*by).agg(
        F.max_by(F.struct("threshold", "tpr", "fpr"), F.when(ok, F.col("threshold"))).alias("_b"),
        F.max(F.when(ok, F.col("threshold"))).alias("_t"),
    )
    return best.select(
        *by, F.col("_t").alias("threshold"),
        F.when(F.col("_t").isNotNull(), F.col("_b.tpr")).alias("sensitivity"),
        F.when(F.col("_t").isNotNull(), F.lit(1.0) - F.col("_b.fpr")).alias("specificity"),
    )


def confusion_matrix(scored: DataFrame, thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """TN, FP, FN, TP per threshold row (by..., kind, threshold); prediction is score ≥ threshold.

    ``thresholds`` holds a few rows per group.
    """
    by = list(by)
    j = scored.where(F.col("score").isNotNull()).join(small_side(thresholds), by) if by else scored.crossJoin(thresholds)
    pred = F.col("score") >= F.col("threshold")
    y = F.col("label") == 1
    return j.groupBy(*by, "kind", "threshold").agg(
        F.count_if(~pred & ~y).cast("bigint").alias("tn"), F.count_if(pred & ~y).cast("bigint").alias("fp"),
        F.count_if(~pred & y).cast("bigint").alias("fn"), F.count_if(pred & y).cast("bigint").alias("tp"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def metrics_from_counts(cm: DataFrame, auc: DataFrame | None, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy, sensitivity, specificity, precision, NPV, F1 (and AUC), half-up to 4 decimals."""
    by = list(by)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    sens, spec, prec, npv = _ratio(tp, tp + fn), _ratio(tn, tn + fp), _ratio(tp, tp + fp), _ratio(tn, tn + fn)
    f1 = _ratio(2.0 * prec * sens, prec + sens)
    out = cm.select(
        *by, "kind", "threshold",
        F.round(_ratio(tp + tn, n), 4).alias("accuracy"), F.round(sens, 4).alias("sensitivity"),
        F.round(spec, 4).alias("specificity"), F.round(prec, 4).alias("precision"), F.round(npv, 4).alias("npv"),
        F.round(f1, 4).alias("f1"), "tn", "fp", "fn", "tp",
    )
    if auc is not None:
        a = auc.select(*by, F.round(F.col("auc"), 4).alias("roc_auc"))
        out = out.join(a, by, "left") if by else out.crossJoin(a)
    return out
