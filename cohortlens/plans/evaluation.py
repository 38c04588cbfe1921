"""Evaluation jobs over stored model scores and the patients' current outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.ranking import exact_rank
from cohortlens.operators import evaluation as ev
from cohortlens.operators.paired_auc import compare_auc
from cohortlens.plans import tables
from cohortlens.plans.cohort import utc_month
from cohortlens.sources.scores import evaluation_set, read_scores
from cohortlens.storage import materialize, small_side


def scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, tables.table_path(data_dir, "risk_scores"))


def scored(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    return evaluation_set(scores_table(spark, data_dir), tables.cohort(spark, data_dir), split)


def roc_curve(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    return ev.roc_curve(scored(spark, data_dir, split), ["model"])


def roc_auc(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    return ev.roc_auc(scored(spark, data_dir, split), ["model"])


def compare_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two models, whether their AUCs differ on the patients both have scored."""
    return compare_auc(materialize(scored(spark, data_dir)))


def youden_threshold(spark: SparkSession, data_dir: str, weight: float = 0.6) -> DataFrame:
    return ev.youden_threshold(scored(spark, data_dir, "train"), weight, ["model"])


def sensitivity_threshold(spark: SparkSession, data_dir: str, floor: float = 0.85) -> DataFrame:
    return ev.sensitivity_threshold(scored(spark, data_dir), floor, ["model"])


def default_thresholds(evaluated: DataFrame, default: float = 0.5, weight: float = 0.6) -> DataFrame:
    """(model, kind, threshold): 0.5 for every model, and each model's training Youden threshold."""
    models = evaluated.select("model").distinct()
    base = models.select("model", F.lit("default").alias("kind"), F.lit(default).alias("threshold"))
    train = evaluated.where(F.col("split") == "train")
    tuned = ev.youden_threshold(train, weight, ["model"]).select("model", F.lit("optimal").alias("kind"), "threshold")
    return base.unionByName(tuned)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    # The evaluation set is read three times (thresholds, counts, models): computed once.
    s = materialize(scored(spark, data_dir))
    cm = ev.confusion_matrix(s, default_thresholds(s), ["model"])
    return cm.select("model", "kind", "threshold", "tn", "fp", "fn", "tp")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = materialize(scored(spark, data_dir))
    cm = ev.confusion_matrix(s, default_thresholds(s), ["model"])
    out = ev.metrics_from_counts(cm, ev.roc_auc(s, ["model"]), ["model"])
    return out.select("model", "kind", "threshold", "accuracy", "sensitivity", "specificity", "precision", "npv", "f1", "roc_auc")


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, mean score, observed event rate and AUC of every scoring per model."""
    scores = scores_table(spark, data_dir).where(F.col("score").isNotNull())
    labels = tables.cohort(spark, data_dir).select("patient_id", F.col("stroke").alias("label"))
    rows = scores.join(labels, "patient_id").select("model", utc_month(F.col("scored_at")).alias("month"), "label", "score")
    summary = rows.groupBy("model", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("event_rate"),
    )
    auc = ev.roc_auc(rows, ["model", "month"]).select("model", "month", "auc")
    return summary.join(auc, ["model", "month"], "left")


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.
_EVAL_SET_SQL = f"""WITH {tables.CURRENT_COHORT_SQL},
latest AS (
  SELECT model, patient_id, split, score FROM risk_scores
  QUALIFY row_number() OVER (PARTITION BY model, patient_id ORDER BY scored_at DESC, score_id DESC) = 1
),
ev AS (SELECT l.model, l.patient_id, l.split, c.stroke AS label, l.score FROM latest l JOIN current_cohort c USING (patient_id)
       WHERE l.score IS NOT NULL)"""

ROC_AUC_SQL = _EVAL_SET_SQL + """,
pairs AS (
  SELECT model, count(*) FILTER (WHERE label = 0)::BIGINT AS n0, count(*) FILTER (WHERE label = 1)::BIGINT AS n1 FROM ev GROUP BY model
),
ranked AS (SELECT model, label, rank() OVER (PARTITION BY model ORDER BY score) AS r,
                  count(*) OVER (PARTITION BY model, score) AS t FROM ev),
u AS (SELECT model, sum(CASE WHEN label = 1 THEN r + (t - 1) / 2.0 ELSE 0 END) AS rank_sum FROM ranked GROUP BY model)
SELECT model, n0, n1,
       CASE WHEN n0 > 0 AND n1 > 0 THEN (rank_sum - n1 * (n1 + 1) / 2.0) / (n0 * n1) END AS auc
FROM pairs JOIN u USING (model)"""

ROC_CURVE_SQL = _EVAL_SET_SQL + """,
pts AS (SELECT DISTINCT model, score AS threshold FROM ev),
tot AS (SELECT model, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0 FROM ev GROUP BY model)
SELECT p.model, p.threshold,
  CASE WHEN n1 = 0 THEN NULL ELSE (SELECT count(*) FROM ev e WHERE e.model = p.model AND e.label = 1 AND e.score >= p.threshold) / n1 END AS tpr,
  CASE WHEN n0 = 0 THEN NULL ELSE (SELECT count(*) FROM ev e WHERE e.model = p.model AND e.label = 0 AND e.score >= p.threshold) / n0 END AS fpr
FROM pts p JOIN tot USING (model)"""



def score_calibration(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Calibration of stored scores: per model and score decile, mean score against observed event rate.

    Deciles are exact: each model's evaluation rows are ranked by (score, patient_id)
    with bucketed running counts, so no model is sorted in a single task.
    """
    s = materialize(scored(spark, data_dir))
    ranked = exact_rank(s, ["model"], ["score", "patient_id"], name="_rank")
    sizes = s.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    tagged = ranked.join(small_side(sizes), "model").withColumn(
        "decile", (F.floor((F.col("_rank") - 1) * groups / F.col("_n")) + 1).cast("int")
    )
    return tagged.groupBy("model", "decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"), F.avg(F.col("label").cast("double")).alias("event_rate"),
    ).withColumn("gap", F.col("event_rate") - F.col("mean_score"))

SCORE_CALIBRATION_SQL = _EVAL_SET_SQL + """,
r AS (SELECT model, label, score,
             CAST(floor((row_number() OVER (PARTITION BY model ORDER BY score, patient_id) - 1) * 10
                        / count(*) OVER (PARTITION BY model)) + 1 AS INTEGER) AS decile FROM ev)
SELECT model, decile, count(*)::BIGINT AS n, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       avg(label::DOUBLE) AS event_rate, avg(label::DOUBLE) - avg(score) AS gap
FROM r GROUP BY model, decile"""
