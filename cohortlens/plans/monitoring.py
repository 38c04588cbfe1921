"""Monitoring jobs: what was known about the cohort when, and how well scores serve each patient group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators.counts import group_levels
from cohortlens.operators.drift import drift_by_period
from cohortlens.plans import tables
from cohortlens.plans.cohort import utc_month
from cohortlens.plans.evaluation import scores_table
from cohortlens.sources.patients import VERSION_ORDER
from cohortlens.sources.scores import evaluation_set
from cohortlens.spec import STROKE
from cohortlens.storage import materialize, small_side


def cohort_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and event rate of the cohort as known at the end of each month, so that past reports can be reproduced.

    A patient's state changes only in months with a delivery.  Those changes are summed per month, and running
    totals over the months give the states, so no month reads the records again.
    """
    month = utc_month(F.col("received_at")).alias("month")
    version = F.struct(*VERSION_ORDER, STROKE.outcome)
    delivered = tables.patients(spark, data_dir).where("received_at is not null")
    latest = delivered.groupBy(STROKE.id_col, month).agg(F.max(version).alias("version"))
    own = Window.partitionBy(STROKE.id_col).orderBy("month")
    known = latest.withColumn("now", F.max("version").over(own)[STROKE.outcome])
    known = known.withColumn("before", F.lag("now").over(own))
    changes = known.groupBy("month").agg(
        F.count_if(F.col("before").isNull()).alias("new_patients"),
        F.sum(F.col("now") - F.coalesce("before", F.lit(0))).alias("new_events"),
        F.count_if(F.col("now") != F.col("before")).alias("outcome_changed"),
    )
    changes = materialize(changes)
    months = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    so_far = Window.orderBy("month")  # one row per month
    out = months.join(changes, "month", "left").fillna(0).select(
        "month", F.sum("new_patients").over(so_far).alias("patients"), F.sum("new_events").over(so_far).alias("events"),
        "new_patients", "outcome_changed",
    )
    return out.select("month", "patients", "events", (F.col("events") / F.col("patients")).alias("rate"), "new_patients", "outcome_changed")


def performance_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, sensitivity and specificity of each model within every patient group and region.

    All groups of a model are judged at its one tuned threshold, so that groups it serves badly stand out.
    """
    sites = F.broadcast(tables.sites(spark, data_dir).select("site_id", "region"))  # a fixed lookup table of hospitals
    cohort = materialize(tables.cohort(spark, data_dir).join(sites, "site_id", "left"))
    levels = group_levels(cohort, STROKE)
    levels["region"] = F.coalesce("region", F.lit("unknown"))
    groups = F.array(*[F.struct(F.lit(f).alias("feature"), lv.alias("level")) for f, lv in levels.items()])
    scored = materialize(evaluation_set(scores_table(spark, data_dir), cohort))
    thresholds = ev.youden_threshold(scored.where("split = 'train'"), by=["model"]).select("model", "threshold")
    return ev.performance_in_groups(scored, cohort.select("patient_id", *STROKE.features, "region"), "patient_id", groups, thresholds)


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which months newly recorded patients differ from all earlier ones, feature by feature.

    Outcomes play no part, so models can be checked before these are known.
    """
    return drift_by_period(tables.cohort(spark, data_dir).withColumn("month", utc_month(F.col("recorded_at"))), STROKE, "month")


def validate_before_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model recognised patients at high risk before their event was recorded.

    Of each patient's scorings only those made before the first record of the event count.  The AUC over all
    scorings stands beside the result: where it is higher, the model owes part of it to hindsight.
    """
    cohort = materialize(tables.cohort(spark, data_dir, columns=[STROKE.outcome]))
    events = tables.patients(spark, data_dir).where(F.col(STROKE.outcome) == 1).groupBy(STROKE.id_col).agg(F.min("recorded_at").alias("event_at"))
    people = cohort.select("patient_id", F.col(STROKE.outcome).alias("label")).join(events, "patient_id", "left")
    scores = scores_table(spark, data_dir)
    before = scores.join(people, "patient_id").where("event_at is null or event_at > scored_at")
    latest = before.groupBy("model", "patient_id").agg(F.max_by(F.struct("score", "scored_at", "label", "event_at"), F.struct("scored_at", "score_id")).alias("r"))
    early = materialize(latest.select("model", "r.*").where("score is not null"))
    all_scores = materialize(evaluation_set(scores, cohort))
    thresholds = ev.youden_threshold(all_scores.where("split = 'train'"), by=["model"]).select("model", "threshold")
    hit = (F.col("score") >= F.col("threshold")).cast("double")
    lead = (F.unix_micros("event_at") - F.unix_micros("scored_at")) / 86_400_000_000
    rates = early.join(small_side(thresholds), "model", "left").groupBy("model").agg(
        F.avg(F.when(F.col("label") == 1, hit)).alias("sensitivity"),
        F.avg(F.when(F.col("label") == 0, 1 - hit)).alias("specificity"),
        F.avg(F.when(F.col("label") == 1, lead)).alias("mean_lead_days"),
    )
    hindsight = ev.roc_auc(all_scores, ["model"]).select("model", F.col("auc").alias("hindsight_auc"))
    return ev.roc_auc(early, ["model"]).join(hindsight, "model", "left").join(rates, "model").select(
        "model", "n0", "n1", "auc", "hindsight_auc", "sensitivity", "specificity", "mean_lead_days"
    )
