"""Stored model scores: the latest scoring of each patient per model, labelled by the current cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.state_table import StateTable

RISK_SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])


def score_state(path: str) -> StateTable:
    """The table of each patient's latest score per model, kept in folder ``path``."""
    return StateTable(path, RISK_SCORE_SCHEMA, ("model", "patient_id"), ("scored_at", "score_id"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RISK_SCORE_SCHEMA).parquet(path)


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (model, patient_id): the latest scoring (ties by larger score_id)."""
    row = F.struct("score_id", "score", "scored_at", "split")
    latest = scores.groupBy("model", "patient_id").agg(F.max_by(row, F.struct("scored_at", "score_id")).alias("_r"))
    return latest.select("model", "patient_id", "_r.score_id", "_r.score", "_r.scored_at", "_r.split")


def evaluation_set(scores: DataFrame, cohort: DataFrame, split: str | None = None) -> DataFrame:
    """(model, patient_id, split, label, score): latest non-null scores of current patients."""
    latest = latest_scores(scores).where(F.col("score").isNotNull())
    if split is not None:
        latest = latest.where(F.col("split") == split)
    labels = cohort.select("patient_id", F.col("stroke").alias("label"))
    return latest.join(labels, "patient_id").select("model", "patient_id", "split", "label", "score")
