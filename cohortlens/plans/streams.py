"""Streaming jobs: the current cohort and the latest score per model, kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import tables
from cohortlens.sources.patients import PATIENT_SCHEMA
from cohortlens.sources.scores import RISK_SCORE_SCHEMA, score_state
from cohortlens.storage import new_output_dir
from cohortlens.streaming.latest import start_latest_stream


def stream_current_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume delivered patient records as a stream and return the resulting current cohort."""
    out_dir = out_dir or new_output_dir(spark, "stream_current_cohort")
    state = tables.cohort_state(f"{out_dir}/current_state")
    start_latest_stream(spark, tables.table_path(data_dir, "patients"), PATIENT_SCHEMA, state, f"{out_dir}/checkpoint").awaitTermination()
    return tables.cohort_from_state(state.read(spark))


def stream_latest_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume scorings as a stream and return the latest score per model and patient."""
    out_dir = out_dir or new_output_dir(spark, "stream_latest_scores")
    state = score_state(f"{out_dir}/latest_scores")
    start_latest_stream(spark, tables.table_path(data_dir, "risk_scores"), RISK_SCORE_SCHEMA, state, f"{out_dir}/checkpoint").awaitTermination()
    return state.read(spark).select("model", "patient_id", "score_id", "score", "scored_at", "split")
