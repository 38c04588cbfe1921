"""Jobs with stored linear models: scoring, explanations, coefficients, storage and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import importance as imp
from cohortlens.operators import linear
from cohortlens.plans import tables
from cohortlens.sources.patients import validity
from cohortlens.spec import STROKE
from cohortlens.storage import materialize, new_output_dir, write_and_reload, write_table

DEFAULT_MODEL = "lr_elasticnet_v1"
REQUIRED_INPUTS = ["age", "avg_glucose_level", "bmi", "hypertension", "heart_disease", "ever_married"]


def models_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.read_linear_models(spark, tables.table_path(data_dir, "linear_models"))


def inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.model_inputs(tables.cohort(spark, data_dir), STROKE)


def _required(model: linear.LinearModel) -> list[str]:
    """Plain inputs always required; a category is required through its indicators."""
    return [*REQUIRED_INPUTS, *[t[0] for t in model.terms if "_" in t[0] and t[0] not in REQUIRED_INPUTS]]


def score_with_linear_model(spark: SparkSession, data_dir: str, threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Score every current patient with each stored linear model; write and return the score table."""
    models = linear.collect_models(models_table(spark, data_dir))
    required = sorted({c for m in models for c in _required(m)})
    scores = linear.score_models(inputs(spark, data_dir), models, "patient_id", threshold, required)
    return write_and_reload(scores, f"{out_dir or new_output_dir(spark, 'linear_scores')}/scores")


def follow_up_worklist(spark: SparkSession, data_dir: str, model: str = "lr_elasticnet_v2", k: int = 20) -> DataFrame:
    """Each hospital's ``k`` event-free patients at highest predicted risk, with the factor that raises each one's score most.

    Patients whose current record is invalid or lacks a model input are left out.  Scores that agree to 12 decimals
    are ties, which go to the smaller patient id.  Tasks keep their own best ``k`` per hospital before any shuffle.
    """
    scorer = linear.collect_models(models_table(spark, data_dir), [model])[0]
    records = materialize(tables.latest_records(spark, data_dir))
    everyone = tables.cohort_from_state(records)
    eligible = tables.cohort_from_state(records.where(validity(STROKE))).where(F.col(STROKE.outcome) == 0)
    scores = linear.score_models(linear.model_inputs(eligible, STROKE), [scorer], STROKE.id_col, required=_required(scorer)).where("score is not null")
    scores = scores.join(eligible.select(STROKE.id_col, STROKE.site_col), STROKE.id_col)
    best = Window.partitionBy(STROKE.site_col).orderBy(F.round("score", 12).desc(), STROKE.id_col)
    listed = materialize(scores.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k))
    parts = linear.explain(linear.model_inputs(everyone, STROKE), scorer, STROKE.id_col, listed)
    factors = parts.groupBy(STROKE.id_col).agg(F.min_by("feature", F.struct(-F.round("phi", 12), F.col("feature"))).alias("main_factor"))
    # sites is a fixed lookup table of hospitals.
    names = F.broadcast(tables.sites(spark, data_dir).select("site_id", "site_name"))
    return listed.join(factors, STROKE.id_col, "left").join(names, "site_id", "left").select("site_id", "pos", "site_name", STROKE.id_col, "score", "main_factor")


def _attributions(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    m = linear.collect_models(models_table(spark, data_dir), [model])[0]
    return linear.explain(inputs(spark, data_dir), m, "patient_id")


def explain_linear_model(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, out_dir: str | None = None) -> DataFrame:
    """Additive log-odds contributions per patient and feature; writes them and their mean |phi|."""
    out_dir = out_dir or new_output_dir(spark, "linear_explanations")
    stored = write_and_reload(_attributions(spark, data_dir, model), f"{out_dir}/attributions")
    write_table(imp.shap_importance(stored), f"{out_dir}/importance")
    return stored


def shap_importance(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return imp.shap_importance(_attributions(spark, data_dir, model))


def coefficient_table(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    t = models_table(spark, data_dir)
    if model:
        t = t.where(F.col("model") == model)
    return linear.coefficient_table(t)


def save_and_load_model(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, out_dir: str | None = None) -> DataFrame:
    """Store one model, read it back in a fresh session and check its scores are bit-for-bit equal."""
    out_dir = out_dir or new_output_dir(spark, "linear_model")
    original = linear.collect_models(models_table(spark, data_dir), [model])[0]
    linear.save_model(original, f"{out_dir}/model", spark)
    fresh = spark.newSession()
    reloaded = linear.load_model(fresh, f"{out_dir}/model")
    x = inputs(spark, data_dir)
    req = _required(original)
    a = linear.score_models(x, [original], "patient_id", required=req).select("patient_id", F.col("score").alias("_a"))
    b = linear.score_models(x, [reloaded], "patient_id", required=_required(reloaded)).select("patient_id", F.col("score").alias("_b"))
    return a.join(b, "patient_id").select("patient_id", F.col("_b").alias("score"), F.col("_a").eqNullSafe(F.col("_b")).alias("same"))


def importance_methods(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, extra: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(feature list, methods table) for a stored linear model: |coefficient| and linear SHAP."""
    t = models_table(spark, data_dir).where((F.col("model") == model) & (F.col("feature") != linear.INTERCEPT))
    coef = t.select(F.lit("coefficient").alias("method"), "feature", F.abs("coefficient").alias("importance"))
    shap = shap_importance(spark, data_dir, model).select(F.lit("linear_shap").alias("method"), "feature", "importance")
    methods = coef.unionByName(shap)
    if extra is not None:
        methods = methods.unionByName(extra.select("method", "feature", "importance"))
    return t.select("feature"), methods


def compare_importance(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    features, methods = importance_methods(spark, data_dir, model)
    return imp.compare_importance(features, methods)


def top_features(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, k: int = 5) -> DataFrame:
    return imp.top_features(compare_importance(spark, data_dir, model), k)


def consensus_importance(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return imp.consensus_importance(compare_importance(spark, data_dir, model))


# Reference statement in DuckDB SQL over the raw table, used to test the job above.
COEFFICIENT_TABLE_SQL = """
WITH m AS (SELECT DISTINCT model, feature, coefficient FROM linear_models WHERE feature <> '(intercept)')
SELECT model, feature, coefficient, exp(coefficient) AS odds_ratio, abs(coefficient) AS abs_coef,
       CAST(row_number() OVER (PARTITION BY model ORDER BY abs(coefficient) DESC, feature) AS INTEGER) AS rank,
       coefficient = 0 AS zeroed
FROM m"""
