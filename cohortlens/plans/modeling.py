"""Modelling jobs on the clean cohort: inputs, splits, weights and the tuned logistic model."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators import features as feat
from cohortlens.operators import logistic
from cohortlens.operators import linear
from cohortlens.plans import tables
from cohortlens.plans.cleaning import clean_table
from cohortlens.plans.comparison import comparison_table, select_features_from
from cohortlens.spec import STROKE
from cohortlens.storage import materialize, new_output_dir, write_and_reload, write_table

SEED = 42
# Default regularisation of a single fit: the published best setting of the linear search.
DEFAULT_C = 0.007149
DEFAULT_L1_RATIO = 0.193984


def split_table(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return feat.stratified_split(clean, STROKE.id_col, STROKE.outcome, 0.2, seed)


@dataclass
class ModelingFrame:
    clean: DataFrame
    split: DataFrame
    layout: feat.FeatureLayout
    rows: DataFrame  # patient_id, split, label, x, weight, fold


def modeling_frame(spark: SparkSession, data_dir: str, seed: int = SEED, k: int = 5) -> ModelingFrame:
    """Clean cohort, split, feature layout fitted on training rows, and one cached model table."""
    clean = clean_table(spark, data_dir)
    selected = [r["feature"] for r in select_features_from(comparison_table(spark, data_dir)).orderBy("pos").collect()]
    split = materialize(feat.stratified_split(clean, STROKE.id_col, STROKE.outcome, 0.2, seed))
    with_split = clean.join(split.select(STROKE.id_col, "split"), STROKE.id_col)
    train = with_split.where(F.col("split") == "train")
    layout = feat.feature_layout(clean, train, selected, STROKE)
    folds = feat.stratified_folds(split.where(F.col("split") == "train"), STROKE.id_col, "label", k, seed)
    weights = feat.class_weights(split.where(F.col("split") == "train")).select("label", "weight")
    parts = split.select(STROKE.id_col, "split").join(folds.select(STROKE.id_col, "fold"), STROKE.id_col, "left")
    rows = feat.feature_vectors(clean, layout, STROKE).join(parts, STROKE.id_col).join(F.broadcast(weights), "label")
    # A fixed number of shards: each training pass runs one Arrow task per shard.
    shards = spark.sparkContext.defaultParallelism
    return ModelingFrame(clean, split, layout, materialize(rows.repartition(shards, STROKE.id_col)))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return split_table(spark, data_dir, seed)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.split_balance(split_table(spark, data_dir))


def _train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_table(spark, data_dir).where(F.col("split") == "train")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.class_weights(_train_split(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    return feat.stratified_folds(_train_split(spark, data_dir), STROKE.id_col, "label", k, seed)


def background_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """A repeatable pseudo-random sample of n training patients (top n of a seeded hash)."""
    train = _train_split(spark, data_dir)
    h = F.xxhash64(F.lit(seed), F.lit("background"), F.col(STROKE.id_col))
    return train.select(STROKE.id_col, h.alias("_h")).orderBy("_h", STROKE.id_col).limit(n).select(STROKE.id_col)


def one_hot(spark: SparkSession, data_dir: str, columns=("work_type", "smoking_status")) -> DataFrame:
    clean = clean_table(spark, data_dir)
    levels = feat.observed_levels(clean, list(columns))
    entries = [F.struct(F.lit(f"{c}_{lv}").alias("indicator"), (F.col(c) == lv).cast("double").alias("value"))
               for c in columns for lv in levels[c]]
    return clean.select(STROKE.id_col, F.inline(F.array(*entries)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    split = split_table(spark, data_dir)
    j = clean.join(split.select(STROKE.id_col, "split"), STROKE.id_col)
    scaler = feat.fit_scaler(j.where(F.col("split") == "train"), STROKE.numeric)
    entries = [F.struct(F.lit(c).alias("column"), ((F.col(c) - F.lit(m)) / F.lit(s)).alias("value"))
               for c, (m, s) in scaler.items()]
    return j.select(STROKE.id_col, "split", F.inline(F.array(*entries))).select(STROKE.id_col, "column", "split", "value")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    mf = modeling_frame(spark, data_dir)
    return feat.long_matrix(mf.rows, mf.layout, STROKE.id_col)


def _train_rows(mf: ModelingFrame) -> DataFrame:
    return mf.rows.where(F.col("split") == "train")


def fit_result_table(spark: SparkSession, names, result: logistic.FitResult) -> DataFrame:
    rows = [("(intercept)", result.intercept)] + [(n, float(b)) for n, b in zip(names, result.coef)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_logistic(spark: SparkSession, data_dir: str, c: float = DEFAULT_C, l1_ratio: float = DEFAULT_L1_RATIO) -> DataFrame:
    """Coefficients of the class-weighted elastic-net fit on all training rows."""
    mf = modeling_frame(spark, data_dir)
    res = logistic.fit_many(_train_rows(mf), [logistic.FitSpec(c, l1_ratio)], len(mf.layout.names))[0]
    return fit_result_table(spark, mf.layout.names, res)


def _fold_scores(train: DataFrame, results: dict[tuple[int, int], logistic.FitResult], trials: int, k: int) -> DataFrame:
    """(trial, fold, label, score): each training row scored by every trial's model that left its fold out."""
    d = len(next(iter(results.values())).coef) + 1
    theta = np.zeros((k, trials, d))
    for (t, f), r in results.items():
        theta[f, t, 0] = r.intercept
        theta[f, t, 1:] = r.coef

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            xa = np.hstack([np.ones((len(x), 1)), x])
            folds = pdf["fold"].to_numpy(dtype=int)
            labels = pdf["label"].to_numpy(dtype=int)
            z = np.einsum("nd,ntd->nt", xa, theta[folds])
            p = 1.0 / (1.0 + np.exp(-z))
            yield pd.DataFrame({
                "trial": np.tile(np.arange(trials, dtype=np.int32), len(pdf)),
                "fold": np.repeat(folds.astype(np.int32), trials),
                "label": np.repeat(labels.astype(np.int32), trials),
                "score": p.ravel(),
            })

    return train.select("x", "fold", "label").mapInPandas(run, "trial int, fold int, label int, score double")


def cv_results(mf: ModelingFrame, params: list[tuple[float, float]], k: int = 5):
    """Fold fits of every parameter pair in one batch; returns the per-(trial, fold) AUC table."""
    train = _train_rows(mf)
    specs = [logistic.FitSpec(c, r, f) for c, r in params for f in range(k)]
    fits = logistic.fit_many(train, specs, len(mf.layout.names))
    results = {(i // k, i % k): fit for i, fit in enumerate(fits)}
    scored = _fold_scores(train, results, len(params), k)
    return ev.roc_auc(scored, ["trial", "fold"]).select("trial", "fold", "auc")


def cross_validate(spark: SparkSession, data_dir: str, c: float = DEFAULT_C, l1_ratio: float = DEFAULT_L1_RATIO, k: int = 5) -> DataFrame:
    """Per-fold unweighted AUC of the weighted fit and their mean (fold null)."""
    mf = modeling_frame(spark, data_dir, k=k)
    aucs = cv_results(mf, [(c, l1_ratio)], k).select("fold", "auc")
    mean = aucs.agg(F.avg("auc").alias("auc")).select(F.lit(None).cast("int").alias("fold"), "auc")
    return aucs.unionByName(mean)


def draw_trials(trials: int, seed: int) -> list[tuple[float, float]]:
    """C log-uniform in [0.001, 100] and l1_ratio uniform in [0, 1], from a seeded generator."""
    rng = np.random.default_rng(seed)
    cs = 10.0 ** rng.uniform(-3.0, 2.0, trials)
    rs = rng.uniform(0.0, 1.0, trials)
    return [(float(c), float(r)) for c, r in zip(cs, rs)]


def tune(mf: ModelingFrame, trials: int, seed: int, k: int = 5) -> DataFrame:
    params = draw_trials(trials, seed)
    aucs = cv_results(mf, params, k)
    mean = aucs.groupBy("trial").agg(F.avg("auc").alias("auc"))
    spark = mf.rows.sparkSession
    ptab = spark.createDataFrame([(i, c, r) for i, (c, r) in enumerate(params)], "trial int, c double, l1_ratio double")
    log = ptab.join(mean, "trial", "left")
    best = log.agg(F.min_by("trial", F.struct(-F.col("auc"), F.col("trial"))).alias("_b"))
    return log.crossJoin(best).select("trial", "c", "l1_ratio", "auc", (F.col("trial") == F.col("_b")).alias("is_best"))


def _save_fit(spark: SparkSession, names, result: logistic.FitResult, scaler, path: str, name: str) -> None:
    """Store a fitted model as a linear-model table: inputs in order with their centers and scales."""
    terms = tuple((n, float(b), *scaler.get(n, (0.0, 1.0))) for n, b in zip(names, result.coef))
    linear.save_model(linear.LinearModel(name, result.intercept, terms), path, spark)


def tune_logistic(spark: SparkSession, data_dir: str, trials: int = 100, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Seeded random search over C and l1_ratio by 5-fold AUC; writes the trial log and the refitted model."""
    out_dir = out_dir or new_output_dir(spark, "tune_logistic")
    mf = modeling_frame(spark, data_dir)
    log = write_and_reload(tune(mf, trials, seed), f"{out_dir}/trials")
    best = log.where("is_best").first()
    refit = logistic.fit_many(_train_rows(mf), [logistic.FitSpec(best["c"], best["l1_ratio"])], len(mf.layout.names))[0]
    _save_fit(spark, mf.layout.names, refit, mf.layout.scaler, f"{out_dir}/model", "lr_elasticnet")
    return log


def train_logistic_model(spark: SparkSession, data_dir: str, trials: int = 100, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Select, split, tune, refit and evaluate the weighted elastic-net model on held-out patients."""
    out_dir = out_dir or new_output_dir(spark, "train_logistic")
    mf = modeling_frame(spark, data_dir)
    log = write_and_reload(tune(mf, trials, seed), f"{out_dir}/trials")
    best = log.where("is_best").first()
    train = _train_rows(mf)
    refit = logistic.fit_many(train, [logistic.FitSpec(best["c"], best["l1_ratio"])], len(mf.layout.names))[0]
    _save_fit(spark, mf.layout.names, refit, mf.layout.scaler, f"{out_dir}/model", "lr_elasticnet")
    write_table(fit_result_table(spark, mf.layout.names, refit), f"{out_dir}/coefficients")
    scores = write_and_reload(
        mf.rows.select(STROKE.id_col, "split", "label", logistic.probability("x", refit).alias("score")), f"{out_dir}/scores"
    )
    tuned = ev.youden_threshold(scores.where(F.col("split") == "train"), 0.6).select(F.lit("optimal").alias("kind"), "threshold")
    thresholds = spark.createDataFrame([("default", 0.5)], "kind string, threshold double").unionByName(tuned)
    test = scores.where(F.col("split") == "test")
    metrics = ev.metrics_from_counts(ev.confusion_matrix(test, thresholds), ev.roc_auc(test))
    n_nonzero = int(np.count_nonzero(refit.coef))
    out = metrics.select(
        "kind", "threshold", "accuracy", "sensitivity", "specificity", "precision", "npv", "f1", "roc_auc",
        F.lit(float(best["auc"])).alias("cv_auc"), F.lit(float(best["c"])).alias("c"),
        F.lit(float(best["l1_ratio"])).alias("l1_ratio"), F.lit(n_nonzero).alias("n_nonzero"),
    )
    return write_and_reload(out, f"{out_dir}/run_result")


def _training_moments(regions: list[dict], held_out: str) -> tuple[dict[str, tuple[float, float]], tuple[float, float] | None]:
    """Scaling of the numbers and balanced class weights over all regions but one, from each region's own moments."""
    rest = [r for r in regions if r["region"] != held_out]
    n, events = sum(r["n"] for r in rest), sum(r["events"] for r in rest)
    if not 0 < events < n:
        return {}, None
    scaler = {}
    for c in STROKE.numeric:
        mean = sum(r["n"] * r[f"mean_{c}"] for r in rest) / n
        variance = sum(r["n"] * (r[f"var_{c}"] + (r[f"mean_{c}"] - mean) ** 2) for r in rest) / n
        scaler[c] = mean, variance**0.5 or 1.0
    return scaler, (n / (2 * (n - events)), n / (2 * events))


def region_models(rows: DataFrame, names: tuple[str, ...], regions: list[dict], c: float, l1_ratio: float) -> dict[str, np.ndarray]:
    """For each region the parameters of the model fitted on all others, for unscaled columns, intercept first.

    ``rows`` has x, label, weight and fold, the region's position in ``regions``.  All models are fitted together.
    """
    specs = {}
    for i, r in enumerate(regions):
        scaler, weights = _training_moments(regions, r["region"])
        if weights:
            center, scale = zip(*(scaler.get(n, (0.0, 1.0)) for n in names), strict=True)
            specs[r["region"]] = logistic.FitSpec(c, l1_ratio, i, (center, scale), weights)
    fits = logistic.fit_many(rows, [*specs.values()], len(names)) if specs else []
    return {region: spec.to_columns(len(names)) @ [fit.intercept, *fit.coef] for (region, spec), fit in zip(specs.items(), fits, strict=True)}


def validate_across_regions(spark: SparkSession, data_dir: str, c: float = DEFAULT_C, l1_ratio: float = DEFAULT_L1_RATIO) -> DataFrame:
    """Hold out each region in turn, train on all others and test there: does the model carry over to new hospitals?"""
    clean = clean_table(spark, data_dir)
    # sites is a fixed lookup table of hospitals.
    located = clean.join(F.broadcast(tables.sites(spark, data_dir).select("site_id", "region")), "site_id", "left").fillna("unknown", "region")
    layout = replace(feat.feature_layout(clean, clean, STROKE.features, STROKE), scaler={})
    moments = [x for f in STROKE.numeric for x in (F.avg(f).alias(f"mean_{f}"), F.var_pop(f).alias(f"var_{f}"))]
    known = located.groupBy("region").agg(F.count("*").alias("n"), F.sum(STROKE.outcome).alias("events"), *moments).orderBy("region")
    regions = [r.asDict() for r in known.collect()]  # as many as the lookup table names
    position = F.create_map(*[F.lit(x) for i, r in enumerate(regions) for x in (r["region"], i)])
    rows = feat.feature_vectors(located, layout, STROKE).join(located.select(STROKE.id_col, "region"), STROKE.id_col)
    rows = materialize(rows.select("region", "label", "x", F.lit(1.0).alias("weight"), position[F.col("region")].alias("fold")))
    models = region_models(rows, layout.names, regions, c, l1_ratio)
    scores = [
        F.struct(F.lit(region).alias("held_out"), logistic.probability("x", logistic.FitResult(float(p[0]), p[1:], 0.0, 0)).alias("score"))
        for region, p in models.items()
    ]
    out = spark.createDataFrame([(r["region"], sum(o["n"] for o in regions) - r["n"], r["n"], r["events"]) for r in regions], "region string, n_train long, n long, events long")
    if not models:
        return out.withColumns({"auc": F.lit(None).cast("double"), "train_auc": F.lit(None).cast("double")})
    scored = rows.select("region", "label", F.inline(F.array(*scores))).withColumn("tested", F.col("region") == F.col("held_out"))
    auc = ev.roc_auc(scored, ["held_out", "tested"]).groupBy(F.col("held_out").alias("region")).agg(
        F.max(F.when(F.col("tested"), F.col("auc"))).alias("auc"), F.max(F.when(~F.col("tested"), F.col("auc"))).alias("train_auc")
    )
    return out.join(auc, "region", "left")
