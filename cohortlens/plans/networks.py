"""Network jobs: fit the presets data-parallel, their histories, metrics, gate importance,
attributions and scoring with a stored network."""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators import features as feat
from cohortlens.operators import network as net
from cohortlens.operators import shapley
from cohortlens.plans import stages
from cohortlens.plans.evaluation import default_thresholds
from cohortlens.plans.modeling import SEED, ModelingFrame, background_sample, modeling_frame, train_logistic_model
from cohortlens.sources.runs import CONFIG_STRUCT, COUNT_FIELDS, HISTORY_METRICS, flatten_runs, read_run_results, write_run_results
from cohortlens.spec import STROKE
from cohortlens.storage import materialize, new_output_dir, write_and_reload, write_table

ROWS_PER_SHARD = 200_000
#: Rows whose scores say where the ranges for ranking end.
RANGE_SAMPLE = 4096
LOGISTIC = "Logistic Regression"
HISTORY_COLUMNS = ["epoch", "loss", "auc", "accuracy", "val_loss", "val_auc", "val_accuracy", "learning_rate"]


@dataclass
class NetworkFit:
    config: net.NetConfig
    params: dict
    history: list[dict]
    best_epoch: int
    names: tuple[str, ...]
    rows: DataFrame  # patient_id, split (fit/holdout/test), label, weight, x


def _parts(mf: ModelingFrame, cfg: net.NetConfig, seed: int) -> DataFrame:
    """Training rows split into fit and holdout (stratified), test rows kept apart."""
    train = mf.rows.where(F.col("split") == "train")
    hold = feat.stratified_split(train, STROKE.id_col, "label", cfg.holdout, seed + 1).select(
        STROKE.id_col, F.when(F.col("split") == "test", "holdout").otherwise("fit").alias("part")
    )
    rows = mf.rows.join(hold, STROKE.id_col, "left").withColumn("part", F.coalesce("part", F.col("split")))
    # A task holds its shard while it trains, so shards have a bounded number of rows.
    shards = max(mf.rows.sparkSession.sparkContext.defaultParallelism, -(-mf.rows.count() // ROWS_PER_SHARD))
    return materialize(rows.select(STROKE.id_col, F.col("part").alias("split"), "label", "weight", "x").repartition(shards, STROKE.id_col))


def fit_network(mf: ModelingFrame, cfg: net.NetConfig, seed: int = SEED) -> NetworkFit:
    """Train one preset with early stopping on holdout AUC and rate halving on plateaus."""
    rows = _parts(mf, cfg, seed)
    fit_rows = materialize(rows.where(F.col("split") == "fit"))
    eval_rows = rows.where(F.col("split").isin("fit", "holdout"))
    sample = np.array([r.x for r in eval_rows.select("x").limit(RANGE_SAMPLE).collect()])
    ranges = rows.rdd.getNumPartitions()
    params = net.init_params(cfg, len(mf.layout.names), seed)
    adam = net.AdamState()
    lr = cfg.learning_rate
    best_auc, best_epoch, best_params = -np.inf, 0, params
    since_best, since_lr = 0, 0
    history = []
    l2_term = 0.0
    for epoch in range(1, cfg.max_epochs + 1):
        params, adam = net.train_epoch(fit_rows, params, adam, cfg, lr, epoch, seed)
        if cfg.l2:
            l2_term = cfg.l2 * sum(float((params[f"W{i}"] ** 2).sum()) for i in range(len(cfg.layers)))
        m = net.evaluate(eval_rows, params, cfg, sample, ranges)
        fit_m, hold_m = m.get("fit", {}), m.get("holdout", {})
        history.append({
            "epoch": epoch, "loss": (fit_m.get("loss") or 0.0) + l2_term, "auc": fit_m.get("auc"),
            "accuracy": fit_m.get("accuracy"), "val_loss": (hold_m.get("loss") or 0.0) + l2_term,
            "val_auc": hold_m.get("auc"), "val_accuracy": hold_m.get("accuracy"), "learning_rate": lr,
        })
        val = hold_m.get("auc")
        if val is not None and val > best_auc:
            best_auc, best_epoch, best_params = val, epoch, params
            since_best, since_lr = 0, 0
        else:
            since_best += 1
            since_lr += 1
            if since_lr >= cfg.lr_patience:
                lr *= 0.5
                since_lr = 0
            if since_best >= cfg.patience:
                break
    return NetworkFit(cfg, best_params, history, best_epoch, mf.layout.names, rows)


def network_fit(spark: SparkSession, data_dir: str, config: str | net.NetConfig, seed: int = SEED) -> NetworkFit:
    """The fit of one preset or configuration for this application and data folder (trained on first use)."""
    return network_fits(spark, data_dir, [net.preset(config) if isinstance(config, str) else config], seed)[0]


def network_fits(spark: SparkSession, data_dir: str, configs: Sequence[net.NetConfig] = net.PRESETS, seed: int = SEED) -> list[NetworkFit]:
    """The fits of several configurations on one set of training rows, trained side by side.

    An epoch is a short Spark job, so a single fit leaves most of a cluster idle.
    """
    frame = stages.reuse(spark, f"modeling-frame:{seed}", data_dir, lambda: modeling_frame(spark, data_dir, seed))

    def fit(config: net.NetConfig) -> NetworkFit:
        return stages.reuse(spark, f"network:{config}:{seed}", data_dir, lambda: fit_network(frame, config, seed))

    with ThreadPoolExecutor(len(configs)) as pool:
        return list(pool.map(fit, configs))


def _history_frame(spark: SparkSession, fit: NetworkFit) -> DataFrame:
    return spark.createDataFrame(
        [tuple(h[c] for c in HISTORY_COLUMNS) for h in fit.history],
        "epoch int, loss double, auc double, accuracy double, val_loss double, val_auc double, val_accuracy double, learning_rate double",
    )


def fit_mlp(spark: SparkSession, data_dir: str, preset: str = "Shallow Wide", seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Test-patient scores of one preset; writes its weights (with input order) and its history."""
    out_dir = out_dir or new_output_dir(spark, "fit_mlp")
    fit = network_fit(spark, data_dir, preset, seed)
    net.save_params(fit.params, fit.config, fit.names, f"{out_dir}/network", spark)
    _history_frame(spark, fit).write.parquet(f"{out_dir}/history")
    test = fit.rows.where(F.col("split") == "test")
    return net.score_rows(test, fit.params, fit.config, ("patient_id",))


def training_history(spark: SparkSession, data_dir: str, preset: str = "Shallow Wide", seed: int = SEED) -> DataFrame:
    return _history_frame(spark, network_fit(spark, data_dir, preset, seed))


def store_runs(spark: SparkSession, fits: list[NetworkFit], out_dir: str, linear: tuple[DataFrame, dict] | None = None) -> DataFrame:
    """Store trained models with all that later jobs need, and return their run results as stored.

    Writes each network under ``networks``, and for all models the tables ``histories``, ``scores`` (test patients)
    and ``runs`` (nested results at 0.5 and at each model's own threshold from its training scores).  ``linear`` adds
    the scores (patient, split, label, score) and the configuration of a logistic model.
    """
    configs, scored, histories = [], [], []
    for i, fit in enumerate(fits, 1):
        c = fit.config
        net.save_params(fit.params, c, fit.names, f"{out_dir}/networks/{i}", spark)
        configs.append((c.name, list(c.layers), c.dropout, c.l2, c.batch_norm, c.leaky_relu, c.attention, c.learning_rate, c.batch_size, None, None))
        scored.append(net.score_rows(fit.rows, fit.params, c, (STROKE.id_col, "split", "label")).withColumn("model", F.lit(c.name)))
        histories += [(c.name, metric, [epoch[metric] for epoch in fit.history]) for metric in HISTORY_METRICS]
    if linear:
        scored.append(linear[0].select(STROKE.id_col, "split", "label", "score").withColumn("model", F.lit(LOGISTIC)))
        configs.append((LOGISTIC, *[None] * 8, linear[1]["c"], linear[1]["l1_ratio"]))
    run_id = F.xxhash64(F.lit(out_dir), "model").alias("run_id")
    scores = materialize(reduce(DataFrame.unionByName, scored).withColumn("split", F.when(F.col("split") == "test", "test").otherwise("train")))
    test = scores.where("split = 'test'")
    metrics = ev.metrics_from_counts(ev.confusion_matrix(test, default_thresholds(scores), ["model"]), ev.roc_auc(test, ["model"]), ["model"])
    write_table(test, f"{out_dir}/scores")
    if histories:
        write_table(spark.createDataFrame(histories, "model string, metric string, values array<double>").select(run_id, "*"), f"{out_dir}/histories")
    settings = spark.createDataFrame(configs, "model string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CONFIG_STRUCT if f.name != "name"))
    write_run_results(metrics.select(run_id, "*"), settings.select(run_id, F.col("model").alias("name"), *settings.columns[1:]), f"{out_dir}/runs")
    return flatten_runs(read_run_results(spark, f"{out_dir}/runs"))


def _tuned_rows(spark: SparkSession, fits: list[NetworkFit], out_dir: str) -> DataFrame:
    """Each stored network's epochs and its test metrics at its own threshold."""
    epochs = spark.createDataFrame([(f.config.name, len(f.history), f.best_epoch, f.config.batch_norm, f.config.leaky_relu) for f in fits], "model string, epochs int, best_epoch int, use_batch_norm boolean, use_leaky_relu boolean")
    return epochs.join(store_runs(spark, fits, out_dir).where("kind = 'optimal'"), "model")


METRICS = ["threshold", "accuracy", "sensitivity", "specificity", "precision", "npv", "f1", "roc_auc"]


def train_network_models(spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Train the four presets; per preset: epochs, best epoch, Youden threshold and test metrics.

    Writes the networks, their histories, test scores and run results.
    """
    fits = network_fits(spark, data_dir, seed=seed)
    return _tuned_rows(spark, fits, out_dir or new_output_dir(spark, "network_models")).select("model", "epochs", "best_epoch", *METRICS)


def network_option_study(spark: SparkSession, data_dir: str, preset: str = "Medium Dropout", seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Train one preset with and without batch normalisation and leaky ReLU, to see whether either option improves it.

    Writes the same tables as the job that trains the presets.
    """
    base, options = net.preset(preset), product((False, True), repeat=2)
    configs = [replace(base, name=base.name + ", batch norm" * norm + ", leaky ReLU" * leaky, batch_norm=norm, leaky_relu=leaky) for norm, leaky in options]
    return _tuned_rows(spark, network_fits(spark, data_dir, configs, seed), out_dir or new_output_dir(spark, "network_options")).select("use_batch_norm", "use_leaky_relu", "epochs", "best_epoch", *METRICS)


def compare_trained_models(spark: SparkSession, data_dir: str, seed: int = SEED, trials: int = 100, out_dir: str | None = None) -> DataFrame:
    """Train the logistic model and all networks on one split, store every run and compare them on the held-out patients."""
    out_dir = out_dir or new_output_dir(spark, "trained_models")
    tuned = train_logistic_model(spark, data_dir, trials, seed, f"{out_dir}/logistic").first()
    scores = spark.read.parquet(f"{out_dir}/logistic/scores")
    fits = network_fits(spark, data_dir, seed=seed)
    runs = store_runs(spark, fits, out_dir, (scores, tuned.asDict()))
    # One row per model and kind.
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("roc_auc"), "model")).cast("int")
    return runs.select("model", "kind", "run_id", *METRICS, *COUNT_FIELDS, rank.alias("rank"))


def mlp_sweep(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every preset's configuration with its test metrics at its own Youden threshold."""
    configs = spark.createDataFrame(
        [(c.name, list(c.layers), float(c.dropout), float(c.l2), c.attention) for c in net.PRESETS],
        "model string, layers array<int>, dropout_rate double, l2_reg double, use_attention boolean",
    )
    metrics = train_network_models(spark, data_dir, seed).drop("epochs", "best_epoch")
    return configs.join(metrics, "model")


def attention_importance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Mean input-gate weight per feature over training rows of the gated preset, ranked."""
    fit = network_fit(spark, data_dir, "Attention Weighted", seed)
    train = fit.rows.where(F.col("split").isin("fit", "holdout"))
    sums = net.gate_sums(train, fit.params)
    names = spark.createDataFrame(list(enumerate(fit.names)), "j int, feature string")
    imp = sums.join(names, "j").select("feature", (F.col("s") / F.col("n")).alias("importance"))
    # One row per model input.
    return imp.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))


def model_shap(spark: SparkSession, data_dir: str, preset: str = "Shallow Wide", seed: int = SEED,
               max_coalitions: int = 512) -> DataFrame:
    """Kernel SHAP attributions of each test patient's network score against the background sample."""
    fit = network_fit(spark, data_dir, preset, seed)
    bg_ids = background_sample(spark, data_dir, 100, seed)
    bg = np.vstack([np.array(r["x"]) for r in fit.rows.join(bg_ids, STROKE.id_col).orderBy(STROKE.id_col).select("x").collect()])
    d = len(fit.names)
    mask, weights = shapley.coalitions(d, max_coalitions, seed)
    payload = pickle.dumps((fit.params, fit.config, bg, mask, shapley.solver(mask, weights), list(fit.names)))

    def run(batches):
        params, cfg, background, msk, solve, names = pickle.loads(payload)

        def f(z):
            return net.predict(params, cfg, z)

        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            phi = shapley.explain_rows(f, x, background, msk, solve)
            yield pd.DataFrame({
                "patient_id": np.repeat(pdf["patient_id"].to_numpy(), d),
                "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                "value": x.ravel(), "phi": phi.ravel(),
            })

    test = fit.rows.where(F.col("split") == "test").select("patient_id", "x")
    return test.mapInPandas(run, "patient_id long, feature string, value double, phi double")


def score_network_model(spark: SparkSession, data_dir: str, preset: str = "Shallow Wide", seed: int = SEED,
                        threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Store a fitted network, load it back and score every current patient with it."""
    out_dir = out_dir or new_output_dir(spark, "network_model")
    fit = network_fit(spark, data_dir, preset, seed)
    net.save_params(fit.params, fit.config, fit.names, f"{out_dir}/network", spark)
    params, cfg, _ = net.load_params(spark, f"{out_dir}/network")
    scored = net.score_rows(fit.rows, params, cfg, ("patient_id",))
    out = scored.select("patient_id", "score", (F.col("score") >= threshold).cast("int").alias("prediction"))
    return write_and_reload(out, f"{out_dir}/scores")
