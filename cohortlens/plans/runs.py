"""Views over run logs: flat run results, the leaderboard, tuning trials and training curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.plans import tables
from cohortlens.sources import runs as run_source
from cohortlens.storage import new_output_dir, write_and_reload

METRICS = run_source.METRIC_FIELDS + run_source.COUNT_FIELDS


def read_run_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read nested run results with their declared schema, flatten and write the flat run table."""
    runs = run_source.read_run_results(spark, tables.table_path(data_dir, "run_results"))
    flat = run_source.flatten_runs(runs)
    return write_and_reload(flat, f"{out_dir or new_output_dir(spark, 'runs')}/flat_runs")


def leaderboard_from(runs: DataFrame) -> DataFrame:
    flat = run_source.flatten_runs(runs).select("run_id", "kind", "model", *METRICS)
    flags = [("roc_auc", "best_auc"), ("sensitivity", "best_sensitivity"), ("specificity", "best_specificity"), ("f1", "best_f1")]
    # Per kind (two rows): maxima and top runs, from one partial aggregation, joined back by broadcast.
    top = flat.groupBy("kind").agg(
        *[F.max(m).alias(f"_max_{m}") for m, _ in flags],
        F.max_by("run_id", F.struct(F.col("roc_auc"), -F.col("run_id"))).alias("top_auc_run"),
        F.max_by("run_id", F.struct(F.col("sensitivity"), -F.col("run_id"))).alias("top_sensitivity_run"),
    )
    out = flat.join(F.broadcast(top), "kind")
    for metric, flag in flags:
        out = out.withColumn(flag, F.coalesce(F.col(metric) == F.col(f"_max_{metric}"), F.lit(False)))
    return out.select(
        "run_id", "kind", "model", *METRICS, "best_auc", "best_sensitivity", "best_specificity", "best_f1",
        "top_auc_run", "top_sensitivity_run",
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard_from(run_source.read_run_results(spark, tables.table_path(data_dir, "run_results")))


def trial_history_from(trials: DataFrame) -> DataFrame:
    done = trials.dropDuplicates(["study", "trial"]).where((F.col("state") == "COMPLETE") & F.col("auc").isNotNull())
    running = Window.partitionBy("study").orderBy("trial").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = done.groupBy("study").agg(F.max_by("trial", F.struct(F.col("auc"), -F.col("trial"))).alias("_best"))
    return done.withColumn("best_so_far", F.max("auc").over(running)).join(best, "study").select(
        "study", "trial", "c", "l1_ratio", "auc", "best_so_far", (F.col("trial") == F.col("_best")).alias("is_best")
    )


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return trial_history_from(run_source.read_trials(spark, tables.table_path(data_dir, "tuning_trials")))


def training_curves_from(histories: DataFrame) -> DataFrame:
    """Per-epoch series of each run from its per-metric arrays; NaN becomes null."""
    h = histories.dropDuplicates(["run_id", "metric"]).withColumn("metric", run_source.canonical_metric(F.col("metric")))
    per_run = h.groupBy("run_id").agg(
        F.first("model").alias("model"),
        *[F.first(F.when(F.col("metric") == m, F.col("values")), ignorenulls=True).alias(m) for m in run_source.HISTORY_METRICS],
    )
    length = F.greatest(*[F.coalesce(F.size(m), F.lit(0)) for m in run_source.HISTORY_METRICS])
    clean_val = F.filter(F.col("val_auc"), lambda v: v.isNotNull() & ~F.isnan(v))
    best = F.array_position(F.col("val_auc"), F.array_max(clean_val)).cast("int")
    epochs = per_run.withColumn("best_epoch", F.when(F.size(clean_val) > 0, best)).select(
        "*", F.explode(F.sequence(F.lit(1), F.greatest(length, F.lit(1)))).alias("epoch")
    ).where(length > 0)

    def at(m: str) -> F.Column:
        v = F.try_element_at(F.col(m), F.col("epoch"))
        return F.when(~F.isnan(v), v).alias(m)

    return epochs.select("run_id", "model", F.col("epoch").cast("int"), *[at(m) for m in run_source.HISTORY_METRICS], "best_epoch")


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_curves_from(run_source.read_histories(spark, tables.table_path(data_dir, "training_histories")))


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.
TRIAL_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT study, trial, state, c, l1_ratio, auc FROM tuning_trials WHERE state = 'COMPLETE' AND auc IS NOT NULL),
b AS (SELECT study, arg_min(trial, (-auc, trial)) AS best FROM t GROUP BY study)
SELECT study, trial, c, l1_ratio, auc,
       max(auc) OVER (PARTITION BY study ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
       trial = best AS is_best
FROM t JOIN b USING (study)"""

LEADERBOARD_SQL = """
WITH r AS (SELECT * FROM run_results QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY finished_at) = 1),
k AS (
  SELECT run_id, 'default' AS kind, model, metrics_default AS m FROM r
  UNION ALL SELECT run_id, 'optimal', model, metrics_optimal FROM r
),
f AS (SELECT run_id, kind, model, m.threshold, m.accuracy, m.sensitivity, m.specificity, m.precision, m.npv, m.f1, m.roc_auc,
             m.tn, m.fp, m.fn, m.tp FROM k),
top AS (SELECT kind, arg_max(run_id, (roc_auc, -run_id)) AS top_auc_run, arg_max(run_id, (sensitivity, -run_id)) AS top_sensitivity_run
        FROM f GROUP BY kind)
SELECT f.*,
  coalesce(roc_auc = max(roc_auc) OVER (PARTITION BY kind), false) AS best_auc,
  coalesce(sensitivity = max(sensitivity) OVER (PARTITION BY kind), false) AS best_sensitivity,
  coalesce(specificity = max(specificity) OVER (PARTITION BY kind), false) AS best_specificity,
  coalesce(f1 = max(f1) OVER (PARTITION BY kind), false) AS best_f1,
  top_auc_run, top_sensitivity_run
FROM f JOIN top USING (kind)"""
