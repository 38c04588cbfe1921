"""Do two models rank the same patients equally well?  DeLong's test for paired AUCs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_by_size
from cohortlens.functions.ranking import running_totals
from cohortlens.functions.stats import normal_two_sided_p
from cohortlens.storage import materialize, small_side

PAIR = ("model_a", "model_b")
#: A variance under this is rounding error: placements lie between 0 and 1.
LEAST_VARIANCE = 1e-28


def _pairs(items: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """``pair(x, y)`` for every two items of a sorted array, x first."""
    return F.flatten(F.transform(items, lambda x, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda y: pair(x, y))))


def placements(rows: DataFrame, score: str, out: str) -> DataFrame:
    """Add to each patient of a pair the share of the other outcome's patients that the score puts on the right side.

    That is, non-events with a lower score for an event, events with a higher one for a non-event; equal scores count half.
    """
    counts = rows.groupBy(*PAIR, score).agg(F.count_if(F.col("label") == 0).alias("c0"), F.count_if(F.col("label") == 1).alias("c1"))
    counts = running_totals(materialize(counts), PAIR, [score], {"below0": "c0", "below1": "c1"})
    totals = counts.groupBy(*PAIR).agg(F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    shares = counts.join(small_side(totals), list(PAIR)).select(
        *PAIR, score, (F.col("c0") + F.col("c1")).alias("size"),
        F.try_divide(F.col("below0") - F.col("c0") / 2, F.col("n0")).alias("of_event"),
        F.try_divide(F.col("n1") - F.col("below1") + F.col("c1") / 2, F.col("n1")).alias("of_other"),
    )
    placed = join_by_size(rows, materialize(shares), [*PAIR, score], "size")
    return placed.withColumn(out, F.when(F.col("label") == 1, F.col("of_event")).otherwise(F.col("of_other"))).drop("of_event", "of_other")


def compare_auc(scored: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """One row per pair of models over the patients both have scored: both AUCs and the test of their difference.

    ``scored`` has ``model``, ``label`` and ``score``, one row per model and patient.  AUCs are null where an outcome
    is absent; the test is null with under two patients of an outcome or no variance.
    """
    given = F.sort_array(F.collect_list(F.struct("model", "score")))  # at most one per model
    both = _pairs(F.col("given"), lambda x, y: F.struct(x["model"].alias("model_a"), y["model"].alias("model_b"), x["score"].alias("score_a"), y["score"].alias("score_b")))
    rows = scored.where("score is not null").groupBy(id_col).agg(F.max("label").alias("label"), given.alias("given")).select("label", F.inline(both))
    rows = materialize(rows)
    placed = placements(placements(rows, "score_a", "a"), "score_b", "b").withColumn("d", F.col("a") - F.col("b"))
    event, other = F.col("label") == 1, F.col("label") == 0
    stats = placed.groupBy(*PAIR).agg(
        F.count_if(other).alias("n0"), F.count_if(event).alias("n1"), F.avg(F.when(event, F.col("a"))).alias("auc_a"), F.avg(F.when(event, F.col("b"))).alias("auc_b"),
        (F.var_samp(F.when(event, F.col("d"))) / F.count_if(event) + F.var_samp(F.when(other, F.col("d"))) / F.count_if(other)).alias("variance"),
    )
    models = scored.agg(F.sort_array(F.collect_set("model")).alias("models"))
    every = models.select(F.inline(_pairs(F.col("models"), lambda x, y: F.struct(x.alias("model_a"), y.alias("model_b")))))
    tested = (F.col("n0") > 1) & (F.col("n1") > 1) & (F.col("variance") > LEAST_VARIANCE)
    out = every.join(stats, list(PAIR), "left").fillna(0, ["n0", "n1"])
    out = out.withColumn("z_stat", F.when(tested, (F.col("auc_a") - F.col("auc_b")) / F.sqrt("variance")))
    return out.select(*PAIR, "n0", "n1", "auc_a", "auc_b", "z_stat", normal_two_sided_p(F.col("z_stat")).alias("p_value"))
