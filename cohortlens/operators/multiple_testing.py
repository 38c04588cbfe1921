"""Corrections for many tests at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_by_size
from cohortlens.functions.ranking import running_minima, running_totals
from cohortlens.storage import materialize


def adjust_p_values(tests: DataFrame, p_col: str = "p_value") -> DataFrame:
    """Add ``p_bonferroni`` and the false-discovery value ``q_value`` (Benjamini and Hochberg) over all tests.

    Equal p-values get equal q-values.  Tests without a p-value are left out.  The work runs on the different
    p-values, in buckets, so no task sorts them all.
    """
    tests = materialize(tests.where(F.col(p_col).isNotNull()))
    m = tests.count()
    counts = tests.groupBy(p_col).agg(F.count("*").alias("size"))
    ranked = materialize(running_totals(counts, [], [p_col], {"at_most": "size"}))
    share = F.least(F.lit(1.0), F.lit(float(m)) * F.col(p_col) / F.col("at_most"))
    falling = ranked.select(p_col, "size", share.alias("share"), (-F.col(p_col)).alias("falling"))
    q = running_minima(falling, [], ["falling"], {"q_value": "share"}).select(p_col, "size", "q_value")
    return join_by_size(tests, materialize(q), [p_col], "size").withColumn("p_bonferroni", F.least(F.lit(1.0), F.lit(float(m)) * F.col(p_col)))
