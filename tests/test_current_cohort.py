"""The current cohort that the cleaning job and its reports read."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.plans import cleaning
from cohortlens.sources.patients import canonical


def test_spellings_are_found_between_any_white_space(spark):
    # Made-up spellings.
    values = [("  formerly SMOKED\t\r\n", "formerly smoked"), ("\x0b\fsmokes", "smokes"), ("formerly  smoked", None), (" ", None)]
    df = spark.createDataFrame(values, "text string, expected string").withColumn("got", canonical(F.col("text"), ("smokes", "formerly smoked")))
    assert df.where(~F.col("got").eqNullSafe(F.col("expected"))).count() == 0


def test_cleaning_reads_the_current_cohort_once(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(cleaning.tables, "cohort", lambda spark, data_dir: calls.append(data_dir) or spark.range(1))
    assert cleaning.current_cohort(spark, "/made/up").count() == cleaning.current_cohort(spark, "/made/up/").count() == 1
    assert len(calls) == 1
