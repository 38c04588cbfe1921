"""Category codes."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators.transforms import rounded_code


def test_rounded_code_rounds_half_up(spark):
    values = [(0.49999999999999994, 0), (0.5, 1), (1.4, 1), (2.0, 2), (2.5, 3), (None, None)]
    got = spark.createDataFrame(values, "code double, expected int").withColumn("got", rounded_code(F.col("code")))
    assert got.where(~F.col("got").eqNullSafe(F.col("expected"))).count() == 0
