"""Splits, folds and class weights."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.functions.ranking import rank_by_hash
from cohortlens.operators.features import class_weights, stratified_folds, stratified_split


def _people(spark, n=4000):
    return spark.range(n).select("id", (F.col("id") % 10 == 0).cast("int").alias("y"))


def test_split_and_folds_spread_each_class_over_tasks(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        split = stratified_split(_people(spark), "id", "y")
        folds = stratified_folds(split, "id")
        for table in (split, folds):
            assert table.where("label = 0").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_rank_by_hash_equals_one_window(spark):
    df = _people(spark).withColumn("h", F.xxhash64(F.col("id") % 1500))  # hashes repeat
    ranked, sizes = rank_by_hash(df, "y", "h", "id")
    expected = F.row_number().over(Window.partitionBy("y").orderBy("h", "id"))
    assert sizes == {0: 3600, 1: 400}
    assert ranked.withColumn("expected", expected).where("rank <> expected").count() == 0


def test_class_weights_by_hand(spark):
    rows = class_weights(_people(spark, 100).select(F.col("y").alias("label"))).orderBy("label").collect()
    assert [tuple(r) for r in rows] == [(0, 90, 100 / 180, 9.0), (1, 10, 5.0, 9.0)]
