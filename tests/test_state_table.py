"""The current-state table against a plain merge.  All records are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from cohortlens.plans import cohort, tables
from cohortlens.sources.state_table import StateTable

SCHEMA = T.StructType().add("id", "long").add("version", "long").add("value", "string")


def rows(df) -> dict:
    return {r.id: (r.version, r.value) for r in df.collect()}


def test_any_order_of_deliveries_gives_the_latest_versions(spark, tmp_path):
    rng = random.Random(2)
    table, want = StateTable(f"{tmp_path}/state", SCHEMA, ("id",), ("version",), buckets=8), {}
    assert rows(table.read(spark)) == {}
    for _ in range(4):
        delivery = [(i := rng.randint(0, 60), v := rng.randint(0, 9), f"{i}-{v}") for _ in range(80)]
        for i, v, value in delivery:
            want[i] = max(want.get(i, (-1, "")), (v, value))
        table.update(spark.createDataFrame(delivery, SCHEMA))
        assert rows(table.read(spark)) == want
        assert table.update(spark.createDataFrame(delivery, SCHEMA)) == 0  # a rerun writes nothing


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = StateTable(f"{tmp_path}/state", SCHEMA, ("id",), ("version",), buckets=8)
    assert table.update(spark.createDataFrame([(i, 5, "a") for i in range(200)], SCHEMA)) == 8
    before = set(table.read(spark).inputFiles())
    assert table.update(spark.createDataFrame([(7, 4, "older"), (8, 5, "same version")], SCHEMA)) == 0
    assert table.update(spark.createDataFrame([(7, 6, "newer"), (8, 1, "older")], SCHEMA)) == 1
    assert len(before & set(table.read(spark).inputFiles())) == 7
    assert rows(table.read(spark)) == {i: (6, "newer") if i == 7 else (5, "a") for i in range(200)}


def test_an_update_that_never_finished_is_not_seen(spark, tmp_path):
    table = StateTable(f"{tmp_path}/state", SCHEMA, ("id",), ("version",), buckets=2)
    table.update(spark.createDataFrame([(1, 1, "a")], SCHEMA))
    spark.createDataFrame([(1, 9, "half", 0)], "id long, version long, value string, bucket int").write.partitionBy("bucket").parquet(f"{tmp_path}/state/data/cut-off")
    assert rows(table.read(spark)) == {1: (1, "a")}


def test_jobs_read_the_stored_cohort(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    want = tables.cohort(spark, data_dir)
    got = cohort.build_current_cohort(spark, data_dir, f"{tmp_path}/state")
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    overview = cohort.cohort_overview(spark, data_dir).collect()
    spark.conf.set(tables.STATE_CONF, f"{tmp_path}/state")
    try:
        assert cohort.cohort_overview(spark, "no-such-folder").collect() == overview
    finally:
        spark.conf.unset(tables.STATE_CONF)
