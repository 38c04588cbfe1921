"""Streaming jobs equal their batch counterparts, and a restart on the same checkpoint changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import cohort, streams
from cohortlens.sources.scores import latest_scores, read_scores


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(r[i]) for i in key))


def test_stream_current_cohort_equals_batch_and_survives_restart(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="stream-test-")
    first = streams.stream_current_cohort(spark, data_dir, out_dir=out)
    batch = cohort.build_current_cohort(spark, data_dir).select(*first.columns)
    assert _rows(first, [0]) == _rows(batch, [0])
    again = streams.stream_current_cohort(spark, data_dir, out_dir=out)
    assert _rows(again, [0]) == _rows(first, [0])


def test_stream_latest_scores_equals_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = streams.stream_latest_scores(spark, data_dir, out_dir=tempfile.mkdtemp(prefix="stream-test-"))
    want = latest_scores(read_scores(spark, f"{data_dir}/risk_scores.parquet")).select(*got.columns)
    assert _rows(got, [0, 1]) == _rows(want, [0, 1])


def test_stream_over_part_files_with_late_and_repeated_versions(spark, data_root, tmp_path):
    source = spark.read.parquet(f"{data_root}/sf0.001/patients.parquet")
    table, out = f"{tmp_path}/patients.parquet", f"{tmp_path}/out"
    newest_first = source.where("record_id % 3 = 0").orderBy(F.desc("recorded_at"))
    newest_first.repartition(3).write.parquet(table)
    streams.stream_current_cohort(spark, str(tmp_path), out_dir=out)  # stops after the files that are there
    source.where("record_id % 3 > 0").union(source.limit(50)).repartition(4).write.mode("append").parquet(table)
    got = streams.stream_current_cohort(spark, str(tmp_path), out_dir=out)
    want = cohort.build_current_cohort(spark, str(tmp_path)).select(*got.columns)
    assert _rows(got, [0]) == _rows(want, [0])
