"""The corpus pipeline on a small made-up corpus: clean documents stay, each kind of bad one goes."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_and_decisions(spark, documents, vocabulary, tmp_path):
    rng = random.Random(9)
    clean = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(200)]
    junk = [" ".join(w + "$$$" for w in rng.choices(vocabulary, k=120)) for _ in range(60)]
    item = " ".join(rng.choices(vocabulary, k=30))
    rest = [clean[0] + " end", clean[1] + " " + item, "12 34 " * 30, None]
    docs = documents(clean + junk + rest)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(260) if i % 2], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns, name
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(kept & set(range(200))) >= 198
    assert not kept & {*range(200, 264)} - {261}
    assert 261 not in kept
