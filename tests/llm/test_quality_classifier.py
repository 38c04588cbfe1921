"""Held-out quality of the classifier on made-up prose and junk."""

from __future__ import annotations

import random

import numpy as np

from cohortlens.llm import quality_classifier as qc


def test_held_out_rows_are_ranked_and_calibrated(spark, documents, vocabulary):
    rng = random.Random(6)

    def text(good: bool) -> str:
        w = rng.choices(vocabulary, k=rng.randint(30, 200))
        kind = rng.randrange(3)
        return " ".join(w) if good else " ".join(x + rng.choice(["$$$", "%%%"]) for x in w) if kind == 0 else " | ".join(w) if kind == 1 else " ".join(x for x in w for _ in range(9))

    quality = [int(rng.random() < 0.7) for _ in range(900)]
    docs = documents([text(bool(q)) for q in quality]).withColumnRenamed("source", "score")
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality) if i % 3] + [(0, None), (10**9, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in qc.score_quality(docs, qc.fit_quality_model(docs, labels, rows=500)).collect()}
    held = [i for i in range(900) if i % 3 == 0]
    right = [got[i].predicted == quality[i] for i in held]
    assert np.mean(right) > 0.95
    loss = -np.mean([np.log(max(got[i].score if quality[i] else 1 - got[i].score, 1e-9)) for i in held])
    assert loss < 0.25


def test_odd_rows(spark, documents):
    docs = documents([None, "", "a", "word " * 100_000, "good text here"])
    for labels in ([], [(4, 1)], [(0, 0), (1, 1), (2, 0), (3, 1), (4, 1), (4, 1)]):
        model = qc.fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        rows = qc.score_quality(docs, model).collect()
        assert len(rows) == 5
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= qc.THRESHOLD) for r in rows)
    assert qc.score_quality(docs.limit(0), model).count() == 0
