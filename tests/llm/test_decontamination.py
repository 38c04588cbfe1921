"""Benchmark passages in documents, with and without edits, against the plain edit distance."""

from __future__ import annotations

import random

import numpy as np

from cohortlens.llm import decontamination as dc


def distance(item: list[int], text: list[int]) -> int:
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, row = row, [i] + [0] * len(text)
        for j, y in enumerate(text, 1):
            row[j] = min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1)
    return min(row)


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(2)
    for _ in range(40):
        item, text = ([rng.randint(1, 5) for _ in range(rng.randint(4, 15))] for _ in range(2))
        got = dc.edits_to_best_stretch(np.array([item], np.uint64), np.array([len(item)]), np.array([text + [0, 0]], np.uint64))
        assert got[0] == distance(item, text)


def test_edited_passages_are_found(spark, documents, vocabulary):
    rng = random.Random(4)
    items = [rng.choices(vocabulary, k=rng.randint(8, 60)) for _ in range(50)]
    texts, want = [], set()
    for i in range(400):
        k = rng.randrange(len(items))
        passage = list(items[k])
        for _ in range(rng.randint(0, int(dc.MAX_EDITS * len(passage)))):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=1)
        texts.append(" ".join([*rng.choices(vocabulary, k=40), *passage, *rng.choices(vocabulary, k=40)]))
        want.add((i, k))
    texts += [" ".join(rng.choices(vocabulary, k=300)) for _ in range(200)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in dc.contaminated(documents(texts), benchmark).collect()}
    assert got <= want
    assert len(got) >= 0.99 * len(want)


def test_odd_rows_and_several_passes(spark, documents, monkeypatch):
    item = "the quick brown fox jumps over the lazy dog again"
    rows = [("a", item), ("b", item.upper()), ("c", None), ("d", ""), ("e", "the fox")]
    docs = documents([None, "", "the fox", f"So, {item}!", item, item + " word" * 50_000]).withColumnRenamed("source", "item")
    for chars in (dc.PASS_CHARS, 40):
        monkeypatch.setattr(dc, "PASS_CHARS", chars)
        got = dc.contaminated(docs, spark.createDataFrame(rows, "name string, text string"), item_col="name").collect()
        assert {(r.doc_id, r.name, r.edits) for r in got} == {(i, k, 0) for i in (3, 4, 5) for k in "ab"}
    assert dc.contaminated(docs, spark.createDataFrame([], "name string, text string"), item_col="name").count() == 0
    assert dc.contaminated(docs.limit(0), spark.createDataFrame(rows, "name string, text string"), item_col="name").count() == 0
