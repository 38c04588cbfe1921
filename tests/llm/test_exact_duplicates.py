"""Exact duplicates against plain grouping of the normalised texts.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from cohortlens.llm import exact_duplicates as ed

SCHEMA = "doc_id long, text string, id string, digest long, group_size string"


def plain(rows: list[tuple]) -> set[tuple]:
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    out = set()
    for text, keys in groups.items():
        keep = min((k for k in keys if k is not None), default=None)
        out |= {(k, keep, len(keys), k == keep, hashlib.sha256(text.encode()).hexdigest()) for k in keys}
    return out


def found(spark, rows: list[tuple], **options) -> list[tuple]:
    docs = spark.createDataFrame([(*r, "x", 0, "y") for r in rows], SCHEMA).repartition(5)
    return [tuple(r) for r in ed.exact_duplicates(docs, **options).collect()]


def test_groups_equal_plain_grouping(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab  é", k=rng.randint(0, 3))) for _ in range(60)]
    texts += [t + rng.choice([" ", "\n", "\t \r", "\x0b\x0c", "\x1c"]) + "end" for t in texts] + ["hot text"] * 200 + [None, "", " ", "\n\n", "word " * 100_000, "word  " * 100_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = found(spark, rows)
    assert len(got) == len(rows)
    assert set(got) == plain(rows)


def test_buckets_too_large_for_a_table_are_dealt_again(spark):
    rng = random.Random(6)
    rows = [(i, f"text {rng.randint(0, 400)} " * 20) for i in range(1500)] + [(5000 + i, "a long one " * 400) for i in range(50)]
    assert set(found(spark, rows, table_bytes=2000)) == plain(rows)


def test_a_full_table_is_handed_on_unsettled():
    entries = [("aaaa", 3, 1), ("bbbb", 1, 1), ("aaaa", 2, 4), ("cccc", None, 1), ("aaaa", 9, 1)]
    assert list(ed.merged(entries, 100)) == [({"aaaa": [2, 6], "bbbb": [1, 1], "cccc": [None, 1]}, True)]
    assert [(dict(t), whole) for t, whole in ed.merged(entries, 8)] == [({"aaaa": [2, 5], "bbbb": [1, 1]}, False), ({"cccc": [None, 1], "aaaa": [9, 1]}, False)]


def test_odd_rows(spark):
    rows = [(None, "a"), (None, "a"), (3, "a"), (3, "a"), (3, "b"), (None, "c"), (None, "c"), (7, None), (8, "")]
    got = found(spark, rows)
    assert sorted(got, key=str) == sorted(plain(rows), key=str)  # rows that repeat id and text are returned once
    assert found(spark, []) == []
