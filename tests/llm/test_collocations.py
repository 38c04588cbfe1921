"""Phrases against plain counting in Python.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cohortlens.llm import collocations as co

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows: list[tuple]) -> dict[str, Counter]:
    out = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            out[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return out


def plain_collocations(rows: list[tuple], top: int) -> set[tuple]:
    out = set()
    for lang, f in plain_counts(rows).items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = {p for q, b in often.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if 100 * b >= 80 * f[p := q[i : i + n]]}
        found = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out |= {(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def made_up_rows(vocabulary: list[str], n: int) -> list[tuple]:
    rng = random.Random(9)
    few = [*vocabulary[:25], "É", "über", "a\x00b", "\x1cx"]
    fixed = [" ".join(rng.choices(few, k=rng.randint(2, 7))) for _ in range(12)]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ", " "]
    return [("".join(rng.choice([rng.choice(few), rng.choice(few).title(), rng.choice(fixed)]) + rng.choice(gaps) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(n)]


def test_collocations_equal_plain_counting(documents, vocabulary, monkeypatch):
    rows = [*made_up_rows(vocabulary, 500), (None, "en"), ("", "de"), ("again " * 5000, "fr")]
    docs = documents(rows).withColumnRenamed("source", "phrase").repartition(3)
    monkeypatch.setattr(co, "RANGE_WORDS", 5000)
    for size in (300, co.SHARD_BYTES):  # many shards, texts cut inside; and few
        found = co.collocations(*co.frequent_phrases(co.index_documents(docs, shard_bytes=size)), top=40)
        assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 40)
    assert co.collocations(*co.frequent_phrases(co.index_documents(docs.limit(0)))).count() == 0


def test_index_counts_every_phrase_of_a_shard(vocabulary):
    text = " ".join(t for t, _ in made_up_rows(vocabulary, 60))
    words, before = co.index_shard(text.encode().translate(co.FOLD))
    names, known = ["", *(w.decode() for w in words)], np.arange(len(words) + 1, dtype=np.uint64)
    got = {tuple(names[i] for i in ids): n for size in (1, 2, 3, 4) for ids, n in zip(*(x.T for x in co.phrases(before, known, size, 1, None)), strict=True)}
    assert got == plain_counts([(text, "en")])["en"]


def test_filter_passes_every_key(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    bits = co.build_filter(spark.createDataFrame([(int(k),) for k in keys], "key long"))
    assert co.passes(bits, keys.view(np.uint64)).all()
    assert co.passes(bits, np.arange(10_000, dtype=np.uint64) * np.uint64(7)).mean() < 0.1
