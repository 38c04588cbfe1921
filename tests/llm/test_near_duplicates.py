"""Near-duplicate classes against exact similarities of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cohortlens.llm import near_duplicates as nd
from cohortlens.llm.components import components


def similarity(a: str, b: str) -> float:
    def bag(text: str) -> Counter:
        w = re.findall(r"\w+", text.lower())
        return Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4)))

    x, y = bag(a), bag(b)
    shared = (x & y).total()
    return shared / (x.total() + y.total() - shared)


def edited(text: str, changes: int, rng: random.Random, vocabulary: list[str]) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return " ".join(words)


def test_signatures_estimate_weighted_jaccard_without_bias():
    rng = np.random.default_rng(1)
    z = []
    for _ in range(120):
        n = int(rng.integers(2, 60))
        items = rng.integers(1, 2**63, n).astype(np.uint64)
        a = rng.integers(0, 9, n)
        b = np.where(rng.random(n) < 0.6, a, rng.integers(0, 9, n))
        a[0] = b[0] = 3
        rows = [(items[x > 0], np.full((x > 0).sum(), i), x[x > 0]) for i, x in enumerate((a, b))]
        s = nd.bag_minhash(*(np.concatenate(c) for c in zip(*rows, strict=True)), 2, 512)
        j = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        z.append(((s[0] == s[1]).mean() - j) / np.sqrt(max(j * (1 - j), 1e-3) / 512))
    assert abs(np.mean(z)) < 0.35
    assert 0.7 < np.std(z) < 1.3


def test_classes_equal_components_of_exact_links(documents, vocabulary):
    rng = random.Random(3)
    texts = []
    for size in (1, 2, 3, 6, 120):  # the last group is dealt into several hands
        base = " ".join(rng.choices(vocabulary, k=150))
        texts += [base, *(edited(base, rng.randint(0, 6), rng, vocabulary) for _ in range(size))]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(60)]
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(documents(texts)).collect()}
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            if similarity(a, texts[j]) >= nd.SIMILARITY:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    want = {i: root(i) for i in range(len(texts))}
    assert sum(got[i] != want[i] for i in want) <= 1  # the search is randomised: one pair in ten thousand may be missed


def test_no_link_is_lost_in_buckets_larger_than_a_hand(documents, vocabulary, monkeypatch):
    monkeypatch.setattr(nd, "HAND", 4)  # one deal of such small hands leaves classes apart
    rng = random.Random(5)
    texts = []
    for _ in range(3):
        text = " ".join(rng.choices(vocabulary, k=200))
        for _ in range(40):  # each text resembles its neighbours in the chain, not the far end
            texts.append(text)
            text = edited(text, 1, rng, vocabulary)
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(documents(texts)).collect()}
    assert got == {i: i // 40 * 40 for i in range(len(texts))}


def test_links_join_the_same_classes_as_all_pairs(spark, monkeypatch):
    """Random multisets around the threshold, in two buckets with some classes already joined."""
    monkeypatch.setattr(nd, "HAND", 7)
    rng = np.random.default_rng(4)
    base = np.arange(1, 41, dtype=np.uint64)
    bags = {}
    for i in range(60):
        own = rng.choice(40, rng.integers(0, 7), replace=False)
        bag = base + np.uint64(1000 * (i % 3))
        bag[own] = rng.integers(10_000, 2**62, len(own))
        bags[i] = np.sort(bag)
    classes = {i: i % 3 if i < 20 else i for i in bags}
    shared = [(key, i, 40, 60 if key == 1 else 30) for key in (1, 2) for i in bags if key == 1 or i % 2]
    links = nd.links_between_classes(
        spark.createDataFrame(shared, "key long, id long, size long, n long"),
        spark.createDataFrame([(i, bytearray(b.tobytes())) for i, b in bags.items()], "id long, bag binary"),
        spark.createDataFrame(list(classes.items()), "id long, component long"),
    ).collect()

    def joined(pairs: list[tuple[int, int]]) -> list[int]:
        of = [classes[i] for i in bags]
        for a, b in pairs:
            low, high = sorted((of[a], of[b]))
            of = [low if c == high else c for c in of]
        return of

    def alike(a: int, b: int) -> bool:
        both = len(np.intersect1d(bags[a], bags[b]))
        return both >= nd.SIMILARITY * (80 - both)

    want = joined([(a, b) for a in bags for b in range(a) if alike(a, b)])
    assert 3 < len(set(want)) < 40
    assert joined([(r.a, r.b) for r in links]) == want
    assert all(alike(r.a, r.b) for r in links)


def test_odd_texts(documents, spark):
    long = "alpha beta gamma delta epsilon zeta " * 20_000
    docs = documents(["One two three.", "one TWO three", None, None, "", "", "!!!", long, long + "eta", "solo"]).withColumnRenamed("source", "id")
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(docs.union(docs.where("doc_id = 9"))).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert nd.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark, vocabulary):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choices(vocabulary, k=60)) for _ in range(4))
    rows = [(5, a)] * 6 + [(3, b), (4, b), (4, b), (None, b), (None, c), (None, c), (7, d), (7, "another text under the same id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = Counter((r.doc_id, r.text) for r in nd.keep_one_of_each(docs).collect())
    assert got == Counter([(5, a), (3, b), (None, c), (7, d), (7, "another text under the same id"), (None, None)])


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 103), (103, 101), (200, 200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}
