"""Languages of held-out texts, and run counts against plain loops."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from cohortlens.llm import languages as lg


def plain_runs(text: str) -> Counter:
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = [f"\x01{w}\x01" for w in words]
    out = Counter(c for w in words for c in w)
    for n in (2, 3):
        out.update(w[k : k + n] for w in padded for k in range(len(w) - n + 1))
    return out


def test_runs_equal_plain_loops():
    texts = ["The the, théâtre 12 a", "", None, "x", "  .y. ", "ab\ncd-ef", "Ωμέγα жук", "7 8"]
    group, run, count = lg.run_counts(texts, np.arange(len(texts)))
    got = [Counter() for _ in texts]
    for g, r, n in zip(group.tolist(), run.tolist(), count.tolist(), strict=True):
        got[g]["".join(chr(r >> s & 0x1FFFFF) for s in (42, 21, 0) if r >> s & 0x1FFFFF)] = n
    assert got == [plain_runs(t or "") for t in texts]


def test_held_out_texts(documents):
    rng = random.Random(7)
    parts = {"aa": ["ka", "mo", "ti", "ru", "en"], "bb": ["sch", "ung", "ei", "ver", "en"], "cc": ["ö", "yk", "sa", "lla", "mo"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(8, 120)))

    rows = [(text(lang), lang) for lang in parts for _ in range(60)]
    rng.shuffle(rows)
    docs = documents([*rows, (None, "aa"), ("", None), ("12 !?", "bb"), ("kamoti " * 60_000, None)]).withColumnRenamed("source", "lang_pred")
    profiles = lg.fit_profiles(docs.where("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in lg.identify_languages(docs, profiles).collect()}
    assert np.mean([got[i].lang_pred == lang for i, (_, lang) in enumerate(rows) if i % 3 == 0]) > 0.97
    assert [got[i].lang_pred for i in range(180, 184)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = lg.fit_profiles(docs.limit(0))
    assert {r.lang_pred for r in lg.identify_languages(docs, nothing).collect()} == {"und"}


def test_only_learned_languages_stay(documents):
    """The languages are made up and share most letters."""
    rng = random.Random(11)
    parts = {"aa": ["ka", "mo", "ti", "ru", "en", "los"], "bb": ["sch", "ung", "ei", "ver", "en", "tal"], "other": ["yk", "sul", "ota", "kri", "nem", "ehu"]}

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(words))

    learned = documents([(text(lang, rng.randint(60, 200)), lang) for lang in ("aa", "bb") for _ in range(300)])
    short = [text(lang, n) for lang in ("aa", "bb") for n in (4, 8, 15, 30) for _ in range(10)]
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=900)) for _ in range(20)]
    foreign = [text("other", rng.randint(60, 200)) for _ in range(40)]
    profiles = lg.fit_profiles(learned)
    assert np.mean(lg.nearest_languages(foreign, profiles)[1]) > 0.15  # some closeness comes from shared letters alone
    least = lg.least_closeness(learned, profiles)
    kept = {r.doc_id for r in lg.keep_known_languages(documents(short + noise + foreign + ["12 !?", None]), profiles, least).collect()}
    assert kept <= set(range(len(short)))
    assert len(kept) >= len(short) - 1
    assert lg.keep_known_languages(learned, profiles, least).count() >= 598
