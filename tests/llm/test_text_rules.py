"""Counts against plain loops, and the language model against its definition."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortlens.llm import text_rules as tr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple:
    w = WORD.findall(text)
    windows = Counter(zip(w, w[1:], w[2:], strict=False))
    covered = {k + d for k in range(len(w) - 2) if windows[w[k], w[k + 1], w[k + 2]] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def pack(chars: str) -> int:
    return sum(ord(c) << tr.BITS * k for k, c in enumerate(reversed(chars)))


def test_counts_equal_plain_loops():
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b", "é", "#", " ", "\n", "\t", "\u00a0", "\u2028", "\x1c", "|"], [6, 3, 1, 1, 8, 2, 1, 1, 1, 1, 1], k=rng.randint(0, 200))) for _ in range(300)]
    texts += ["", "a", "a a", "a a a", "a a a a", "x\n\nx\n \n ", "word " * 50_000]
    got = tr.text_counts([*texts, None])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(int(got[n][i]) for n in names) for i in range(len(texts) + 1)] == [plain_counts(t) for t in [*texts, ""]]


def test_model_probabilities_sum_to_one(documents, vocabulary):
    text = " ".join(random.Random(1).choices([*vocabulary, "Ünï", "слово", "漢字", "\U0001f600"], k=3000))
    model = [{(r.before, r.last): r for r in t.collect()} for t in tr.fit_kneser_ney(tr.count_runs(documents([text])))]
    alphabet = sorted(set(text))
    assert [chr(last) for _, last in sorted(model[0])] == alphabet
    padded = "   " + text
    assert {k: r.n for k, r in model[-1].items()} == Counter((pack(padded[i : i + 3]), ord(padded[i + 3])) for i in range(len(text)))
    backoff = [{before: r.backoff for (before, _), r in t.items()} for t in model]

    def prob(before: str, last: str) -> float:
        n, key = len(before), (pack(before), ord(last))
        if key in model[n]:
            return model[n][key].prob
        return backoff[n].get(key[0], 1.0) * (prob(before[1:], last) if n else 1 / len(alphabet))

    for context in [*(padded[i : i + 3] for i in range(20)), "漢漢字", "ÜÜÜ"]:
        assert abs(sum(prob(context, c) for c in alphabet) - 1) < 1e-9


def test_characters_of_one_kind_are_told_apart(documents, vocabulary):
    rng = random.Random(3)
    prose = [" ".join(rng.choices(vocabulary, k=300)).upper() for _ in range(154)]
    # Made-up noise: words of the same lengths in random capitals.
    noise = ["".join(c if c == " " else rng.choice("BCDFGHJKPQ") for c in t) for t in prose[150:]]
    got = {r.doc_id: r.log_perplexity for r in tr.apply_text_rules(documents(prose[:150] + noise)).collect()}
    assert max(got[i] for i in range(150)) < min(got[i] for i in range(150, 154))


def test_rare_runs_count_in_full(documents, vocabulary, monkeypatch):
    rng = random.Random(4)
    docs = documents([*(" ".join(rng.choices(vocabulary, k=80)) for _ in range(20)), "", None, "漢字" * 40 + " ж"])
    want = {r.doc_id: r for r in tr.apply_text_rules(docs).collect()}
    for size in (0, 300):
        monkeypatch.setattr(tr, "LOCAL_RUNS", size)
        for r in tr.apply_text_rules(docs).collect():
            same = want[r.doc_id]
            assert (r.kept, r.log_perplexity is None) == (same.kept, same.log_perplexity is None)
            assert (r.log_perplexity or 0.0) == pytest.approx(same.log_perplexity or 0.0, rel=1e-9)


def test_verdicts(documents, vocabulary):
    rng = random.Random(2)
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 400))) for _ in range(150)]
    noise = ["".join(rng.choices("xqzjk$%& ", k=900)) for _ in range(4)]
    odd = [None, "", "too short", "same words again " * 60]
    rows = [*((t, "en") for t in prose), *((t, "en") for t in noise), *((t, None) for t in odd)]
    got = {r.doc_id: r for r in tr.apply_text_rules(documents(rows).withColumnRenamed("source", "kept")).collect()}
    assert sum(got[i].kept for i in range(150)) >= 147
    assert not any(got[i].kept for i in range(150, 158))
    assert [got[i].base_failed for i in range(154, 158)] == [True] * 4
    assert tr.apply_text_rules(documents(["x"]).limit(0)).count() == 0
