"""Token ids against a public encoder of the same vocabulary, and exact round trips."""

from __future__ import annotations

import os
import random
import time

import pytest
import tiktoken

from cohortlens.llm import byte_pairs as bp

FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def ranks(spark):
    return bp.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], FILE))


@pytest.fixture(scope="module")
def peer(ranks):
    return tiktoken.Encoding("peer", pat_str=bp.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})


def texts() -> list[str]:
    rng = random.Random(1)
    letters = "aabbe   eeth \n\n''s12..é中\U0001f600*=-ABст"
    made = ["".join(rng.choices(letters, k=rng.choice([3, 30, 300]))) for _ in range(1500)]
    return [*made, "", "a" * 5000, "ab" * 4000, " " * 7000 + "x", "=-" * 5000, "é" * 3000, "thethe" * 2000, "中文字符" * 1500, "it's We'll <|endoftext|>"]


def test_equal_ids(ranks, peer, monkeypatch):
    machine = bp.Transducer(ranks)
    assert [t for t in texts() if machine.encode(t) != peer.encode_ordinary(t)] == []
    monkeypatch.setattr(bp, "KEPT", 500)  # tables that are dropped and built anew change nothing
    machine = bp.Transducer(ranks)
    assert [t for t in texts() if machine.encode(t) != peer.encode_ordinary(t)] == []


def test_long_pieces_take_linear_time(ranks):
    machine = bp.Transducer(ranks)
    for unit in ("a", "the", "=-", "é"):
        start = time.process_time()
        machine.encode(unit * 20_000)
        short = time.process_time()
        machine.encode(unit * 200_000)
        assert time.process_time() - short < 40 * (short - start) + 0.5


def test_documents_round_trip(spark, documents, ranks, peer):
    given = [None, *texts()[-12:]]
    docs = documents(given).withColumnRenamed("source", "ids")
    rows = {r.doc_id: r for r in bp.decode_documents(bp.encode_documents(docs, ranks), ranks).collect()}
    assert [rows[i].text for i in range(len(given))] == [t or "" for t in given]
    assert [rows[i].ids for i in range(len(given))] == [peer.encode_ordinary(t or "") for t in given]
    assert {r.doc_id: (r.ids, r.text) for r in bp.round_trip(docs, ranks).collect()} == {i: (r.ids, r.text) for i, r in rows.items()}
    assert bp.decode_documents(bp.encode_documents(docs.limit(0), ranks), ranks).count() == 0


def test_decoding_broken_bytes(ranks):
    tokens = {i: t for t, i in ranks.items()}
    assert bp.decode(tokens, [ranks[b"\xe4"], ranks[b"\xb8"], ranks[b"\xad"]]) == "中"
    assert bp.decode(tokens, [ranks[b"\xe4"], ranks[b"a"]]) == "\ufffda"
