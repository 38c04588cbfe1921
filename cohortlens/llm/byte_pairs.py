"""Byte-level BPE as a finite-state transducer, and the way back from ids to text.

Merging by rank gives a text one encoding: the only sequence of tokens in which every two neighbours stay
as they are when merged.  The transducer's state is the last token.  It looks ahead as far as one token may
reach, gives out the longest token there that fits its state, and moves on to that.  Transitions are worked
out when a text first needs them and kept.  Where no token fits, it takes its last step back.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import map_blocks
from cohortlens.plans.tables import table

#: How texts are split before merging; merges never cross a split.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Entries after which a worker's table of encoded pieces, or of transitions, is set aside for a new one.
#: Pieces that turn up again are taken over from the last table, so frequent ones stay known.
KEPT = 150_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file with lines of base64 token and rank, from a local or shared path."""
    if os.path.exists(path):
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    else:
        lines = [r[0] for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class Transducer:
    """Encodes bytes by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        size = max(self.tokens) + 1
        # The tokens whose join makes each token, and the longest token that it begins with.
        self.first, self.second, self.shorter = [0] * size, [-1] * size, [-1] * size
        self.child: dict[int, int] = {}  # a trie over the tokens: the node after a node and a byte
        self.token_at = [-1]
        for token, data in sorted(self.tokens.items(), key=lambda x: len(x[1])):
            self.first[token], self.second[token] = self._halves(token)
            node = 0
            for byte in data:
                if self.token_at[node] >= 0:
                    self.shorter[token] = self.token_at[node]
                node = self.child.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = token
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.last_pieces: dict[str, tuple[int, ...]] = {}
        self.moves: dict[int, int] = {}

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose join makes this one; (0, -1) for a single byte, (-1, -1) for a token that merging never makes."""
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, at = min([(self.ranks.get(x + y, token), i) for i, (x, y) in enumerate(zip(parts, parts[1:], strict=False))])
            if rank >= token:
                return -1, -1
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else (0, -1)

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves two tokens side by side (-1: nothing before).

        Both tokens are taken apart again, the later join first, down to single bytes.  The parts that meet
        at the border lay side by side at that time, so they must not form a token that ranks before the
        join that was made instead; of equal ranks, the left one is joined first.
        """
        first, second = self.first, self.second
        if first[right] < 0:
            return False
        if left < 0:
            return True
        ranks, tokens, before = self.ranks, self.tokens, 1 << 60
        while True:
            pair = tokens[left] + tokens[right]
            if pair in ranks and ranks[pair] < before:
                return False
            if second[left] >= 0 and (left > right or second[right] < 0):
                before, left = left, second[left]
            elif second[right] >= 0:
                before, right = right + 1, first[right]
            else:
                return True

    def _longest(self, data: bytes, at: int) -> int:
        """The longest token that begins at a place."""
        node, token, child, token_at = 0, -1, self.child, self.token_at
        for byte in data[at : at + 256]:
            key = node << 8 | byte
            if key not in child:
                break
            node = child[key]
            if token_at[node] >= 0:
                token = token_at[node]
        return token

    def _next(self, before: int, token: int) -> int:
        """The longest token among this one and its beginnings that fits after the token before, else -1."""
        key = before + 1 << 24 | token + 1
        moves = self.moves
        if key in moves:
            return moves[key]
        if len(moves) >= 2 * KEPT:
            moves.clear()
        while token >= 0 and not self._fit(before, token):
            token = self.shorter[token]
        moves[key] = token
        return token

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one piece, in time linear in its length: a place from which there is no way on is never tried twice."""
        out: list[int] = []
        at, before, size, tokens, dead = 0, -1, len(data), self.tokens, set()
        ahead = self._longest(data, 0)
        while at < size:
            token = self._next(before, ahead)
            while dead and token >= 0 and at + len(tokens[token]) in dead:
                token = self._next(before, self.shorter[token])
            if token >= 0:
                out.append(token)
                before = token
                at += len(tokens[token])
                ahead = self._longest(data, at)
            else:
                dead.add(at)
                last = out.pop()
                at -= len(tokens[last])
                before = out[-1] if out else -1
                ahead = self.shorter[last]
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        found = PATTERN.findall(text)
        coded = [*map(self.pieces.get, found)]
        for i in [i for i, ids in enumerate(coded) if ids is None]:
            coded[i] = self._encode_new(found[i])
        return [*chain.from_iterable(coded)]

    def _encode_new(self, piece: str) -> tuple[int, ...]:
        if (ids := self.pieces.get(piece)) is None:
            if (ids := self.last_pieces.get(piece)) is None:
                data = piece.encode()
                whole = self.ranks.get(data)  # a piece that is a token is never merged from parts
                ids = (whole,) if whole is not None else tuple(self.encode_piece(data))
            if len(piece) < 64:
                if len(self.pieces) >= KEPT:
                    self.last_pieces, self.pieces = self.pieces, {}
                self.pieces[piece] = ids
        return ids


def decode(tokens: dict[int, bytes], ids: list[int]) -> str:
    """The text of a list of ids, decoded piece by piece: a character may be spread over several tokens."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [machine.decode(b"".join(map(tokens.__getitem__, ids[a : a + 4096]))) for a in range(0, len(ids), 4096)]
    return "".join([*parts, machine.decode(b"", final=True)])


_transducers: dict[int, Transducer] = {}


def transducer(ranks: dict[bytes, int]) -> Transducer:
    """The worker process's transducer for these ranks; it outlives a task, and so do the tables it has built."""
    if id(ranks) not in _transducers:
        _transducers.clear()
        _transducers[id(ranks)] = Transducer(ranks)
    return _transducers[id(ranks)]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``ids``): the token ids of each whole text; null counts as empty and gives an empty array."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(texts: list[str | None], kept: dict) -> dict:
        machine = transducer(shared.value)
        return {id_col: kept[id_col], "ids": [machine.encode(t or "") for t in texts]}

    return map_blocks(docs, text_col, [id_col], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, ids array<int>", work)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The table with a ``text`` column decoded from its column ``ids``; bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: t for t, i in ranks.items()})
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, edges = batch.column(at).flatten().to_numpy(), np.concatenate(([0], np.cumsum(batch.column(at).value_lengths().to_numpy())))
            texts = pa.array([decode(shared.value, ids[a:b].tolist()) for a, b in zip(edges, edges[1:], strict=False)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, text string")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``ids``, ``text``): encode each whole text and decode its ids again, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(texts: list[str | None], kept: dict) -> dict:
        machine = transducer(shared.value)
        ids = [machine.encode(t or "") for t in texts]
        return {id_col: kept[id_col], "ids": ids, "text": [decode(machine.tokens, i) for i in ids]}

    return map_blocks(docs, text_col, [id_col], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, ids array<int>, text string", work)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give the token count and digests of ids and decoded text."""
    ranks = read_ranks(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = round_trip(table(spark, data_dir, "documents"), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
