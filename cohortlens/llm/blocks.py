"""Vectorised text helpers for Arrow tasks: bounded blocks of whole texts, their words and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.storage import new_output_dir, write_and_reload

#: Characters handled at once; a longer text forms a block alone.
BLOCK_CHARS = 1_000_000
CODE_POINTS = 0x110000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so a lost executor repeats no earlier work."""
    return write_and_reload(df, new_output_dir(df.sparkSession, name))


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a column list such as ``"id long, text string"``."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_blocks(
    df: DataFrame, text_col: str, keep: list[str], schema: str, work: Callable[[list[str | None], dict], dict]
) -> DataFrame:
    """Run ``work(texts, kept columns as Arrow arrays) -> columns`` on bounded blocks of whole texts.

    The returned dict holds one list or array per column of ``schema``.
    """
    source = df.select(*(df[c].alias(f"c{i}") for i, c in enumerate(keep)), df[text_col].alias("text"))
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            for a, b in spans(texts):
                kept = {c: batch.column(i).slice(a, b - a) for i, c in enumerate(keep)}
                cols = work(texts[a:b], kept)
                yield pa.RecordBatch.from_arrays(
                    [x.cast(f.type) if isinstance(x := cols[f.name], pa.Array) else pa.array(x, f.type) for f in out],
                    schema=out,
                )

    return source.mapInArrow(run, schema)


def filter_blocks(df: DataFrame, text_col: str, keep: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for whose texts ``keep`` returns true; nothing is shuffled."""
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            if texts:
                yield batch.filter(pa.array(np.concatenate([keep(texts[a:b]) for a, b in spans(texts)])))

    return df.mapInArrow(run, df.schema)


def spans(texts: list[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` characters; every row is in exactly one."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix64): equal inputs give equal, evenly spread outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: its kind (0 space, 1 letter, mark or digit, 2 other) and a random value; by place in a word: a factor."""
    kind = np.zeros(CODE_POINTS, np.uint8)
    for c in range(0x32000):
        char = chr(c)
        kind[c] = 1 if char.isalnum() or char == "_" else 0 if char.isspace() or not char.isprintable() else 2
    values = mix(np.arange(1, CODE_POINTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    factors = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    return kind, values, factors


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def words(texts: list[str | None], symbols: bool = False, fold: bool = True, kind: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and each text's first word: text i has words[first[i]:first[i + 1]].

    A word is a run of letters and digits, without regard to case when ``fold``; with ``symbols``,
    runs of other visible characters count as words too.  ``kind`` replaces these rules: by code point,
    0 parts words and runs of an equal other number are words.
    """
    usual, values, factors = _tables()
    symbols, kind = symbols or kind is not None, usual if kind is None else kind
    parts = [(t.lower() if fold else t) if t else "" for t in texts]
    codes = code_points("\n".join(parts) + "\n")
    ends = np.cumsum(np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)))
    kinds = kind[codes]
    if not symbols:
        kinds = np.where(kinds == 1, kinds, 0).astype(np.uint8)
    new = np.empty(len(kinds), bool)
    new[0] = kinds[0] > 0
    new[1:] = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0)
    starts = np.flatnonzero(new)
    first = np.concatenate(([0], np.searchsorted(starts, ends)))
    if not len(starts):
        return np.zeros(0, np.uint64), first
    inside = np.flatnonzero(kinds)
    word = np.cumsum(new)[inside] - 1
    place = (inside - starts[word]) % len(factors)
    sums = np.add.reduceat(values[codes[inside]] * factors[place], np.searchsorted(inside, starts))
    return mix(sums), first


def shingles(words_: np.ndarray, first: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside each text, and the text each belongs to.

    A text with 1 to n - 1 words has one shingle: all its words.
    """
    count = np.diff(first)
    sizes = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = first[:-1][owner] + place
    out = np.zeros(len(owner), np.uint64)
    padded = np.concatenate((words_, np.zeros(n, np.uint64)))
    length = count[owner]
    for k in range(n):
        out = np.where(k < length, out * np.uint64(0x9E3779B97F4A7C15) + padded[at + k] + np.uint64(k + 1), out)
    return mix(out), owner
