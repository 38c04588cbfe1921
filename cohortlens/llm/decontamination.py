"""Benchmark passages inside documents, found by edit distance.

Words are the symbols.  Every stretch of a document that shares a short run of words with a benchmark
item, at the place where the item has it, opens an item-sized window.  A random walk (the CGK embedding)
copies the symbols of window and item into longer strings, so that few edits leave few differing places
between them; windows whose copies agree on a random sample of places, in any of many repetitions, are
verified by their exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import filter_blocks, map_blocks, mix, words
from cohortlens.plans.tables import table

#: A passage counts when at most this share of the item's words is inserted, deleted or replaced.
MAX_EDITS = 0.2
#: Shorter items turn up by chance and are no evidence.
MIN_WORDS = 8
#: Independent walks, samples taken of each, places in a sample.
WALKS, SAMPLES, PLACES = 12, 6, 3
#: Benchmark characters that one pass over the documents carries along.
PASS_CHARS = 20_000_000
RUN = 3


@dataclass(frozen=True)
class Items:
    """Benchmark items of one pass, ready for lookup."""

    ids: list
    words: np.ndarray  # items x longest item, 0 beyond the end
    length: np.ndarray
    runs: np.ndarray  # sorted hashes of runs of words
    run_item: np.ndarray
    run_place: np.ndarray
    filter: np.ndarray  # by the first bits of a hash: whether some run has them
    sampled: np.ndarray  # items x walks x samples: hash of the sampled places of the item's embedding


def _run_hashes(w: np.ndarray) -> np.ndarray:
    """Hash of the run of three words that starts at each word but the last two."""
    out = w[: max(len(w) - RUN + 1, 0)]
    for k in range(1, RUN):
        out = out * np.uint64(0x9E3779B97F4A7C15) + w[k : len(w) - RUN + 1 + k]
    return mix(out)


def _embedded_samples(rows: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of the sampled places of each row's embeddings, for all walks and samples (rows x walks x samples).

    At each step of the walk the current word is copied, and a random bit that depends on the step and the
    word decides whether to move on to the next word.  An embedding is three times as long as its item.
    """
    n, steps = len(rows), 3 * length
    rows = np.concatenate((rows, np.zeros((n, 1), np.uint64)), axis=1)
    walk = mix(np.arange(1, WALKS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    draw = mix(np.arange(WALKS * SAMPLES * PLACES, dtype=np.uint64) + np.uint64(77)).astype(np.float64) / 2.0**64
    # Sampled steps of each row; rows of equal length sample equal steps.
    wanted = np.floor(draw[None, :] * steps[:, None]).astype(np.int64).reshape(n, WALKS, SAMPLES * PLACES)
    at = np.zeros((n, WALKS), np.int64)
    line = np.arange(n)[:, None]
    longest = int(steps.max(initial=0))
    seen = np.zeros((longest, n, WALKS), np.uint64)
    for step in range(longest):
        now = rows[line, at]
        seen[step] = now
        bit = ((now + np.uint64(step + 1)) * walk[None, :]) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)
        at = np.minimum(at + bit.astype(np.int64), length[:, None])
    picked = seen[wanted, line[:, :, None], np.arange(WALKS)[None, :, None]].reshape(n, WALKS, SAMPLES, PLACES)
    out = np.zeros((n, WALKS, SAMPLES), np.uint64)
    for k in range(PLACES):
        out = mix(out * np.uint64(31) + picked[..., k])
    return out


def _prepare(rows: list[tuple]) -> Items | None:
    w, first = words([text for _, text in rows])
    length = np.diff(first)
    kept = np.flatnonzero(length >= MIN_WORDS)
    if not len(kept):
        return None
    table = np.zeros((len(kept), int(length[kept].max())), np.uint64)
    runs, item, place = [], [], []
    for i, k in enumerate(kept):
        own = w[first[k] : first[k + 1]]
        table[i, : len(own)] = own
        hashes = _run_hashes(own)
        runs.append(hashes)
        item.append(np.full(len(hashes), i))
        place.append(np.arange(len(hashes)))
    runs, item, place = np.concatenate(runs), np.concatenate(item), np.concatenate(place)
    order = np.argsort(runs, kind="stable")
    seen = np.zeros(1 << 22, bool)
    seen[runs >> np.uint64(42)] = True
    lengths = length[kept]
    sampled = np.concatenate([_embedded_samples(table[a : a + 500], lengths[a : a + 500]) for a in range(0, len(kept), 500)])
    return Items([rows[k][0] for k in kept], table, lengths, runs[order], item[order], place[order], seen, sampled)


def edits_to_best_stretch(items: np.ndarray, length: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Per row, the fewest word edits that turn the item into some stretch of the text row (0: no word)."""
    n, longest = items.shape
    place = np.arange(longest + 1)
    column = np.tile(place, (n, 1))
    best, line = length.copy(), np.arange(n)
    for j in range(text.shape[1]):
        word = text[:, j, None]
        new = np.empty_like(column)
        new[:, 0] = 0
        new[:, 1:] = np.minimum(column[:, :-1] + ((items != word) | (word == 0)), column[:, 1:] + 1)
        column = np.minimum.accumulate(new - place, axis=1) + place
        best = np.minimum(best, column[line, length])
    return best


def _windows(items: Items, w: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, start) of every window: shared runs of words, put where the item would start."""
    hashes = _run_hashes(w)
    at = np.flatnonzero(items.filter[hashes >> np.uint64(42)])
    low, high = (np.searchsorted(items.runs, hashes[at], side) for side in ("left", "right"))
    times = high - low
    at, low, times = at[times > 0], low[times > 0], times[times > 0]
    hit = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at = np.repeat(at, times)
    doc = np.searchsorted(first, at, "right") - 1
    inside = at + RUN <= first[doc + 1]
    doc, item, start = doc[inside], items.run_item[hit[inside]], (at - items.run_place[hit])[inside]
    found = np.unique(np.stack((doc, item, start), axis=1), axis=0)
    return found[:, 0], found[:, 1], found[:, 2]


def _rows(w: np.ndarray, start: np.ndarray, stop: np.ndarray, width: int) -> np.ndarray:
    """Rows of words w[start:stop], 0 beyond the end."""
    at = start[:, None] + np.arange(width)
    return np.where(at < stop[:, None], w[np.clip(at, 0, len(w) - 1)], np.uint64(0))


def find_items(items: Items | None, texts: list[str | None]) -> list[tuple[int, int, int]]:
    """(text, item, edits) for every item that some stretch of a text repeats."""
    w, first = words(texts)
    if items is None or len(w) < RUN:
        return []
    best: dict[tuple[int, int], int] = {}
    doc, item, start = _windows(items, w, first)
    for a in range(0, len(doc), 1000):
        d, i, s = doc[a : a + 1000], item[a : a + 1000], start[a : a + 1000]
        n = items.length[i]
        begin, end = np.maximum(s, first[d]), np.minimum(s + n, first[d + 1])
        agree = _embedded_samples(_rows(w, begin, end, items.words.shape[1]), n) == items.sampled[i]
        near = agree.any(axis=(1, 2))
        d, i, s, n = d[near], i[near], s[near], n[near]
        if not len(d):
            continue
        allowed = np.floor(MAX_EDITS * n).astype(np.int64)
        begin, end = np.maximum(s - allowed, first[d]), np.minimum(s + n + allowed, first[d + 1])
        edits = edits_to_best_stretch(items.words[i], n, _rows(w, begin, end, int((end - begin).max())))
        for x, y, e in zip(d[edits <= allowed].tolist(), i[edits <= allowed].tolist(), edits[edits <= allowed].tolist(), strict=True):
            best[x, y] = min(e, best.get((x, y), e))
    return [(x, y, e) for (x, y), e in sorted(best.items())]


def _passes(benchmark: DataFrame, item_col: str, item_text_col: str) -> Iterator[Broadcast]:
    """The benchmark's items in broadcast parts of about PASS_CHARS characters; every item is in one."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        yield benchmark.sparkSession.sparkContext.broadcast(_prepare([tuple(r) for r in part.collect()]))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item that it repeats: both ids, ``edits`` and ``item_words``.

    The benchmark may have any size: it is carried through the documents in passes of about 20 million
    characters.  Null texts, empty texts and items under eight words match nothing; equal items each match.
    """
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, item string, edits int, item_words int"
    result = None
    for items in _passes(benchmark, item_col, item_text_col):

        def work(texts: list[str | None], kept: dict, items: Broadcast = items) -> dict:
            found = find_items(items.value, texts)
            return {
                id_col: kept[id_col].take(pa.array([x for x, _, _ in found], pa.int64())),
                "item": [items.value.ids[i] for _, i, _ in found],
                "edits": [e for _, _, e in found],
                "item_words": [int(items.value.length[i]) for _, i, _ in found],
            }

        one = map_blocks(docs, text_col, [id_col], schema, work)
        result = one if result is None else result.union(one)
    return result.select(id_col, F.col("item").cast(benchmark.schema[item_col].dataType).alias(item_col), "edits", "item_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    for items in _passes(benchmark, item_col, item_text_col):

        def clean(texts: list[str | None], items: Broadcast = items) -> np.ndarray:
            out = np.ones(len(texts), bool)
            out[[x for x, _, _ in find_items(items.value, texts)]] = False
            return out

        docs = filter_blocks(docs, text_col, clean)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the edits between them."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
