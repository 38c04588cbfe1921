"""Phrases of two to four words that occur more often than their parts suggest, per language.

The corpus is cut into shards, each with an FM-index over word ids: the words that stand before the suffixes of
the shard, with the suffixes sorted by their first four words.  In that order the places of a phrase form one
interval.  Adding a word on the left leads from an interval to the places before it, and words on the right split
it, so each step lengthens all phrases of a shard at once and counts them.  Counts are then summed over shards.

A phrase can only be frequent when its parts are, so a step only lengthens phrases whose parts pass a filter of the
frequent ones.  These steps count hashes of phrases; the words of the frequent ones are counted last, which removes
what a hash or the filter, whose size is bounded, let through in vain.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.blocks import arrow_schema, mix, stored
from cohortlens.plans.tables import table

MOST_WORDS, LEAST_COUNT, TOP = 4, 30, 2000
#: A phrase is left out when a longer one around it has this percentage of its occurrences.
COVERED_PERCENT = 80
UNKNOWN = "und"
#: Bytes of text in a shard; a longer text is cut where a phrase cannot cross.
SHARD_BYTES = 2_000_000
#: Counts that a task sums before it passes them on.
SUMMED_ROWS = 800_000
SUMMED_PHRASES = 100_000
#: Words of the corpus for each range of hashes that is added up apart.
RANGE_WORDS = 4_000_000
#: Bits of the filter for each frequent phrase, and at most (128 MB).
FILTER_BITS_EACH, MAX_FILTER_BITS = 16, 1 << 30
#: Parts of each language that are ranked apart before the last ranking.
RANK_PARTS = 64
#: No byte of valid text, so it can mark the ends of pieces; letters A to Z become small, tabs spaces.
END = b"\xff"
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)
INDEX = "lang string, words array<string>, before binary, n_words long"


def id_type(words: int) -> np.dtype:
    """The smallest type for the ids of so many words."""
    return np.min_scalar_type(words)


def index_shard(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The shard's different words, and for each suffix in order the id of the word before it (0: an end, else from 1)."""
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids[END]
    words = (text + END).replace(END, b" " + END + b" ").split()
    order = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    rank, reach = order, 1
    while reach < MOST_WORDS:  # sorted by so many words, doubled each time
        key = rank * (rank.max() + 1) + np.roll(rank, -reach)
        place = np.argsort(key)
        rank = np.empty_like(rank)
        rank[place] = np.cumsum(np.diff(key[place], prepend=key[place[0]]) > 0)
        reach *= 2
    return [*ids][1:], np.roll(order, 1)[place].astype(id_type(len(ids) - 1))


def phrase_key(known: list[np.ndarray]) -> np.ndarray:
    """One hash from those of a phrase's words."""
    return reduce(lambda key, word: mix(key * np.uint64(0x9E3779B97F4A7C15) + word), known)


def phrases(before: np.ndarray, known: np.ndarray, size: int, parts: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Word ids (a row per place in the phrase) and counts of the shard's phrases of ``size`` words.

    ``known`` has a hash of each word id.  Only phrases are counted whose parts of ``parts`` words all pass the filter ``frequent``.
    """
    order = np.sort(before.astype(np.int64) * len(before) + np.arange(len(before)))
    after = order % max(len(before), 1)  # from each suffix to the one that its second word starts

    def ahead(column: np.ndarray, steps: int) -> np.ndarray:
        return ahead(column[after], steps - 1) if steps else column

    words = [ahead(before[after], k) for k in range(size)]
    alive = np.logical_and.reduce([w > 0 for w in words[:parts]])
    if frequent is not None:
        alive &= passes(frequent, phrase_key([known[w] for w in words[:parts]]))
    rows = np.flatnonzero(np.logical_and.reduce([ahead(alive, k) for k in range(size - parts + 1)]))
    ids = np.stack([w[rows] for w in words])
    starts = np.flatnonzero(np.any(np.diff(ids, prepend=0), axis=0))  # equal phrases stand together
    return ids[:, starts], np.diff(starts, append=len(rows))


def passes(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    slot = key & np.uint64(64 * len(bits) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def build_filter(keys: DataFrame) -> np.ndarray:
    """A bit table that every given key passes, as do few others; it grows with the keys up to MAX_FILTER_BITS."""
    bits = min(MAX_FILTER_BITS, 1 << max(6, (FILTER_BITS_EACH * keys.count()).bit_length()))
    slot = F.col("key").bitwiseAND(bits - 1)
    rows = keys.select(F.shiftright(slot, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int")).alias("bit"))
    rows = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table_ = np.zeros(bits // 64, np.int64)
    table_[rows["word"].to_numpy(np.int64)] = rows["bits"]
    return table_.view(np.uint64)


def index_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per shard: its language, different words and index.  Null texts count as empty, null languages as ``und``."""
    fields = arrow_schema(INDEX)

    def indexed(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            words, before = index_shard(END.join(texts))
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((lang, [w.decode() for w in words], before.tobytes(), np.count_nonzero(before)), fields, strict=True)], schema=fields)
        held.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text.translate(FOLD)
                while text:
                    cut = text.find(END, shard_bytes) if len(text) > shard_bytes else -1
                    part, text = (text, b"") if cut < 0 else (text[:cut], text[cut:])
                    held[lang].append(part)
                    size += len(part)
                    if size >= shard_bytes:
                        yield from indexed(held)
                        size = 0
        yield from indexed(held)

    rows = docs.select(F.coalesce(docs[lang_col], F.lit(UNKNOWN)), F.coalesce(docs[text_col], F.lit("")).cast("binary"))
    return stored(rows.mapInArrow(run, INDEX), "phrase-indexes")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, words by id, their hashes and the index of each shard read."""
    for b in batches:
        for lang, words, before in zip(b.column(0).to_pylist(), b.column(1), b.column(2), strict=True):
            names = pa.concat_arrays([pa.array([""], words.values.type), words.values])
            known = b"".join(hashlib.blake2b(f"{lang} {w}".encode(), digest_size=8).digest() for w in names.to_pylist())
            yield lang, names, np.frombuffer(known, np.uint64), np.frombuffer(before.as_buffer(), id_type(len(names) - 1))
            pa.default_memory_pool().release_unused()  # or a worker keeps what its largest shard took


def sum_keys(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's counts."""
    keys, n = (np.concatenate(c) for c in zip(*counted, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(n[order], starts) if len(keys) else n


def frequent_keys(index: DataFrame, size: int, parts: DataFrame | None, least: int) -> DataFrame:
    """The hashes of phrases of ``size`` words with at least ``least`` occurrences, given those of one word less.

    Tasks pass their counts on as arrays, one for each range of hashes, so few rows are shuffled.
    """
    frequent = index.sparkSession.sparkContext.broadcast(None if parts is None else build_filter(parts))
    ranges = ((index.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS).bit_length()
    edges = np.arange(1, 1 << ranges, dtype=np.uint64) << np.uint64(64 - ranges)
    fields = arrow_schema(schema := "part int, keys binary, counts binary")

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            keys, n = sum_keys(held)
            cuts = [0, *np.searchsorted(keys, edges), len(keys)]
            pieces = [(i, keys[a:b].tobytes(), n[a:b].tobytes()) for i, (a, b) in enumerate(pairwise(cuts)) if b > a]
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pieces], f.type) for i, f in enumerate(fields)], schema=fields)

        for _, _, known, before in shards(batches):
            ids, n = phrases(before, known, size, max(size - 1, 1), frequent.value)
            held.append((phrase_key([known[i] for i in ids]), n))
            if sum(len(keys) for keys, _ in held) > SUMMED_ROWS:
                yield passed_on()
                held.clear()
        if held:
            yield passed_on()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            held += [(np.frombuffer(k, np.uint64), np.frombuffer(n, np.int64)) for k, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            held = [sum_keys(held)]
        keys, n = held[0]
        yield pa.RecordBatch.from_arrays([pa.array(keys[n >= least].view(np.int64))], ["key"])

    dealt = index.mapInArrow(count_shards, schema).repartition(1 << ranges, "part")
    return stored(dealt.mapInArrow(add_up, "key long"), f"frequent-phrases-{size}")


def sum_counts(counts: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The counts with ``n`` summed over equal phrases, as far as that takes a bounded number of rows at a time."""
    held: list[pa.Table] = []

    def total() -> pa.Table:
        summed = pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return summed.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "n"])

    for part in counts:
        held.append(part)
        if sum(map(len, held)) > SUMMED_PHRASES:
            held = [total()]
            if len(held[0]) > SUMMED_PHRASES // 2:
                yield from held.pop().to_batches(max_chunksize=100_000)
    if held:
        yield from total().to_batches(max_chunksize=100_000)


def frequent_phrases(index: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words with at least ``least`` occurrences, and the number ``n`` of words by language."""
    keys: list[DataFrame] = []
    for size in range(1, MOST_WORDS + 1):
        keys.append(frequent_keys(index, size, keys[-1] if keys else None, least))
    filters = index.sparkSession.sparkContext.broadcast([build_filter(k) for k in keys])

    def count_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> Iterator[pa.Table]:
            for lang, names, known, before in shards(batches):
                for size, frequent in enumerate(filters.value, 1):
                    ids, n = phrases(before, known, size, size, frequent)
                    phrase = pc.binary_join_element_wise(*(names.take(pa.array(i)) for i in ids), " ")
                    yield pa.table({"lang": pa.repeat(lang, len(n)).cast(phrase.type), "phrase": phrase, "n": n})

        yield from sum_counts(counts())

    found = index.mapInArrow(count_exactly, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    found = stored(found.where(F.col("f") >= least).withColumn("size", F.size(F.split("phrase", " "))), "frequent-phrases")
    return found, index.groupBy("lang").agg(F.sum("n_words").alias("n"))


def collocations(frequent: DataFrame, totals: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase occurs ``a`` times.  Its score is the integer part of 2,000,000 a / (l + r), where l and r are the
    occurrences of the two parts into which it is cut so that the score is least; of equal cuts the first counts.
    A phrase is left out where a longer one around it has 80 % of its occurrences.  Ties go by ``a``, then by phrase.
    """
    several = frequent.where("size > 1")
    # Whatever longer phrase covers this one, the one with a single word more inside it does so as well.
    ends = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    around = several.where("size > 2").select("lang", ends.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    left = several.withColumnRenamed("f", "a").join(around, ["lang", "phrase"], "left")
    left = left.where(F.expr(f"around is null or cast(around as decimal(20)) * 100 < cast(a as decimal(20)) * {COVERED_PERCENT}"))
    cuts = left.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(n)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(20)) * 2000000 div (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(*frequent_phrases(index_documents(table(spark, data_dir, "documents"))))
