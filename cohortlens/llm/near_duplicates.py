"""Near-duplicate documents by weighted MinHash signatures, bands and an exact overlap check.

A document is the multiset of its five-word shingles.  BagMinHash signatures estimate the weighted
Jaccard similarity of two multisets (sum of the smaller counts over sum of the larger ones); documents
that agree on a whole band of the signature are candidates, and every candidate pair is verified on
the full multisets.  Classes are the connected components of the verified pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import map_blocks, mix, shingles, stored, words
from cohortlens.llm.components import components
from cohortlens.plans.tables import table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 registers find a pair of similarity 0.8 with probability 0.9999.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Members, and shingles of all members, that one task compares at once; larger buckets are dealt into such hands.
HAND, HAND_SHINGLES = 512, 1_000_000
#: Bits of the table that tells which documents share a bucket.
FILTER_BITS = 1 << 26
#: Estimates have a standard deviation of 0.037 at similarity 0.8; pairs under this estimate are not verified.
ESTIMATE = SIMILARITY - 0.11


def bag_minhash(items: np.ndarray, owner: np.ndarray, counts: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (n x registers) of n multisets given as (item hash, owner, count) rows.

    Each item has, for every dyadic range [0,1), [1,2), [2,4), ... of the weight axis, a Poisson process
    of marked points: a time, a register and a weight level inside the range.  A multiset sees the points
    under its count, and each register keeps the earliest.  Two multisets agree on a register with
    probability equal to their weighted Jaccard similarity.  Points are made in order of time and only as
    far as some register still needs them.
    """
    best = np.full(n * registers, np.inf)
    top = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    row = np.repeat(np.arange(len(items)), top + 1)
    level = np.arange(len(row)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, low)
    seed = mix(items[row] + level.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    who, count = owner[row], counts[row]
    total = np.bincount(owner, counts, n)
    horizon = (np.log(registers) + 2) / np.maximum(total, 1)
    time, step = np.zeros(len(row)), np.zeros(len(row), np.uint64)
    while len(seed):
        active = np.arange(len(seed))
        while len(active):
            step[active] += np.uint64(1)
            h = mix(seed[active] + step[active] * np.uint64(0x9E3779B97F4A7C15))
            time[active] -= np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (registers * width[active])
            g = mix(h ^ np.uint64(0xE7037ED1A0B428DB))
            seen = low[active] + width[active] * ((g >> np.uint64(32)).astype(np.float64) * 2.0**-32) < count[active]
            near = time[active] < horizon[who[active]]
            cell = who[active] * registers + ((g & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(best, cell[seen], time[active][seen])
            active = active[near]
        # A register is settled when its earliest point lies within the horizon.
        worst = best.reshape(n, registers).max(axis=1)
        open_ = worst > horizon
        horizon = np.where(open_, np.minimum(worst, horizon * 2), horizon)
        going = open_[who]
        seed, time, step, who, count, low, width = (x[going] for x in (seed, time, step, who, count, low, width))
    return best.reshape(n, registers)


def _multisets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, first word of each text, distinct shingles, their texts, their counts)."""
    w, first = words(texts)
    s, owner = shingles(w, first, SHINGLE_WORDS)
    order = np.lexsort((s, owner))
    s, owner = s[order], owner[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return w, first, s[at], owner[at], np.diff(np.append(at, len(s)))


def _sketch(texts: list[str | None], kept: dict) -> dict:
    w, first, items, owner, counts = _multisets(texts)
    n = len(texts)
    has = np.diff(first) > 0
    best = np.zeros((n, REGISTERS))
    new_id = np.cumsum(has) - 1
    best[has] = bag_minhash(items, new_id[owner], counts, int(has.sum()))
    bits = mix(best.view(np.uint64))
    bands = np.zeros((n, BANDS), np.uint64)
    for r in range(ROWS):
        bands = mix(bands * np.uint64(31) + bits[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
    # Equal word sequences get equal digests: two independent sums over (word, place).
    place = np.arange(len(w), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
    owner_w = np.repeat(np.arange(n), np.diff(first))
    digest = np.zeros((n, 2), np.uint64)
    for k, salt in enumerate((0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)):
        np.add.at(digest[:, k], owner_w, mix(w ^ mix(place + np.uint64(salt))))
    return {
        "id": kept["id"],
        "size": np.bincount(owner, counts, n).astype(np.int64),
        "digest": [d.tobytes() if h else None for d, h in zip(digest, has, strict=True)],
        "signature": [b.tobytes() for b in (bits >> np.uint64(56)).astype(np.uint8)],
        "bands": pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
    }


def _bag(texts: list[str | None], kept: dict) -> dict:
    """Each text's shingles as sorted 8-byte hashes with repeats numbered, so that set overlap is multiset overlap."""
    _, _, items, owner, counts = _multisets(texts)
    row = np.repeat(np.arange(len(items)), counts)
    copy = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    values = mix(items[row] + copy.astype(np.uint64))
    order = np.lexsort((values, owner[row]))
    edges = np.searchsorted(owner[row], np.arange(len(texts) + 1))
    values = values[order]
    return {"id": kept["id"], "bag": [values[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]}


def joining_links(ids: np.ndarray, group: np.ndarray, bags: list[bytes]) -> list[tuple[int, int]]:
    """The pairs of similar members that join classes: at most one fewer than there are classes.

    All pairs of different classes are compared on their full multisets, unless earlier links have joined them.
    """
    sizes = np.array([len(bag) // 8 for bag in bags])
    start = np.cumsum(sizes) - sizes
    values, code = np.unique(np.frombuffer(b"".join(bags), np.uint64), return_inverse=True)
    group = np.unique(group, return_inverse=True)[1]
    outsiders = np.flatnonzero(group != np.bincount(group).argmax())
    mine = np.zeros(len(values), bool)
    links = []
    for i in outsiders:
        apart = (group != group[i]) & (np.minimum(sizes, sizes[i]) >= SIMILARITY * np.maximum(sizes, sizes[i]))
        if not apart.any():
            continue
        own = code[start[i] : start[i] + sizes[i]]
        mine[own] = True
        shared = np.add.reduceat(mine[code], start, dtype=np.int64)
        mine[own] = False
        similar = np.flatnonzero(apart & (shared >= SIMILARITY * (sizes + sizes[i] - shared)))
        joined, first = np.unique(group[similar], return_index=True)
        links += [(int(min(ids[i], ids[j])), int(max(ids[i], ids[j]))) for j in similar[first]]
        group[np.isin(group, joined)] = group[i]
    return links


def _compare_hands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, hand, id, class, bag) sorted by key and hand -> the links that join classes of a hand."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for _, members in groupby(rows, itemgetter(0, 1)):
        _, _, ids, group, bags = zip(*members, strict=True)
        if links := joining_links(np.array(ids), np.array(group), bags):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with both signatures -> the pairs similar enough by their estimate."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, REGISTERS) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((x == y).mean(axis=1) >= ESTIMATE))


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with both bags -> the pairs whose exact weighted Jaccard similarity reaches the threshold."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            p, q = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            if min(len(p), len(q)) < SIMILARITY * max(len(p), len(q)):
                keep.append(False)
                continue
            at = np.minimum(np.searchsorted(p, q), len(p) - 1)
            shared = int((p[at] == q).sum())
            keep.append(shared >= SIMILARITY * (len(p) + len(q) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _with_both(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """Pairs (a, b) with the value of both ids; a merge join, since both sides grow with the corpus."""
    of_a, of_b = (rows.select(F.col("id").alias(k), F.col(value).alias(f"{value}_{k}")) for k in ("a", "b"))
    return pairs.join(of_a.hint("merge"), "a").join(of_b.hint("merge"), "b").select("a", "b", f"{value}_a", f"{value}_b")


def central_pairs(shared: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's most central one: the member that shares most buckets with others.

    Copies with scattered edits resemble the common original more than each other, and it is central.
    """
    central = shared.groupBy("id").agg(F.sum("n").alias("met"))
    pivots = shared.join(central, "id").groupBy("key").agg(F.max_by("id", F.struct("met", "id")).alias("pivot"))
    pairs = shared.join(pivots, "key").where("id <> pivot")
    return pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()


def links_between_classes(shared: DataFrame, bags: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) that join classes, from all pairs of bucket members that are still in different classes.

    At least one of two such members is outside the bucket's largest class.  These outsiders, mostly few, are split
    into blocks and all members into hands of bounded size.  Every block meets every hand in a task that holds the
    multisets of both, so pairs are compared there and never become rows.  Buckets of equal members are searched once.
    """
    members = stored(shared.join(classes, "id", "left").select("key", "id", "size", F.coalesce("component", "id").alias("class")), "near-duplicate-members")
    of_class = members.groupBy("key", "class").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids")
    )
    main = F.max(F.struct("n", "class", "size"))
    buckets = of_class.groupBy("key").agg(F.count("*").alias("classes"), *(F.sum(c).alias(c) for c in ("n", "size", "ids")), main.alias("main"))
    open_ = buckets.where("classes > 1").groupBy("ids", "n").agg(F.min(F.struct("key", "size", "main")).alias("bucket")).select("n", "bucket.*")

    def parts(n: Column, size: Column) -> Column:
        return F.greatest(F.ceil(n / HAND), F.ceil(size / HAND_SHINGLES))

    split = open_.select(
        "key",
        F.col("main.class").alias("main"),
        parts(F.col("n"), F.col("size")).alias("hands"),
        parts(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("blocks"),
    )
    hand, block = F.pmod(F.xxhash64("id", "key"), F.col("hands")), F.pmod(F.xxhash64("key", "id"), F.col("blocks"))
    every_block = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b * F.col("hands") + hand)
    every_hand = F.transform(F.sequence(F.lit(0), F.col("hands") - 1), lambda h: block * F.col("hands") + h)
    meets = F.when(F.col("class") == F.col("main"), every_block).otherwise(F.array_union(every_block, every_hand))
    return (
        members.join(split.hint("merge"), "key")
        .select("key", F.explode(meets).alias("hand"), "id", "class")
        .join(bags.hint("merge"), "id")
        .select("key", "hand", "id", "class", "bag")
        .repartition("key", "hand")
        .sortWithinPartitions("key", "hand")
        .mapInArrow(_compare_hands, "a long, b long")
    )


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit table of fixed size (8 MB) that has every given id; when ids outnumber the bits, others pass too."""
    slot = F.pmod("id", F.lit(FILTER_BITS))
    bits = ids.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(id, {FILTER_BITS}) & 63 as int))").alias("bit"))
    rows = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"]
    return table


def _bags(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, bag) of the documents with the given ids; the texts themselves are never shuffled."""
    table = docs.sparkSession.sparkContext.broadcast(_id_filter(ids))

    def work(texts: list[str | None], kept: dict) -> dict:
        slot = kept["id"].to_numpy() % FILTER_BITS
        wanted = np.flatnonzero(table.value[slot >> 6] >> (slot & 63) & 1)
        return _bag([texts[i] for i in wanted], {"id": kept["id"].take(pa.array(wanted))})

    return map_blocks(docs.where("id is not null"), "text", ["id"], "id long, bag binary", work)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id among its near duplicates.

    Texts of equal words (whatever their case and punctuation) are copies.  Texts without a word, null
    ones included, are alone in their class.  Ids are integers; a repeated row is returned as often as it came.
    """
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sketches = stored(
        map_blocks(docs, "text", ["id"], "id long, size long, digest binary, signature binary, bands array<long>", _sketch),
        "near-duplicate-sketches",
    )
    copies = sketches.where("digest is not null")
    texts = stored(
        copies.groupBy("digest").agg(F.min_by(F.struct("id", "size", "signature", "bands"), "id").alias("s")).select("digest", "s.*"), "near-duplicate-texts"
    )
    buckets = texts.select("id", "size", F.explode("bands").alias("key"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.join(sizes.hint("merge"), "key"), "near-duplicate-buckets")
    bags = stored(_bags(docs, shared.select("id").distinct()), "near-duplicate-bags")

    likely = _with_both(central_pairs(shared), texts, "signature").mapInArrow(_likely, "a long, b long")
    links = stored(_with_both(likely, bags, "bag").mapInArrow(_overlap, "a long, b long"), "near-duplicate-links")
    links = links.union(stored(links_between_classes(shared, bags, components(links)), "near-duplicate-links"))
    grouped = components(links)
    of_text = texts.select("digest", "id").join(grouped, "id", "left").select("digest", F.coalesce("component", "id").alias("class_id"))
    return sketches.join(of_text, "digest", "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near duplicates: of each class, one row with the smallest id stays.

    Ids may repeat or be null: rows are told apart by a number of their own, written once so that it never changes.
    """
    row = max(docs.columns, key=len) + "_row"
    number = F.monotonically_increasing_id()  # the task's number from bit 33 on, then the row's; the low bits are to differ between tasks
    rows = stored(docs.withColumn(row, number).withColumn(row, F.col(row).bitwiseXOR(F.shiftright(row, 33) * 41_474_137 % FILTER_BITS)), "near-duplicate-rows")
    members = near_duplicate_classes(rows, row, text_col).join(rows.select(row, F.col(id_col).alias("id")).hint("merge"), row)
    kept = members.groupBy("class_id").agg(F.min_by(row, F.struct(F.col("id").isNull(), "id", row)).alias(row)).select(row)
    return rows.join(kept.hint("merge"), row, "left_semi").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))
