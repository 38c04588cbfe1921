"""Language of documents by rank-order profiles.

A language's profile is the list of its most frequent runs of one to three letters; a document has such a
list too.  Its distance to a language sums how far each run is out of place between the two lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.blocks import CODE_POINTS, code_points, filter_blocks, map_blocks, spans
from cohortlens.plans.tables import table

#: Length of a profile, and the penalty of a run that it lacks.
PROFILE = 300
#: Marks the edges of words within runs.
EDGE = 1
UNKNOWN = "und"
#: Closeness depends on length, so texts are judged by level: the power of two of the letter runs they hold.
LEVELS = 13
#: A text this many spreads less close than the median of its language's own texts is in none of the learned languages.
SPREADS = 5
#: A level with fewer own texts than this has no median of its own.
LEAST_OWN = 20
#: Steps in which closeness is counted.
STEPS = 200


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)


def run_counts(texts: list[str | None], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, run, count) of the letter runs in the texts of each group, sorted; a run packs up to three code points of 21 bits."""
    parts = [(t or "").lower() for t in texts]
    codes = code_points("\n" + "\n".join(parts) + "\n").astype(np.int64)
    owner = np.repeat(group, np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)))
    owner = np.concatenate((owner[:1], owner))
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one edge after each word...
    keep[:1] = True  # ...and one before the first
    codes, owner = np.where(letter, codes, EDGE)[keep], owner[keep]
    # Number the letters in use from 1 on, so that a group and three letters fit into one sortable number.
    number = np.zeros(CODE_POINTS, np.int64)
    number[codes] = 1
    alphabet = np.flatnonzero(number)
    number[alphabet] = np.arange(1, len(alphabet) + 1)
    small, size = number[codes], len(alphabet) + 1
    edge = codes == EDGE
    keys = [owner[~edge] * size**3 + small[~edge]]
    if len(codes) > 1:  # the owner is that of the last letter or edge
        keys.append((owner[1:] * size**3 + small[:-1] * size + small[1:])[~(edge[:-1] & edge[1:])])
    if len(codes) > 2:
        keys.append((owner[2:] * size**3 + small[:-2] * size**2 + small[1:-1] * size + small[2:])[~edge[1:-1]])
    key = np.sort(np.concatenate(keys))
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    count, key = np.diff(np.append(new, len(key))), key[new]
    wide = np.concatenate(([0], alphabet))
    run = np.zeros(len(key), np.int64)
    for k in (2, 1, 0):
        run = run << 21 | wide[key // size**k % size]
    return key // size**3, run, count


def count_runs(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, run, n) over all documents with a language; tasks count first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lang = batch.column(0).to_pylist(), batch.column(1).dictionary_encode()
            which, names = lang.indices.to_numpy(), lang.dictionary.to_pylist()
            for a, b in spans(texts):
                group, run, n = run_counts(texts[a:b], which[a:b].astype(np.int64))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([names[g] for g in group.tolist()], pa.string()), "run": run, "n": n.astype(np.int64)})

    rows = docs.select(text_col, lang_col).where(F.col(lang_col).isNotNull()).mapInArrow(count, "lang string, run long, n long")
    return rows.groupBy("lang", "run").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Profiles:
    """Sorted runs of all profiles and their place in each language's (PROFILE where missing)."""

    languages: list[str]
    runs: np.ndarray
    places: np.ndarray


def fit_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """The most frequent letter runs of each language, counted over all given documents."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "run")
    top = count_runs(docs, text_col, lang_col).withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < PROFILE)
    rows = top.select("lang", "run", "place").toPandas()  # PROFILE rows per language
    languages = sorted(set(rows["lang"]))
    runs, at = np.unique(rows["run"].to_numpy(np.int64), return_inverse=True)
    places = np.full((len(runs) + 1, len(languages)), PROFILE, np.int64)  # the last row stands for runs in no profile
    places[at, np.searchsorted(languages, rows["lang"].to_numpy(str))] = rows["place"]
    return Profiles(languages, runs, places)


def nearest_languages(texts: list[str | None], profiles: Profiles) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's nearest language, its closeness (1 for equal lists, 0 when no run is shared) and the level of its length."""
    text, run, count = run_counts(texts, np.arange(len(texts)))
    level = np.log2(np.maximum(np.bincount(text, count, len(texts)), 1)).astype(np.int64).clip(max=LEVELS - 1)
    order = np.argsort(text << 32 | count.max(initial=0) - count, kind="stable")  # runs are sorted already
    text, run = text[order], run[order]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    place = np.arange(len(text)) - first[text]
    top = place < PROFILE
    text, run, place = text[top], run[top], place[top]
    size = np.bincount(text, minlength=len(texts))
    names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not len(text) or not profiles.languages:
        return names, score, level
    at = np.minimum(np.searchsorted(profiles.runs, run), len(profiles.runs) - 1)
    at = np.where(profiles.runs[at] == run, at, len(profiles.runs))
    known = profiles.places[at]
    apart = np.where(known < PROFILE, np.abs(known - place[:, None]), PROFILE)
    has = np.flatnonzero(size)
    distance = np.add.reduceat(apart, np.searchsorted(text, has), axis=0) / (PROFILE * size[has, None])
    best = distance.argmin(axis=1)
    score[has] = 1 - distance[np.arange(len(has)), best]
    for i, b in zip(has.tolist(), best.tolist(), strict=True):
        names[i] = profiles.languages[b]
    return names, score, level


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``lang_pred``, ``score``) of every document; ``und`` and 0 for null texts and texts without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def work(texts: list[str | None], kept: dict) -> dict:
        names, score, _ = nearest_languages(texts, shared.value)
        return {id_col: kept[id_col], "lang_pred": names, "score": score}

    return map_blocks(docs, text_col, [id_col], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double", work)


def least_closeness(docs: DataFrame, profiles: Profiles, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """By language and level, the closeness that a text needs to count as written in it.

    It is taken from all documents of the language.  Median and spread are used, as a few documents with a wrong
    language hardly move them.  An excerpt of each document stands in for short texts, which a corpus may lack.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def work(texts: list[str | None], kept: dict) -> dict:
        excerpts = [(t or "")[: 4 << len(t or "") % 8] for t in texts]
        names, score, level = nearest_languages(texts + excerpts, shared.value)
        own = np.flatnonzero([a == b for a, b in zip(names, kept[lang_col].to_pylist() * 2, strict=True)] & (score > 0))
        return {"lang": [names[i] for i in own], "level": level[own], "step": (score[own] * STEPS).astype(np.int64)}

    rows = map_blocks(docs.where(F.col(lang_col).isNotNull()), text_col, [lang_col], "lang string, level long, step long", work)
    counts = rows.groupBy("lang", "level", "step").agg(F.count("*").alias("n")).toPandas()  # at most LEVELS * STEPS rows per language
    table = {name: np.zeros((LEVELS, STEPS + 1)) for name in profiles.languages}
    for name, level, step, n in counts.itertuples(index=False):
        table[name][level, step] = n
    least = {}
    for name, n in table.items():
        total = n.sum(axis=1, keepdims=True)
        low, median = ((n.cumsum(axis=1) >= share * total).argmax(axis=1) for share in (0.16, 0.5))
        bound = (median - SPREADS * np.maximum(median - low, 1)) / STEPS
        enough = total[:, 0] >= LEAST_OWN
        least[name] = np.where(enough, bound, bound[enough].min() if enough.any() else 0.0)
    return least


def keep_known_languages(docs: DataFrame, profiles: Profiles, least: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The documents in one of the learned languages, with all their columns; texts without letters go.

    ``least`` is what ``least_closeness`` returns.
    """
    shared = docs.sparkSession.sparkContext.broadcast((profiles, least))

    def keep(texts: list[str | None]) -> np.ndarray:
        known, bounds = shared.value
        names, score, level = nearest_languages(texts, known)
        return np.array([s > 0 and s >= bounds[name][k] for name, s, k in zip(names, score.tolist(), level.tolist(), strict=True)], bool)

    return filter_blocks(docs, text_col, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, data_dir, "documents")
    return identify_languages(docs, fit_profiles(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
