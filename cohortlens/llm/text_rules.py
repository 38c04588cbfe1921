"""Quality rules for documents: word and line counts, and the perplexity of a character n-gram model.

The model is a modified Kneser-Ney model of four-character runs, counted and estimated on Spark over all given
texts.  Characters are taken as they are, so the model grows with the scripts in the corpus.  Tasks hold its most
frequent runs, which are most of any text; the rare ones are looked up by a join.  Documents whose perplexity lies
outside the usual band of their language are rejected: above it texts are noise, below it they repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import CODE_POINTS, arrow_schema, code_points, map_blocks, mix, shingles, spans, stored, words
from cohortlens.plans.tables import table

#: Characters in a run, and bits of a character where several are packed into one number.
ORDER, BITS = 4, 21
#: Tasks hold at most this many of the most frequent runs (16 bytes each).
LOCAL_RUNS = 2_000_000
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: A band reaches this many interquartile ranges beyond the quartiles of log-perplexity in its language...
BAND = 2.5
#: ... the range counts as at least this much, in case many documents are copies...
LEAST_RANGE = 0.02
#: ... and it is wider for short texts, whose perplexity varies more: by a half at 240 characters.
SHORT_CHARS = 300
#: Bands of more languages than this are joined by shuffling.
MAX_BROADCAST_LANGUAGES = 10_000


def runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every character of all texts: the three before it packed into one number, and itself; and the texts' first characters.

    Each text is preceded by three spaces.
    """
    parts = [t or "" for t in texts]
    gap = " " * (ORDER - 1)
    c = code_points(gap + gap.join(parts)).astype(np.int64)
    last = c[ORDER - 1 :]
    before = np.zeros(len(last), np.int64)
    for k in range(ORDER - 1):
        before = before << BITS | c[k : k + len(last)]
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    first = np.concatenate(([0], np.cumsum(size)))
    # The gap between two texts belongs to none.
    inside = np.ones(len(last), bool)
    for k in range(ORDER - 1):
        inside[(first[1:-1] + np.arange(len(parts) - 1) * (ORDER - 1) + k)] = False
    return before[inside], last[inside], first


def _keys(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes that tell runs apart."""
    return mix(mix(before.astype(np.uint64)) + last.astype(np.uint64))


def count_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(before, last, n) of all four-character runs in all texts; tasks count first, so little is shuffled."""
    out = arrow_schema("before long, last int, n long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in spans(texts):
                before, last, _ = runs(texts[a:b])
                _, at, n = np.unique(_keys(before, last), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(before[at]), pa.array(last[at], pa.int32()), pa.array(n, pa.int64())], schema=out)

    return docs.select(text_col).mapInArrow(count, "before long, last int, n long").groupBy("before", "last").agg(F.sum("n").alias("n"))


def _without_first(length: int) -> Column:
    """The characters before the last of a run of ``length``, less the first of them."""
    return F.col("before").bitwiseAND(F.lit((1 << BITS * (length - 2)) - 1))


def fit_kneser_ney(counts: DataFrame) -> list[DataFrame]:
    """Interpolated modified Kneser-Ney estimates from the counts of four-character runs.

    Returns a table per length of run, from 1 to 4: (before, last, n, prob, backoff, elsewhere).  ``prob`` is the
    probability of the last character after those before it.  A character not seen there has ``backoff``, which is the
    same for all runs with equal ``before``, times its probability after one character less.  ``elsewhere`` leaves out
    counts of one: a text of the corpus that is scored must not find noise likely because it holds that noise itself.
    """
    tables = [counts]
    for length in range(ORDER, 1, -1):  # shorter runs count the different characters that precede them
        shorter = tables[0].groupBy(_without_first(length).alias("before"), "last").agg(F.count("*").alias("n"))
        tables.insert(0, stored(shorter, "text-run-counts"))
    uniform = 1 / max(tables[0].count(), 1)
    model: list[DataFrame] = []
    for length, table_ in enumerate(tables, 1):
        n1, n2, n3, n4 = (max(n, 1) for n in table_.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
        y = n1 / (n1 + 2 * n2)
        d1, d2, d3 = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.1, 0.2, 0.3], [0.9, 1.8, 2.7]).tolist()
        discounted = table_.withColumn("discount", F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3))
        contexts = discounted.groupBy("before").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("backoff"))
        found = discounted.join(contexts, "before")
        if model:
            lower = model[-1].select(F.col("before").alias("shorter"), "last", F.col("prob").alias("lower"), F.col("elsewhere").alias("lower_elsewhere"))
            found = found.withColumn("shorter", _without_first(length)).join(lower, ["shorter", "last"])
        else:
            found = found.withColumns({"lower": F.lit(uniform), "lower_elsewhere": F.lit(uniform)})
        own = (F.col("n") - F.col("discount")) / F.col("total")
        prob = own + F.col("backoff") * F.col("lower")
        elsewhere = F.when(F.col("n") > 1, own).otherwise(0.0) + F.col("backoff") * F.col("lower_elsewhere")
        model.append(stored(found.select("before", "last", "n", prob.alias("prob"), "backoff", elsewhere.alias("elsewhere")), "text-run-model"))
    return model


def _frequent(model: DataFrame) -> tuple[DataFrame, bool]:
    """The most frequent runs, at most ``LOCAL_RUNS``, and whether these are all."""
    sizes = dict(model.groupBy(F.floor(F.log2("n"))).count().collect())  # a row per power of two
    least = max(sizes, default=0) + 1
    room = LOCAL_RUNS
    while least > 0 and sizes.get(least - 1, 0) <= room:
        least -= 1
        room -= sizes.get(least, 0)
    return model.where(F.floor(F.log2("n")) >= least), least == 0


@cache
def _word_kind() -> np.ndarray:
    kind = np.ones(CODE_POINTS, np.uint8)
    kind[[ord(c) for c in SPACE]] = 0
    return kind


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def text_counts(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    parts = [t or "" for t in texts]
    w, first = words(parts, fold=False, kind=_word_kind())
    window, owner = shingles(w, first, 3)
    _, which, times = np.unique(mix(window + owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    count = np.diff(first)
    size = np.where(count >= 3, count - 2, np.minimum(count, 1))
    at = (first[:-1] - np.cumsum(size) + size)[owner] + np.arange(len(owner))
    again = at[times[which] > 1]
    covered = np.zeros(len(w) + 3, np.int64)
    for k in range(3):
        covered[again + k] = 1
    return {
        "n_words": count,
        "word_chars": np.array([len(t) - sum(map(t.count, SPACE)) for t in parts], np.int64),
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) for t in parts], np.int64),
        "n_dup_lines": np.array([_repeated_lines(t) for t in parts], np.int64),
        "n_repeat_words": np.diff(np.concatenate(([0], np.cumsum(covered)))[first]),
    }


def apply_text_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: id, the counts of ``text_counts``, ``log_perplexity``, ``base_failed`` and ``kept``.

    A document fails the base rules with under 50 words or over 50 % of them in repeated windows; it is kept
    if it passes them and its log-perplexity per character lies in the band of its language.  Null counts as
    empty (its log-perplexity is null); documents without a language share one band.
    """
    model = fit_kneser_ney(stored(count_runs(docs, text_col), "text-runs"))[-1]
    frequent, complete = _frequent(model)
    held = frequent.select("before", "last", F.log("elsewhere")).toArrow()
    keys = _keys(*(held.column(i).to_numpy() for i in (0, 1)))
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], -held.column(2).to_numpy()[order]))

    def work(texts: list[str | None], kept: dict) -> dict:
        before, last, first = runs(texts)
        keys, losses = shared.value
        unique, which = np.unique(_keys(before, last), return_inverse=True)
        at = np.searchsorted(keys, unique)
        known = at < len(keys)
        known[known] = keys[at[known]] == unique[known]
        loss = np.zeros(len(unique))
        loss[known] = losses[at[known]]
        rare = np.flatnonzero(~known[which])
        pairs = pa.StructArray.from_arrays([pa.array(before[rare]), pa.array(last[rare], pa.int32())], ["before", "last"])
        return {
            id_col: kept[id_col], "lang": kept[lang_col], "n_chars": np.diff(first), "loss": np.diff(np.concatenate(([0.0], np.cumsum(loss[which])))[first]),
            "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pairs), **text_counts(texts),
        }

    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_chars long, loss double, rare array<struct<before:long,last:int>>"
    scored = map_blocks(docs, text_col, [id_col, lang_col], schema, work)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "text-rules")
    loss = F.col("loss")
    if not complete:
        rare = scored.select("row", F.inline("rare")).join(model, ["before", "last"]).groupBy("row").agg(F.sum(-F.log("elsewhere")).alias("rare_loss"))
        scored = scored.join(rare, "row", "left")
        loss += F.coalesce("rare_loss", F.lit(0.0))
    scored = scored.withColumn("log_perplexity", F.when(F.col("n_chars") > 0, loss / F.col("n_chars"))).drop("row", "rare", "rare_loss", "loss", "n_chars")
    scored = scored.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    scored = scored.withColumn("lang", F.coalesce("lang", F.lit("")))
    quartiles = scored.where("not base_failed").groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 1000).alias("q"))
    quartiles = stored(quartiles, "text-rule-bands")  # a row per language
    if quartiles.count() <= MAX_BROADCAST_LANGUAGES:
        quartiles = F.broadcast(quartiles)
    reach = BAND * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_RANGE)) * F.sqrt(1 + SHORT_CHARS / F.greatest("word_chars", F.lit(1)))
    usual = F.col("log_perplexity").between(F.col("q")[0] - reach, F.col("q")[1] + reach)
    return scored.join(quartiles, "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False))).drop("lang", "q")


def document_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return apply_text_rules(table(spark, data_dir, "documents"))
