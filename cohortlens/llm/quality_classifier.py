"""A quality score for documents from word vectors and a small neural network.

Random indexing gives every word a vector: the sum of fixed sparse random vectors of the words found beside
it.  Words share 8,192 hash slots, so the table has a fixed size.  A document is the mean of its words'
vectors, and a two-layer network turns that into the probability of a good document; a temperature, fitted
on rows that training did not see, calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import filter_blocks, map_blocks, mix, spans, stored, words
from cohortlens.plans.tables import table

SLOTS, DIMENSIONS, HIDDEN = 8192, 48, 32
FEATURES = DIMENSIONS + 3
#: Words this near on either side count as beside.
WINDOW = 2
#: Labelled documents used for fitting, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Documents with at least this probability of being good are predicted good.
THRESHOLD = 0.3


def _slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    w, first = words(texts, symbols=True, fold=False)
    return (w % np.uint64(SLOTS)).astype(np.int64), first


def word_contexts(texts: list[str | None]) -> np.ndarray:
    """Sums (slots x dimensions) of the index vectors beside each word; an index vector has two entries, +1 and -1."""
    slot, first = _slots(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    h = mix(np.arange(SLOTS, dtype=np.uint64) + np.uint64(0x5851F42D4C957F2D))
    plus, minus = ((h >> np.uint64(s)) % np.uint64(DIMENSIONS) for s in (0, 32))
    out = np.zeros(SLOTS * DIMENSIONS)
    for shift in range(1, WINDOW + 1):
        same = text[shift:] == text[:-shift]
        a, b = slot[shift:][same], slot[:-shift][same]
        for word, beside in ((a, b), (b, a)):
            out += np.bincount(word * DIMENSIONS + plus[beside].astype(np.int64), minlength=len(out))
            out -= np.bincount(word * DIMENSIONS + minus[beside].astype(np.int64), minlength=len(out))
    return out.reshape(SLOTS, DIMENSIONS)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector, the length of that vector, the mean likeness of adjacent words, and 1 if it has no word."""
    slot, first = _slots(texts)
    count = np.diff(first)
    out = np.zeros((len(texts), FEATURES), np.float32)
    has = np.flatnonzero(count)
    if len(has):
        rows = vectors[slot]
        out[has, :DIMENSIONS] = np.add.reduceat(rows, first[has], axis=0, dtype=np.float64) / count[has, None]
        like = np.zeros(len(rows))
        like[1:] = np.einsum("ij,ij->i", rows[1:], rows[:-1])
        like[first[has]] = 0  # a text's first word has none before it
        out[has, DIMENSIONS + 1] = np.add.reduceat(like, first[has]) / np.maximum(count[has] - 1, 1)
    out[:, DIMENSIONS] = np.sqrt((out[:, :DIMENSIONS] ** 2).sum(axis=1))
    out[:, DIMENSIONS + 2] = count == 0
    return out


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def probability(self, texts: list[str | None]) -> np.ndarray:
        x = (pooled(texts, self.vectors) - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(_logit(x, self.weights) / self.temperature, -30, 30)))


def _logit(x: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    w1, b1, w2, b2 = weights
    return np.tanh(x @ w1 + b1) @ w2 + b2


def _log_loss(logit: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logit) - y * logit))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 7) -> tuple[list[np.ndarray], float]:
    """Weights of a two-layer network and its temperature; a fifth of the rows stops training and calibrates."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    share = np.clip(y[used].mean() if len(used) else 0.5, 0.01, 0.99)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.log(share / (1 - share))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    decay = 1 / max(len(used), 1)  # a unit normal prior on the weights
    best, best_loss, step, patience = weights, np.inf, 0, 0
    while patience < 12 and len(used):
        for a in range(0, len(used), 128):
            rows = used[a : a + 128]
            hidden = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            grads = [x[rows].T @ back + decay * weights[0], back.sum(0), hidden.T @ error + decay * weights[2], error.sum()]
            step += 1
            first = [0.9 * m + 0.1 * g for m, g in zip(first, grads, strict=True)]
            second = [0.999 * v + 0.001 * g**2 for v, g in zip(second, grads, strict=True)]
            weights = [
                w - 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) for w, m, v in zip(weights, first, second, strict=True)
            ]
        loss = _log_loss(_logit(x[held], weights), y[held]) if len(held) else -step
        best, best_loss, patience = (weights, loss, 0) if loss < best_loss - 1e-4 else (best, best_loss, patience + 1)
        if step > 20_000:
            break
    logit = _logit(x[held], best)
    temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: _log_loss(logit / t, y[held])) if len(held) else 1.0
    return best, float(temperature)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents (label 0 or 1; null labels are left out)."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    sample = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "id")
    sample = stored(sample, "quality-sample").repartition(16, "id")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, DIMENSIONS))
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in spans(texts):
                total += word_contexts(texts[a:b])
        yield pa.RecordBatch.from_pydict({"sums": [total.astype(np.float32).tobytes()]})

    parts = sample.select("text").mapInArrow(contexts, "sums binary").toLocalIterator()  # 16 tables of fixed size
    vectors = np.zeros(SLOTS * DIMENSIONS)
    for part in parts:
        vectors += np.frombuffer(part[0], np.float32)
    vectors = vectors.reshape(SLOTS, DIMENSIONS)
    vectors /= np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-9)
    vectors = vectors.astype(np.float32)

    def features(texts: list[str | None], kept: dict) -> dict:
        return {"id": kept["id"], "label": kept["label"], "x": [row.tobytes() for row in pooled(texts, vectors)]}

    data = map_blocks(sample, "text", ["id", "label"], f"id {sample.schema['id'].dataType.simpleString()}, label double, x binary", features).toPandas().sort_values("id")
    x = np.frombuffer(b"".join(data["x"]), np.float32).reshape(-1, FEATURES).astype(np.float64)
    y = data["label"].to_numpy(np.float64)
    center, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    weights, temperature = fit_network((x - center) / scale, y)
    return QualityModel(vectors, center, scale, weights, temperature)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``score``, ``predicted``) of every document; null counts as empty, and empty texts are scored like others."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str | None], kept: dict) -> dict:
        score = shared.value.probability(texts)
        return {id_col: kept[id_col], "score": score, "predicted": (score >= THRESHOLD).astype(np.int32)}

    return map_blocks(docs, text_col, [id_col], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, score double, predicted int", work)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that are predicted good, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_blocks(docs, text_col, lambda texts: shared.value.probability(texts) >= THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; ``held_out`` marks the other fifth's ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(docs, table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
