"""Hashed word features and a linear classifier on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.words import mix, span_hashes, text_bytes, word_spans

BITS = 18
# Classes of bytes: lower case, capital, digit; letters beyond ASCII count as lower case, other marks as themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[ord("a"):ord("z") + 1] = ord("a")
SHAPE[128:] = ord("a")
SHAPE[ord("A"):ord("Z") + 1] = ord("A")
SHAPE[ord("0"):ord("9") + 1] = ord("0")


def feature_indices(text: str | None) -> np.ndarray:
    """Positions in the weight table for each word, each word's shape, and each word equal to the one before.

    The shape is the word's row of character classes without repeats, so
    that "Word." differs from "WORD!!".
    """
    data = text_bytes(text)
    starts, ends = word_spans(data)
    if not starts.size:
        return np.zeros(0, np.int32)
    words = span_hashes(LOWER[data], starts, ends)
    classes = SHAPE[data]
    first = np.ones(data.size, bool)
    first[1:] = classes[1:] != classes[:-1]
    first[starts] = True
    place = np.zeros(data.size + 1, np.int64)
    np.cumsum(first, out=place[1:])
    shapes = mix(span_hashes(classes[first], place[starts], place[ends]) + np.uint64(1))
    echoes = np.full(int((words[1:] == words[:-1]).sum()), 1, np.int32)
    return np.concatenate([(np.concatenate([words, shapes]) >> np.uint64(64 - BITS)).astype(np.int32), echoes])


def _scores(weights: np.ndarray, indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """[rows, classes] sums of weights over each row's indices, by the root of their number."""
    sums = np.stack([np.add.reduceat(w[indices], starts) for w in weights], axis=1)
    return sums / np.sqrt(sizes)[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def fit_softmax(rows: list[np.ndarray], targets: np.ndarray, steps: int = 50, rate: float = 0.3,
                decay: float = 1e-6) -> np.ndarray:
    """Weights [classes, 2^BITS + 1] of a linear classifier; ``targets`` holds class probabilities of each row.

    Full-batch gradient descent with step sizes by past gradients.  The last
    column is the intercept.  Rows without words are left out.
    """
    full = np.array([r.size > 0 for r in rows], bool)
    rows, targets = [r for r, f in zip(rows, full, strict=True) if f], targets[full]
    classes = targets.shape[1]
    weights = np.zeros((classes, (1 << BITS) + 1))
    if not rows:
        return weights
    sizes = np.array([r.size for r in rows])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    indices = np.concatenate(rows)
    moved = np.full_like(weights, 1e-8)
    for _ in range(steps):
        error = _softmax(_scores(weights, indices, starts, sizes) + weights[:, -1]) - targets
        for k in range(classes):
            slope = np.bincount(indices, np.repeat(error[:, k] / np.sqrt(sizes), sizes), weights.shape[1])
            slope[-1] += error[:, k].sum()
            slope = slope / len(rows) + decay * weights[k]
            moved[k] += slope**2
            weights[k] -= rate * slope / np.sqrt(moved[k])
    return weights


def class_probabilities(weights: np.ndarray, text: str | None) -> np.ndarray:
    indices = feature_indices(text)
    scores = weights[:, -1] + (weights[:, indices].sum(1) / np.sqrt(indices.size) if indices.size else 0)
    return _softmax(scores[None])[0]


def add_probabilities(docs: DataFrame, weights: np.ndarray, name: str) -> DataFrame:
    """Add an array column with the class probabilities of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    kind = pa.list_(pa.float64())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            found = [class_probabilities(table, t.as_py()) for t in batch.column("text")]
            yield batch.append_column(name, pa.array(found, kind))

    return docs.mapInArrow(add, docs.withColumn(name, F.array(F.lit(0.0))).schema)


def bounded_sample(docs: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows`` documents, those with the smallest hashes of their key: the same ones in every run.

    Hashes beyond the expected limit are left out before sorting, so that the
    rows that meet in one task stay few however many documents there are.
    """
    space = 1 << 40
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(space))
    limit = min(space, int(space * 1.2 * (rows + 100) / max(docs.count(), 1)))
    return docs.where(place < limit).orderBy(place, key).limit(rows)
