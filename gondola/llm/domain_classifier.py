"""Classifier of texts by domain, on the words and word shapes that tell the domains apart."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.text_features import BITS, feature_indices

# A feature is frequent in a text if it stands for this share of the text's features.
FREQUENT = 0.05
SPACE = (1 << BITS) + 1
# Least evidence, as a log-likelihood ratio, that a feature and the domain of a text depend on each other.
EVIDENCE = 12.0
MOST_FEATURES = 4000


class DomainModel(NamedTuple):
    """Hashed features in ascending order, and one weight of each for every domain; the last column is the intercept."""

    features: np.ndarray
    weights: np.ndarray


def features_of(text: str | None) -> np.ndarray:
    """The features that a text has, each once, and once more, moved by SPACE, if it is frequent in it."""
    found, uses = np.unique(feature_indices(text).astype(np.int64), return_counts=True)
    return np.concatenate([found, found[uses >= FREQUENT * uses.sum()] + SPACE])


def telling_features(rows: list[np.ndarray], domain: np.ndarray, domains: int) -> np.ndarray:
    """The features whose presence depends most on the domain; rare ones that only a few texts have are no evidence."""
    texts = np.bincount(domain, minlength=domains).astype(float)
    having = np.zeros((domains, 2 * SPACE))
    for row, k in zip(rows, domain, strict=True):
        having[k, row] += 1
    share = having.sum(0) / max(len(rows), 1)

    def surprise(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    evidence = 2 * sum(surprise(h, share * n) + surprise(n - h, (1 - share) * n) for h, n in zip(having, texts, strict=True))
    strongest = np.argsort(-evidence, kind="stable")[:MOST_FEATURES]
    return np.sort(strongest[evidence[strongest] > EVIDENCE])


def _presence(features: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """One row per text: 1 for each of the features that it has, and 1 for the intercept."""
    table = np.ones((len(rows), features.size + 1), np.float32)
    for i, row in enumerate(rows):
        table[i, :-1] = np.isin(features, row)
    return table


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def fit_domain_model(texts: list[str | None], domain: np.ndarray, domains: int, steps: int = 300, rate: float = 0.3,
                     decay: float = 1e-3) -> DomainModel:
    """Logistic regression on the telling features, by gradient descent with step sizes by past gradients.

    Without texts all domains are equally likely.
    """
    rows = [features_of(t) for t in texts]
    features = telling_features(rows, domain, domains)
    weights = np.zeros((domains, features.size + 1), np.float32)
    if rows:
        table, target = _presence(features, rows), np.eye(domains, dtype=np.float32)[domain]
        moved = np.full_like(weights, 1e-8)
        for _ in range(steps):
            slope = (_softmax(table @ weights.T) - target).T @ table / len(rows) + decay * weights
            moved += slope**2
            weights -= rate * slope / np.sqrt(moved)
    return DomainModel(features, weights)


def domain_probabilities(model: DomainModel, texts: list[str | None]) -> np.ndarray:
    """[texts, domains] probabilities; a text without words is judged as one that has none of the features."""
    scores = np.tile(model.weights[:, -1].astype(np.float64), (len(texts), 1))
    for i, text in enumerate(texts):
        scores[i] += model.weights[:, :-1][:, np.isin(model.features, features_of(text))].sum(1)
    return _softmax(scores)


def add_posteriors(docs: DataFrame, model: DomainModel, name: str) -> DataFrame:
    """Add an array column with the probability of every domain for each text."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DomainModel(*shared.value)
        for batch in batches:
            if batch.num_rows:
                found = domain_probabilities(known, batch.column("text").to_pylist())
                yield batch.append_column(name, pa.array(list(found), pa.list_(pa.float64())))

    return docs.mapInArrow(add, docs.withColumn(name, F.array(F.lit(0.0))).schema)
