"""Quality classifier without hand-made labels: weak labellers, expectation-maximisation, linear scorer."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.text_features import add_probabilities, bounded_sample, feature_indices, fit_softmax
from gondola.llm.words import span_hashes, text_bytes, word_spans

GOOD, BAD, SILENT = "+", "-", "0"
_SYMBOL, _CAPITAL, _LETTER, _MARK = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>{}=~^\\")] = True
_CAPITAL[ord("A"):ord("Z") + 1] = True
_LETTER[ord("a"):ord("z") + 1] = _LETTER[128:] = True
_LETTER |= _CAPITAL
_MARK[list(b"!?*|")] = True


def heuristic_votes(text: str | None) -> str:
    """One character per labeller: good, bad or silent; all are silent on a text without words.

    In order: many symbols; many capitals; words that repeat the one before;
    words without a letter; marks such as ! per word; few different words;
    and, the only one to vote good as well, letters in ordinary words that do
    not repeat.
    """
    data = text_bytes(text)
    starts, ends = word_spans(data)
    n = starts.size
    if not n:
        return SILENT * 7
    chars = int((ends - starts).sum())
    words = span_hashes(data, starts, ends)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    letter_share = (letters[ends] - letters[starts]) / (ends - starts)
    echo = (words[1:] == words[:-1]).sum() / n
    bad = (
        _SYMBOL[data].sum() > 0.06 * chars,
        _CAPITAL[data].sum() > 0.30 * chars,
        echo > 0.20,
        (letter_share == 0).sum() > 0.40 * n,
        _MARK[data].sum() > 0.40 * n,
        n > 30 and np.unique(words).size < 2 * np.sqrt(n),
    )
    ordinary = (letter_share >= 0.6).mean()
    prose = GOOD if ordinary > 0.9 and echo < 0.05 else BAD if ordinary < 0.5 else SILENT
    return "".join(BAD if b else SILENT for b in bad) + prose


def estimate_accuracies(patterns: list[str], counts: np.ndarray, prior: float = 0.6,
                        rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: how often each labeller is right when it votes.

    Returns the probability that a document with each pattern is good, and the
    accuracies.  Every labeller starts as right in four votes of five and
    counts as better than chance; else, in a corpus of mostly good texts, those
    that only find faults would come out as always wrong.  ``prior`` is the
    probability that a document without votes is good.
    """
    votes = np.array([[{GOOD: 1, BAD: -1, SILENT: 0}[v] for v in p] for p in patterns], float)
    accuracy, good = np.full(votes.shape[1], 0.8), np.full(len(patterns), prior)
    for _ in range(rounds):
        logit = np.log(prior / (1 - prior)) + votes @ np.log(accuracy / (1 - accuracy))
        update = 1 / (1 + np.exp(-logit))
        right = np.where(votes > 0, update[:, None], 1 - update[:, None]) * (votes != 0) * counts[:, None]
        accuracy = np.clip((right.sum(0) + 4) / ((votes != 0).T @ counts + 5), 0.6, 0.999)
        if np.abs(update - good).max() < 1e-7:
            break
        good = update
    return update, accuracy


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = Counter(heuristic_votes(t.as_py()) for batch in batches for t in batch.column("text"))
    yield pa.RecordBatch.from_pydict({"votes": pa.array(list(seen), pa.string()),
                                      "n": pa.array(list(seen.values()), pa.int64())})


def score_quality(docs: DataFrame, threshold: float = 0.5, training_rows: int = 4_000) -> DataFrame:
    """Add quality_score (0 to 1) and keep to every row of ``docs`` (doc_id, text and any other columns).

    The votes on all documents give the labellers' accuracies.  At most
    ``training_rows`` documents, chosen by a hash of doc_id, then train the
    scorer towards their posterior probabilities.  A text that is null or has
    no word scores 0 and is not kept.  Equal texts score alike.  Columns of
    ``docs`` named like the added ones are replaced.  An empty table gives an
    empty result.
    """
    docs = docs.drop("quality_score", "keep", "_probabilities")
    # There are at most 2^6 * 3 vote patterns, however many documents.
    seen = (docs.select("text").mapInArrow(_count_votes, "votes string, n long")
            .groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect())
    patterns = [r["votes"] for r in seen]
    posterior = {}
    if patterns:
        good, _ = estimate_accuracies(patterns, np.array([r["n"] for r in seen], float))
        posterior = dict(zip(patterns, good, strict=True))
    sample = [r["text"] for r in bounded_sample(docs.select("doc_id", "text"), training_rows).toLocalIterator()]
    good = np.array([posterior[heuristic_votes(t)] for t in sample])
    weights = fit_softmax([feature_indices(t) for t in sample], np.stack([1 - good, good], axis=1))
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    scored = add_probabilities(docs, weights, "_probabilities")
    return (scored.withColumn("quality_score", F.when(has_words, F.col("_probabilities")[1]).otherwise(0.0))
            .withColumn("keep", F.col("quality_score") >= threshold).drop("_probabilities"))
