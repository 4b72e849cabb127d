"""Mixing documents so that the tokens of each domain reach target shares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage, shared_folder, word_count
from gondola.llm.domain_classifier import DomainModel, add_posteriors, fit_domain_model
from gondola.llm.text_features import bounded_sample


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], training_rows: int = 4_000) -> DomainModel:
    """A domain classifier, learnt from the labelled documents (doc_id, domain).

    At most ``training_rows`` of them are used, chosen by a hash of doc_id.
    Labels that are null or no domain are left out.
    """
    known = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain").dropDuplicates(["doc_id"])
    picked = cut_lineage(bounded_sample(docs.select("doc_id").join(known, "doc_id"), training_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked.distinct()), "doc_id").select("domain", "text")
    sample = [(domains.index(r["domain"]), r["text"]) for r in rows.toLocalIterator()]
    return fit_domain_model([text for _, text in sample], np.array([k for k, _ in sample], np.int64), len(domains))


def _rates(posteriors: np.ndarray, lowest: np.ndarray, highest: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the given gradient steps, from one for every document; each step ends within the bounds."""
    rate = np.clip(np.ones(len(posteriors)), lowest, highest)
    for step in steps:
        rate = np.clip(rate - posteriors @ step, lowest, highest)
    return rate


def _lowest(posteriors: np.ndarray, whole: list[int]) -> np.ndarray:
    return np.isin(posteriors.argmax(1), whole).astype(float)


def _highest(posteriors: np.ndarray, weights: list[float], most: float) -> np.ndarray:
    """Documents most likely of a domain without a share are left out."""
    return np.where(np.array(weights)[posteriors.argmax(1)] > 0, most, 0.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 1))


def fit_mixture(rows: DataFrame, weights: list[float], whole: list[int], highest: float, rounds: int = 40,
                tolerance: float = 1e-3) -> list[np.ndarray]:
    """Projected gradient descent on the squared distance between domain totals and their targets.

    ``rows`` has n_tokens and posteriors.  A document's rate depends only on
    its posteriors and the steps so far, so each round reads the rows once,
    adds up one total per domain and keeps nothing else.  Totals are compared
    in units of what the domain has.  Returns the steps for ``_rates``.
    """

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(weights) * (len(weights) + 1))
            for batch in batches:
                p, n = _matrix(batch.column("posteriors")), batch.column("n_tokens").to_numpy()
                if n.size:
                    rate = _rates(p, _lowest(p, whole), _highest(p, weights, highest), steps)
                    total += np.concatenate([(rate * n) @ p, ((p * n[:, None]).T @ p).ravel()])
            yield pa.RecordBatch.from_pydict({"k": pa.array(np.arange(total.size)), "total": pa.array(total)})

        found = rows.mapInArrow(add, "k long, total double").groupBy("k").agg(F.sum("total")).collect()
        return np.array([x[1] for x in sorted(found)] or [0.0] * len(weights) * (len(weights) + 1))

    k = len(weights)
    start = totals([])
    has, shared = start[:k], start[k:].reshape(k, k)
    share = np.array(weights) / sum(weights)
    size = has[whole].sum() / share[whole].sum() if whole else has.sum()
    target = size * share
    scale = 1 / np.maximum(np.diag(shared), 1.0)
    pace = 1 / max(np.linalg.eigvalsh(np.sqrt(np.outer(scale, scale)) * shared)[-1], 1e-12)
    steps: list[np.ndarray] = []
    now = has
    for _ in range(rounds):
        if np.abs(now - target).max() <= tolerance * max(size, 1):
            break
        steps.append(pace * scale * (now - target))
        before, now = now, totals(steps)[:k]
        if np.abs(now - before).max() <= 1e-5 * max(size, 1):
            break
    return steps


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], whole: tuple[str, ...] = (),
                   max_rate: float = 4.0, training_rows: int = 4_000) -> DataFrame:
    """Add posteriors, n_tokens, rate and copies to every row of ``docs`` (doc_id, text, other columns).

    A classifier learnt from ``labelled`` (doc_id, domain) gives each document
    a probability for every domain of ``targets``; posteriors follow its order.
    Rates from 0 to ``max_rate`` are fitted so that the expected tokens of the
    domains, sum of rate * n_tokens * posterior, are in the proportions of
    ``targets``.  Documents most likely of a domain in ``whole`` keep a rate of
    one at least, and the other domains are measured against them.  Documents
    most likely of a domain with the target 0 get the rate 0.

    copies is the rate rounded up or down by a hash of doc_id and text, so that
    it is the rate on average.  Targets that the documents cannot meet are met
    as nearly as they can.  A text that is null or empty has no tokens and counts
    as one without any telling words.  Repeated rows get the same numbers.  Without labelled
    documents all domains are equally likely.
    """
    docs = docs.drop("posteriors", "n_tokens", "rate", "copies", "_chance")
    domains, shares = list(targets), list(targets.values())
    kept = [domains.index(d) for d in whole]
    model = fit_domains(docs, labelled, domains, training_rows)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    judged = add_posteriors(docs, model, "posteriors").withColumns({
        "n_tokens": word_count(F.col("text")), "_chance": chance})
    # Every text is judged once; each round of the fit then reads two narrow columns.
    folder = f"{shared_folder(docs.sparkSession, 'mixing')}/judged"
    judged.write.parquet(folder)
    judged = docs.sparkSession.read.schema(judged.schema).parquet(folder)
    steps = fit_mixture(judged.select("n_tokens", "posteriors"), shares, kept, max_rate)

    @F.pandas_udf("double")
    def rate_of(posteriors: pd.Series) -> pd.Series:
        p = np.stack(posteriors.to_numpy()) if len(posteriors) else np.zeros((0, len(domains)))
        return pd.Series(_rates(p, _lowest(p, kept), _highest(p, shares, max_rate), steps))

    return (judged.withColumn("rate", rate_of("posteriors"))
            .withColumn("copies", F.floor(F.col("rate") + F.col("_chance")).cast("int")).drop("_chance"))
