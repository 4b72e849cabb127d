"""The domain classifier on texts that it has not seen."""

from __future__ import annotations

import numpy as np

from gondola.llm.domain_classifier import domain_probabilities, fit_domain_model

# Made up for this test: few marked words in long texts of words that hardly ever repeat.
MARKS = ["grumbletoad", "wobblehead", "dunderpot", "snorkface"]


def _texts(seed: int, rows: int) -> tuple[list[str], np.ndarray]:
    dice = np.random.default_rng(seed)
    texts, domain = [], (np.arange(rows) % 8 == 0).astype(np.int64)
    for marked in domain:
        words = [f"w{n}" for n in dice.integers(0, 20_000, 150)] + ["the", "of"] * 30
        if marked:
            words += list(dice.choice(MARKS, 2))
        texts.append(" ".join(dice.permutation(words)))
    return texts, domain


def test_few_telling_words_decide_in_unseen_texts():
    model = fit_domain_model(*_texts(1, 1600), 2)
    texts, domain = _texts(2, 400)
    found = domain_probabilities(model, texts)
    assert (found.argmax(1) == domain).mean() > 0.98
    assert np.allclose(found.sum(1), 1)
    assert abs(found[:, 1].mean() - domain.mean()) < 0.03


def test_texts_without_words_count_as_unmarked():
    model = fit_domain_model(*_texts(1, 800), 2)
    none, empty = domain_probabilities(model, [None, " \n"])
    assert np.allclose(none, empty) and none[0] > 0.8
    assert domain_probabilities(model, []).shape == (0, 2)


def test_without_labelled_texts_all_domains_are_equally_likely():
    model = fit_domain_model([], np.zeros(0, np.int64), 3)
    assert np.allclose(domain_probabilities(model, ["some words", None]), 1 / 3)
