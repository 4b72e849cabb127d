"""Secret scan, periodic runs and ranked search against brute force on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from gondola.llm import secret_tagger
from gondola.llm.periodic_runs import WaveletTree, collapse_periodic_runs, report_runs
from gondola.llm.secret_tagger import find_secrets, train_tagger
from gondola.llm.signature_search import search_documents
from tests.llm.test_text_operators import DOCS, ODD, prose, words


def _runs(w: list[str]) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place."""
    found = set()
    for period in range(1, len(w) // 4 + 1):
        i = 0
        while i < len(w) - period:
            j = i
            while j < len(w) - period and w[j] == w[j + period]:
                j += 1
            run = w[i:j + period]
            smallest = next(q for q in range(1, period + 1) if run[q:] == run[:-q])
            if len(run) >= max(6, 4 * period) and smallest == period:
                found.add((i, len(run), period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_those_of_trying_every_period(spark):
    dice = random.Random(3)
    rows = list(ODD)
    for i in range(400):
        text = []
        while len(text) < dice.randint(0, 80):
            unit = dice.choices("abcdef"[:dice.choice([1, 2, 6])], k=dice.randint(1, 9))
            text += (unit * 9)[:dice.randint(1, 7 * len(unit))]
        rows.append((i, dice.choice([" ", "\n", " \t"]).join(text)))
    rows += [(1000, "x " * 30_000 + "y"), (1001, "é è " * 5)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], DOCS + ", runs string")
    got = collapse_periodic_runs(docs).collect()
    assert len(got) == len(rows)
    texts = {}
    for i, text in rows:
        texts.setdefault(i, text)
    for r in got:
        w = words(texts[r.doc_id])
        want = _runs(w) if r.doc_id != 1000 else [(0, 30_000, 1)]
        assert [tuple(x) for x in r.runs] == want
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert r.text == (None if texts[r.doc_id] is None else " ".join(x for k, x in enumerate(w) if k not in gone))
    report = {r.doc_id: r for r in report_runs(docs).collect()}
    assert tuple(report[1000])[1:6] == (1, 0, 30_000, 1, 30_000_000)
    assert tuple(report[900])[1:6] == (0, None, None, None, None)
    assert report_runs(docs.limit(0)).count() == 0


def test_wavelet_tree_counts_and_picks_like_sorting():
    rng = np.random.default_rng(1)
    values = rng.permutation(500)
    tree = WaveletTree(values)
    low = rng.integers(0, 400, 200)
    high = low + rng.integers(1, 100, 200)
    limit, place = rng.integers(0, 500, 200), rng.integers(0, high - low)
    ranges = [np.sort(values[a:b]) for a, b in zip(low, high, strict=True)]
    assert tree.count_below(low, high, limit).tolist() == [int((r < x).sum()) for r, x in zip(ranges, limit, strict=True)]
    assert tree.pick(low, high, place).tolist() == [r[k] for r, k in zip(ranges, place, strict=True)]


def _ranked(rows, queries, top=20):
    """Score every document for every query."""
    def terms(text):
        return Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    docs = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in rows) if c]
    total, held = sum(n for *_, n in docs), Counter(w for _, c, _ in docs for w in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c, n in docs:
            m = 75 + 25 * n * len(docs) // total
            score = sum(k * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, k in terms(text).items() if w in c)
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_ranks_like_scoring_every_document(spark):
    # Made up: copies that tie, one word very often, capitals, accents and a text without letters or digits.
    rows = [(i, prose(i, 5 + i % 90)) for i in range(700)] + [(2000 + i, prose(7, 40)) for i in range(30)] + [
        (3000, "ban " * 5000), (3001, "Été BAN été-ban İ"), (3002, "--- ?!")] + [r for r in ODD if r[0] != 904]
    queries = [(i, prose(i * 31, 12)) for i in range(60)] + [(100, prose(7, 40)), (101, None), (102, ""), (103, "unheardof"),
                                                            (104, "ban ban BAN été"), (105, prose(9, 300))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], DOCS + ", score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = sorted(tuple(r) for r in search_documents(docs, asked.union(asked.limit(3))).collect())
    assert got == _ranked(rows, queries)
    assert search_documents(docs.limit(0), asked).count() == 0
    assert search_documents(docs, asked.limit(0)).count() == 0


def test_search_leaves_most_documents_unscored(spark, monkeypatch):
    """Bounds must exclude documents; else the signatures would be of no use."""
    from gondola.llm import signature_search as s

    rows = [(i, prose(i, 60)) for i in range(3000)]
    texts, scored = [t.encode() for _, t in rows], []
    blocks = [s._build_block([i for i, _ in rows[k:k + 500]], texts[k:k + 500]) for k in range(0, 3000, 500)]
    weights = dict.fromkeys(np.unique(s._terms(texts)[0]).tolist(), 1000)
    query = Counter(s._terms([prose(5, 60).encode()])[0].tolist())
    original = s._terms
    monkeypatch.setattr(s, "_terms", lambda found: scored.append(len(found)) or original(found))
    import pyarrow as pa

    scan = s._scan([s._Group([(0, query)], weights)], 1, 3000, 180_000, 20)
    best = pa.Table.from_batches(scan(pa.RecordBatch.from_pylist([b]) for b in blocks)).to_pylist()
    assert best[0]["doc_id"] == 5 and len(best) == 20
    assert sum(scored[1:]) < 0.5 * 2500


def test_known_secrets_are_reported_where_they_stand(spark):
    # None of these values is a real credential.
    rows = [(1, "é token = \"" + "ab12" * 10 + "\" x"), (2, "Password: short secret=longer_value"), (3, "AKIA" + "Q7" * 8),
            (4, "AKIA" + "Q7" * 7), (5, "ſecret=abcdefgh toKen=abcdefgh"), (6, "secret:token:abcdefgh"),
            (7, "0123456789abcdef01234567 0123456789abcdef0123456")] + ODD
    docs = spark.createDataFrame([(*r, "mine") for r in rows], DOCS + ", secrets string")
    got = {r.doc_id: [tuple(s) for s in r.secrets if s.kind != "tagged"] for r in find_secrets(docs).collect()}
    assert got[1] == [("assign", 2, 51), ("hex", 11, 51)]
    assert got[2] == [("assign", 16, 35)] and got[3] == [("access", 0, 20)] and got[7] == [("hex", 0, 24)]
    assert not any(got[i] for i in (4, 5, 6, 900, 901, 902, 903, 904))
    assert find_secrets(docs.limit(0)).count() == 0


def test_tagger_finds_secrets_held_back_and_leaves_prose_alone():
    dice = random.Random(8)
    tagger = train_tagger([prose(i, 80) + f" mail{i}@example.com 4{i:015d}" for i in range(600)])
    held_back = [secret_tagger._training_text(prose(1000 + i, 80), dice) for i in range(300)]
    found = secret_tagger._tagged_spans(tagger, [t for t, _ in held_back])
    touched = sum(any(a < y and x < b for a, b in found.get(i, []) for x, y in spans) for i, (_, spans) in enumerate(held_back))
    assert touched >= 0.9 * len(held_back)
    ordinary = [(prose(2000 + i, 80) + f" mail{i}@example.com 4{i:015d} 10.2.{i % 250}.7").encode() for i in range(300)]
    assert len(secret_tagger._tagged_spans(tagger, ordinary)) <= 3


def test_tags_have_the_highest_score_of_all_paths():
    import itertools

    rng = np.random.default_rng(4)
    tagger = secret_tagger.SecretTagger()
    tagger.weights, tagger.steps = rng.normal(size=tagger.weights.shape), rng.normal(size=(3, 3))
    texts = [prose(i, i % 7).encode() for i in range(40)]
    tokens = secret_tagger.Tokens(texts)
    tags, own, steps = tagger.tag(tokens), tagger.emissions(tokens.features), tagger.transitions()
    for i in range(len(texts)):
        at = np.flatnonzero(tokens.text == i)

        def score(path):
            return sum(steps[a, b] + own[t, b] for a, b, t in zip((0, *path), path, at, strict=False))

        if at.size:
            best = max(score(p) for p in itertools.product(range(3), repeat=at.size))
            assert abs(score(tuple(tags[at])) - best) < 1e-9
