"""Filtering, deduplication and licence scans against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gondola.llm.adaptive_rules import apply_adaptive_rules
from gondola.llm.license_scan import TEMPLATES, scan_licenses
from gondola.llm.line_runs import remove_repeated_runs
from gondola.llm.similar_texts import similar_classes
from gondola.llm.weak_labels import estimate_accuracies, score_quality

WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "ma", "ne", "po", "ri", "sa") for b in ("n", "lt", "rk", "s", "m", "v")]
DOCS = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def changed(text: str, share: float, seed: int) -> str:
    dice = random.Random(seed)
    return " ".join(f"x{dice.random()}" if dice.random() < share else w for w in text.split())


# Made up for these tests: null, empty and blank texts, one word, a repeated row and odd white space.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "word"), (904, prose(1, 30)), (904, prose(1, 30)), (905, "a b \x0bc")]


def test_quality_separates_prose_from_junk(spark):
    junk = ["BUY!!! NOW!!! $$$ " * 15, "|| ## 00 %% " * 20, "spam spam spam spam " * 12]
    rows = [(i, prose(i, 60)) for i in range(60)] + [(100 + i, f"{junk[i % 3]}{i}") for i in range(15)] + ODD
    docs = spark.createDataFrame([(*r, "mine") for r in rows], DOCS + ", keep string")
    got = {}
    for r in score_quality(docs).collect():
        got.setdefault(r.doc_id, set()).add((r.quality_score, r.keep))
    assert all(len(v) == 1 for v in got.values())
    kept = {k for k, v in got.items() if next(iter(v))[1]}
    assert set(range(60)) <= kept and not kept & set(range(100, 115)) and not kept & {900, 901, 902}
    assert score_quality(docs.limit(0)).count() == 0


def test_estimated_accuracies_follow_the_votes():
    import numpy as np

    # Two labellers that agree outweigh one that votes against them half the time.
    good, accuracy = estimate_accuracies(["+++", "++-", "---", "--+"], np.array([40.0, 40.0, 40.0, 40.0]))
    assert good[0] > 0.9 and good[1] > 0.9 and good[2] < 0.1 and good[3] < 0.1
    assert accuracy[0] > accuracy[2] and accuracy[1] > accuracy[2]


def _classes_by_brute_force(rows):
    def shingled(text):
        w = words(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingled(t) for _, t in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((doc_id, smallest[find(i)], links[i]) for i, (doc_id, _) in enumerate(rows))


def test_similar_classes_equal_brute_force(spark):
    rows = [(i, prose(i, 40)) for i in range(60)]
    rows += [(100 + i, changed(prose(i % 12, 40), 0.02 * (i % 4), i)) for i in range(60)]
    # More near copies than a bucket holds, and as many exact ones.
    rows += [(300 + i, prose(7, 80) + f" end{i}") for i in range(130)] + [(500 + i, prose(8, 50)) for i in range(130)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + ODD], DOCS + ", key int")
    got = sorted(tuple(r) for r in similar_classes(docs).collect())
    assert got == _classes_by_brute_force(rows + ODD)
    assert similar_classes(docs.limit(0)).count() == 0


def test_repeated_passages_go_and_the_first_copy_stays(spark):
    passage = "\n".join(prose(70 + i, 15) for i in range(5))
    short = "\n".join(prose(80 + i, 10) for i in range(4))
    rows = [(1, f"{prose(1, 12)}\n{passage}\n{prose(2, 12)}"), (2, f"{prose(3, 12)}\n\n{passage}"), (3, passage),
            (4, f"{short}\n{prose(4, 12)}"), (5, f"{short}\n{prose(5, 12)}"), (6, f"  {passage}\n{prose(6, 70)}\n{passage}"),
            (7, prose(9, 60)), (8, prose(9, 60))]
    docs = spark.createDataFrame([(*r, 0) for r in rows + ODD], DOCS + ", lines_removed int")
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_runs(docs).collect()}
    text = dict(rows + ODD)
    assert got[2] == (f"{prose(3, 12)}\n", 5) and got[3] == ("", 5) and got[6] == (prose(6, 70), 10) and got[8] == ("", 1)
    assert all(got[i] == (text[i], 0) for i in text if i not in (2, 3, 6, 8))
    assert remove_repeated_runs(docs).count() == len(rows + ODD)
    assert remove_repeated_runs(docs.limit(0)).count() == 0


def test_rule_measures_equal_plain_python(spark):
    repeated = prose(3, 9)
    rows = [(i, prose(i, 25 + i)) for i in range(40)] + ODD + [
        (200, f"{repeated} {repeated}\n{repeated}\n\n{repeated}"), (201, "# | $ " * 12 + "é😀 word"),
        (202, "\n".join([prose(5, 12)] * 3 + [" "])), (203, "same " * 40)]
    docs = spark.createDataFrame([(*r, None if r[0] % 3 else "en", "web", 5) for r in rows],
                                 DOCS + ", lang string, source string, n_words int")
    got = apply_adaptive_rules(docs).collect()
    assert len(got) == len(rows)
    text = dict(rows)
    for r in got:
        w = words(text[r.doc_id])
        lines = [x for x in (text[r.doc_id] or "").split("\n") if words(x)]
        runs = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        inside = {i + k for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for k in range(8)}
        failed = len(w) < 20 or 100 * len(inside) > 30 * len(w)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text[r.doc_id] or ""), len(lines) - len(set(lines)),
            len(inside), failed), r.doc_id
        assert not (failed and r.kept)
    kept = {r.doc_id for r in got if r.kept}
    assert set(range(40)) <= kept and 201 not in kept
    assert apply_adaptive_rules(docs.limit(0)).count() == 0


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_every_notice_is_found_in_place(spark, number):
    license_id, notice = TEMPLATES[number]
    rows = [(1, f"{prose(1, 3000)} {notice} {prose(2, 50)}"), (2, prose(3, 500)), *ODD]
    found = scan_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in found} == {1}
    assert [r.first_word for r in found if r.license_id == license_id and r.containment == 1.0] == [3000]
