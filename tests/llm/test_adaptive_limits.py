"""Limits of the text rules follow each group; all texts are made up."""

from __future__ import annotations

import random

import pytest

from gondola.llm.adaptive_rules import RULES, apply_adaptive_rules
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string"


def _lines(seed: int, n: int, between: str = "") -> str:
    return f"\n{between}".join(prose(seed * 100 + i, 6) for i in range(n))


OUTLIERS = {
    "symbol_share": prose(1, 60) + " ### $$$ ***" * 3,
    "capital_share": prose(2, 60).title().replace("N", "n") + " SALE",
    "repeat_share": " ".join([prose(3, 60), prose(4, 9), prose(5, 9), prose(4, 9)]),
    "dup_line_share": _lines(6, 12, between="read on\n"),
}


@pytest.mark.parametrize("rule", [r.name for r in RULES])
def test_every_rule_rejects_a_text_that_passes_the_base_test(spark, rule):
    rows = [(i, _lines(i + 10, 10), "xx", "s") for i in range(250)] + [(999, OUTLIERS[rule], "xx", "s")]
    got = {r.doc_id: r for r in apply_adaptive_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not got[999].base_failed and not got[999].kept and rule in got[999].failed_rules
    assert all(got[i].kept for i in range(250))


def test_limits_differ_by_group_and_small_groups_take_those_of_their_language(spark):
    dice = random.Random(1)

    def shouted(i, share):
        return " ".join(w.upper() if dice.random() < share else w for w in prose(i, 80).split())

    # One source writes a fifth to two fifths of its words in capitals, the other none.
    rows = [(i, shouted(i, 0.2 + i % 10 / 50), "xx", "loud") for i in range(400)]
    rows += [(1000 + i, prose(i, 80), "xx", "calm") for i in range(400)]
    rows += [(2000, shouted(7, 0.35), "xx", "calm"), (2001, shouted(7, 0.35), "xx", "loud"), (2002, shouted(7, 0.35), "xx", "new"),
             (2003, shouted(7, 0.35), "yy", None)]
    kept = {r.doc_id: r.kept for r in apply_adaptive_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (kept[2000], kept[2001], kept[2002], kept[2003]) == (False, True, True, True)
    assert sum(kept[i] for i in range(400)) > 390 and all(kept[1000 + i] for i in range(400))
