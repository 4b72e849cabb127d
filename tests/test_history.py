"""The dated tree history equals the tree of every single day."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gondola import jobs
from gondola.operators.hierarchy import ancestor_at_level
from gondola.operators.history import LEVEL_IDS, article_classification_history
from gondola.sources.tables import read_table
from tests.test_hierarchy import SCHEMA

FIRST, LAST = dt.date(2025, 1, 1), dt.date(2025, 1, 12)


def _random_links(rng: random.Random) -> list[tuple]:
    """Made-up links with gaps, overlaps, null bounds, skipped levels and cycles."""
    rows = []
    for child in range(1, 61):
        level = 8 if child > 30 else 1 + child % 7
        for _ in range(rng.randint(0, 4)):
            start = dt.datetime(2024, 12, 25) + dt.timedelta(hours=rng.randint(0, 24 * 20))
            end = None if rng.random() < 0.05 else start + dt.timedelta(hours=rng.randint(-24, 24 * 15))
            parent = None if level == 1 else rng.randint(1, 30)
            rows.append((child, 1 if rng.random() < 0.95 else 2, level, str(child), parent, start, end))
    return rows


def _on_day(rows: list[tuple], day: dt.date) -> dict[int, tuple]:
    chosen: dict[int, tuple] = {}
    for child, tree, level, _, parent, start, end in rows:
        if tree == 1 and end is not None and start.date() <= day <= end.date():
            rank = (start, -(parent or 0))
            if child not in chosen or rank > chosen[child][0]:
                chosen[child] = rank, level, parent
    found = {}
    for child, (_, level, up) in chosen.items():
        nodes: dict[int, int] = {}
        passed = set()
        while level == 8 and up is not None and up in chosen and up not in passed:
            passed.add(up)
            nodes.setdefault(chosen[up][1], up)
            up = chosen[up][2]
        place = tuple(nodes.get(n) for n in range(2, 8))
        if any(place):
            found[child] = place
    return found


def test_history_equals_a_walk_on_each_day(spark):
    rows = _random_links(random.Random(4))
    got = article_classification_history(spark.createDataFrame(rows, SCHEMA), FIRST, LAST).collect()
    days = [FIRST + dt.timedelta(days=i) for i in range((LAST - FIRST).days + 1)]
    for day in days:
        held = [r for r in got if r.from_day <= day <= r.to_day]
        assert len({r.article_id for r in held}) == len(held)
        assert {r.article_id: tuple(r[c] for c in LEVEL_IDS) for r in held} == _on_day(rows, day)
    runs = {(r.article_id, r.from_day): r for r in got}
    for r in got:
        assert FIRST <= r.from_day <= r.to_day <= LAST
        after = runs.get((r.article_id, r.to_day + dt.timedelta(days=1)))
        assert after is None or any(after[c] != r[c] for c in LEVEL_IDS)


def test_history_of_no_links_is_empty(spark):
    assert article_classification_history(spark.createDataFrame([], SCHEMA), FIRST, LAST).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_of_the_catalogue_on_single_days(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    dated = jobs.article_classification_history(spark, base).checkpoint()
    for day in (dt.date(2022, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 12, 31)):
        held = dated.where(F.lit(day).between(F.col("from_day"), F.col("to_day")))
        levels = held.select("article_id", F.explode(F.array(*[
            F.struct(F.lit(n).alias("level"), F.col(c).alias("node_id")) for n, c in enumerate(LEVEL_IDS, 2)])).alias("x")
        ).select("article_id", "x.*").where("node_id is not null")
        wanted = ancestor_at_level(read_table(spark, base, "hierarchy_link"), day)
        assert levels.exceptAll(wanted).isEmpty() and wanted.exceptAll(levels).isEmpty()
