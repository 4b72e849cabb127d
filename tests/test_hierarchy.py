"""Product-tree walks on small hand-made trees, including faulty ones."""

from __future__ import annotations

import datetime as dt

from gondola.operators import hierarchy

AS_OF = dt.datetime(2025, 6, 15, 10, 30)
D = dt.datetime
OPEN = D(2049, 12, 31)
SCHEMA = ("child_id bigint, hierarchy_id int, child_level int, child_code string, parent_id bigint, "
          "valid_from timestamp_ntz, valid_to timestamp_ntz")


def _tree(spark, extra=()):
    # A root, one node per level 2..7, and articles under the level-7 node.
    rows = [(1, 1, 1, "ROOT", None, D(2015, 1, 1), OPEN)]
    for level in range(2, 8):
        rows.append((level, 1, level, f"N{level}", level - 1, D(2015, 1, 1), OPEN))
    rows += list(extra)
    return spark.createDataFrame(rows, SCHEMA)


def test_full_path_gives_six_levels(spark):
    hl = _tree(spark, [(100, 1, 8, "A100", 7, D(2020, 1, 1), OPEN)])
    got = sorted((r.level, r.node_id) for r in hierarchy.ancestor_at_level(hl, AS_OF).collect())
    assert got == [(n, n) for n in range(2, 8)]


def test_reclassification_follows_run_day(spark):
    hl = _tree(spark, [
        (100, 1, 8, "A100", 7, D(2020, 1, 1), D(2025, 6, 14, 23, 0)),   # ended yesterday
        (100, 1, 8, "A100", 6, D(2025, 6, 15, 18, 0), OPEN),            # valid from 18:00 today
    ])
    got = sorted((r.level, r.node_id) for r in hierarchy.ancestor_at_level(hl, AS_OF).collect())
    assert got == [(n, n) for n in range(2, 7)]


def test_two_valid_parents_pick_latest_then_lowest(spark):
    hl = _tree(spark, [
        (100, 1, 8, "A100", 7, D(2020, 1, 1), OPEN),
        (100, 1, 8, "A100", 6, D(2021, 1, 1), OPEN),
        (200, 1, 8, "A200", 7, D(2021, 1, 1), OPEN),
        (200, 1, 8, "A200", 6, D(2021, 1, 1), OPEN),
    ])
    anc = hierarchy.ancestor_at_level(hl, AS_OF)
    lvl7 = {r.article_id: r.node_id for r in anc.where("level = 7").collect()}
    assert 100 not in lvl7 and 200 not in lvl7
    assert anc.where("article_id = 100").count() == 5


def test_broken_path_and_other_hierarchy(spark):
    hl = _tree(spark, [
        (100, 1, 8, "A100", 999, D(2020, 1, 1), OPEN),   # parent unknown: nothing reached
        (300, 2, 8, "A300", 7, D(2020, 1, 1), OPEN),     # other hierarchy: ignored
    ])
    assert hierarchy.ancestor_at_level(hl, AS_OF).count() == 0


def test_deep_and_cyclic_paths_end(spark):
    # Made-up faulty structure: a chain of 12 nodes and a two-node cycle.
    rows = [(1000 + i, 1, 3, f"C{i}", 1000 + i + 1, D(2015, 1, 1), OPEN) for i in range(12)]
    rows.append((1012, 1, 1, "CROOT", None, D(2015, 1, 1), OPEN))
    rows += [(2001, 1, 4, "X", 2002, D(2015, 1, 1), OPEN), (2002, 1, 4, "Y", 2001, D(2015, 1, 1), OPEN)]
    hl = spark.createDataFrame(rows, SCHEMA)
    closure = {(r.descendant_id, r.ancestor_id): r.distance for r in hierarchy.hierarchy_closure(hl, AS_OF).collect()}
    assert closure[(1000, 1012)] == 12
    assert closure[(2001, 2002)] == 1 and closure[(2001, 2001)] == 2
    assert len(closure) == sum(range(1, 13)) + 4
    check = {r.child_id: (r.child_level, r.depth) for r in hierarchy.hierarchy_level_check(hl, AS_OF).collect()}
    assert check[1000] == (3, 13) and check[2001] == (4, None)
