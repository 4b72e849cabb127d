"""Planning jobs against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import unicodedata
from collections import Counter
from decimal import Decimal

import pytest
from gondola import planning_sql as sql
from gondola.jobs import REVIEW_DAY
from gondola.operators.difference import table_difference
from gondola.plans import costing, planning
from gondola.plans.linkage import vendor_record_linkage
from gondola.sinks.clustered import read_matching, write_clustered
from gondola.sources.tables import Tables
from tests.compare import duck, rows_of
from tests.conftest import data_dir
MOVES = ("movement_id long, site_id long, unit_id long, movement_type int, moved_at timestamp_ntz, quantity decimal(12,3), "
         "cost_amount decimal(18,4)")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def test_fifo_by_hand(spark):
    """Oversold stock, a sale that spans lots and months, a copy, goods that came after their sale, and goods without cost."""
    day = [dt.datetime(2024, m, d) for m, d in ((1, 5), (1, 20), (2, 3), (3, 1), (3, 2))]
    rows = [(1, 1, 1, 1, day[0], "10", "20"), (2, 1, 1, 1, day[2], "10", "50"), (3, 1, 1, 150, day[1], "-4", None),
            (4, 1, 1, 150, day[3], "-9", "7"), (4, 1, 1, 150, day[3], "-9", "7"), (5, 1, 1, 2, day[4], "-1", None),
            (6, 1, 2, 150, day[0], "-3", None), (7, 1, 2, 1, day[4], "2", "5"),
            (8, 2, 1, 1, day[0], "0.5", None), (9, 2, 1, 50, day[0], "0", None), (10, 3, 1, 50, day[0], "0", None)]
    moves = spark.createDataFrame([(*r[:5], Decimal(r[5]), r[6] and Decimal(r[6])) for r in rows], MOVES)
    got = {(r[0], r[1]): tuple(map(float, r[2:])) for r in costing.fifo_stock_valuation(moves).collect()}
    # Sales take 4 and then 6 at 2.00 and 3 at 5.00; the return takes one more at 5.00.
    assert got == {(1, 1): (6, 30, 13, 35, 0), (1, 2): (0, 0, 3, 5, 1), (2, 1): (0.5, 0, 0, 0, 0), (3, 1): (0, 0, 0, 0, 0)}
    assert costing.fifo_stock_valuation(moves.limit(0)).count() == 0


def test_weekly_revenue_adds_up_to_the_sales(spark, base):
    weekly = planning.weekly_revenue(Tables(spark, base), REVIEW_DAY)
    total = duck(base).execute(f"""
        SELECT -SUM(COALESCE(gross_amount, 0))::DOUBLE FROM (SELECT DISTINCT * FROM stock_movement) JOIN article_unit USING (unit_id)
        WHERE movement_type = 150 AND moved_at < DATE '2025-10-13' AND article_id IN
              (SELECT article_id FROM {sql._ancestors(sql._TREE)} WHERE level = 4)""").fetchone()[0]
    assert abs(weekly.agg({"revenue": "sum"}).first()[0] - total) < 1e-4


def test_sets_of_articles_have_exact_counts(spark):
    orders = [{1, 2, 3}] * 20 + [{1, 2}] * 5 + [{4}] * 30 + [{2, 3, 5}] * 19 + [{4, 5}]
    lines = [(n, k % 3, article, None) for n, order in enumerate(orders) for k, article in enumerate([*order, *order])]
    table = spark.createDataFrame(lines, "order_id long, line_no int, article_id long, ordered_qty int")
    counts = Counter(s for o in orders for k in range(2, 4) for s in itertools.combinations(sorted(o), k))
    want = {s: n for s, n in counts.items() if n >= 20}
    got = {tuple(r.articles): r.order_count for r in planning.articles_ordered_together(table).collect()}
    assert got == want == {(1, 2): 25, (1, 3): 20, (2, 3): 39, (1, 2, 3): 20}
    assert planning.articles_ordered_together(table, min_share=0.35).count() == 1
    assert planning.articles_ordered_together(table.limit(0)).count() == 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(raw: bytes | None) -> str:
    try:
        name = (raw or b"").decode()
    except UnicodeDecodeError:
        name = raw.decode("latin-1")
    name = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return " ".join(name.split())


def test_all_similar_vendor_names_are_found(spark):
    # Made-up names: short ones, repeated letters, accents, Latin-1 bytes, odd spacing, null and empty.
    names = ["a", "b", "ab", "abc", "xyz", "aaaaaaa", "aaaaaaaaa", "aaaaaaaaaa", "", None, "  ", "Société  du Port", "SOCIETE DU PORT ",
             "societe du porc", "Sociéte dupont", "Sociedu port", "Port du societe", "mills", "smile", "smiles", "mlls"]
    rows = [(i, f"{i % 7:06d}", None if n is None else n.encode()) for i, n in enumerate(names)] + [(50, "000001", "Été".encode("latin-1")),
                                                                                                (51, "000001", b"ete")]
    table = spark.createDataFrame(rows, "vendor_id long, vendor_code string, vendor_name binary")
    plain = {i: _plain(n) for i, _, n in rows}
    code = {i: c for i, c, _ in rows}
    want = sorted((a, b, code[a], code[b], d) for a, b in itertools.combinations(sorted(plain), 2) if plain[a] and plain[b]
                  if (d := _distance(plain[a], plain[b])) <= 2)
    assert sorted(map(tuple, vendor_record_linkage(table).collect())) == want


def test_one_value_reads_only_files_that_may_hold_it(spark, tmp_path):
    rows = [(i % 40, i * 7919 % 1000, None if i % 50 == 0 else f"t{i}") for i in range(4000)]
    table = spark.createDataFrame(rows, "a int, b int, c string")
    files = write_clustered(table, ["a", "b"], str(tmp_path / "t"))
    found = read_matching(spark, str(tmp_path / "t"), "a", 7)
    assert rows_of(found.collect()) == rows_of(r for r in rows if r[0] == 7)
    assert len(found.inputFiles()) <= files.count() / 2
    assert read_matching(spark, str(tmp_path / "t"), "a", 99).count() == 0
    assert os.path.isdir(tmp_path / "t" / "value_ranges")
    assert write_clustered(table.limit(0), ["a", "b"], str(tmp_path / "none")).count() == 0


def test_difference_counts_copies_and_nulls(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y"), (None, "1")], "a int, b string")
    new = spark.createDataFrame([(1, None), (2, "x"), (4, "z"), (4, "z"), (1, "")], "a long, b string")
    got = {tuple(r) for r in table_difference(old, new).collect()}
    assert got == {(1, None, 2, 1, "repeated"), (3, "y", 1, 0, "deleted"), (None, "1", 1, 0, "deleted"),
                   (4, "z", 0, 2, "inserted"), (1, "", 0, 1, "inserted")}
    assert {(*r[:2], r[3], r[2]) for r in table_difference(new, old).collect()} == {r[:4] for r in got}
    assert table_difference(new, new.repartition(5)).count() == 0
