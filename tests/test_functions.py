"""Hand-made edge cases for the column functions, filters and aggregates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gondola.functions.charset import decode_utf8_or_latin1
from gondola.functions.dates import truncate_to_day
from gondola.functions.values import case_fallback, purchase_value
from gondola.operators import filters
from gondola.plans import links, sales

AS_OF = dt.datetime(2025, 6, 15, 10, 30)
D = dt.datetime


def test_charset_fallback_examples(spark):
    rows = [(1, bytes.fromhex("C3A9")), (2, bytes.fromhex("41DB42")), (3, bytes.fromhex("C3A9DB")),
            (4, None), (5, b"")]
    df = spark.createDataFrame(rows, "id int, raw binary")
    got = dict(df.select("id", decode_utf8_or_latin1("raw").alias("t")).collect())
    assert got == {1: "é", 2: "AÛB", 3: "Ã©Û", 4: None, 5: ""}


def test_valid_at_boundaries(spark):
    schema = "link_id bigint, site_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    rows = [
        (1, 7, D(2025, 6, 15, 9, 0), D(2049, 12, 31)),      # starts later on the day: out
        (2, 7, D(2025, 1, 1), D(2025, 6, 15, 0, 0)),         # ends exactly at midnight: in
        (3, 7, None, D(2049, 12, 31)),                       # null bound: out
        (4, 7, D(2025, 1, 1), None),                         # null bound: out
        (5, 7, D(2025, 7, 1), D(2025, 1, 1)),                # end before start: out
        (6, 7, D(2020, 1, 1), D(2030, 1, 1)),                # in
    ]
    df = spark.createDataFrame(rows, schema)
    kept = sorted(r.link_id for r in filters.filter_valid_at(df, AS_OF).collect())
    assert kept == [2, 6]
    report = links.active_links_report(df, 7, AS_OF).collect()
    assert [(r.link_count, r.first_valid_from, r.last_valid_to) for r in report] == \
        [(2, D(2020, 1, 1), D(2030, 1, 1))]
    assert links.active_links_report(df, 8, AS_OF).count() == 0


def test_valid_on_day_uses_whole_days(spark):
    schema = "article_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    rows = [(1, D(2025, 6, 15, 18, 0), D(2049, 12, 31)), (2, D(2025, 1, 1), D(2025, 6, 15, 0, 0)),
            (3, D(2025, 1, 1), D(2025, 6, 14, 23, 59)), (4, None, D(2049, 1, 1))]
    df = spark.createDataFrame(rows, schema)
    assert sorted(r.article_id for r in filters.filter_valid_on_day(df, AS_OF).collect()) == [1, 2]


def test_truncate_keeps_type_and_nulls(spark):
    df = spark.createDataFrame([(D(2025, 3, 4, 13, 5, 6),), (None,), (D(2025, 3, 4),)], "v timestamp_ntz")
    out = df.select(truncate_to_day("v").alias("d"))
    assert out.schema["d"].dataType.simpleString() == "timestamp_ntz"
    assert [r.d for r in out.collect()] == [D(2025, 3, 4), None, D(2025, 3, 4)]


def test_period_is_half_open(spark):
    df = spark.createDataFrame([(1, D(2025, 10, 16)), (2, D(2025, 10, 17)), (3, D(2025, 10, 16, 23, 59))],
                               "movement_id bigint, moved_at timestamp_ntz")
    kept = sorted(r.movement_id for r in filters.filter_period(df, "moved_at", "16/10/2025", "17/10/2025").collect())
    assert kept == [1, 3]
    assert filters.filter_period(df, "moved_at", "17/10/2025", "16/10/2025").count() == 0


def test_in_list_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "site_id bigint")
    assert filters.filter_in_list(df, "site_id", [2, 2, None]).count() == 2
    assert filters.filter_in_list(df, "site_id", []).count() == 0


def test_null_sums_follow_examples(spark):
    schema = ("site_id bigint, unit_id bigint, movement_type int, quantity decimal(12,3), "
              "gross_amount decimal(18,4), tax_amount decimal(18,4), cost_amount decimal(18,4)")
    rows = [(1, 1, 150, Decimal("-1"), Decimal("-120"), Decimal("-20"), Decimal("-70")),
            (1, 1, 150, Decimal("-1"), Decimal("-60"), None, Decimal("-30")),
            (2, 1, 150, Decimal("-1"), None, None, None),
            (1, 1, 17, Decimal("5"), Decimal("1000"), Decimal("1"), Decimal("1"))]
    df = spark.createDataFrame(rows, schema)
    rev = dict((r.site_id, r.net_revenue) for r in sales.net_revenue_by_site(df).collect())
    mar = dict((r.site_id, r.net_margin) for r in sales.net_margin_by_site(df).collect())
    assert rev == {1: Decimal("100.0000"), 2: None}
    assert mar == {1: Decimal("60.0000"), 2: Decimal("0.0000")}


def test_fallback_and_purchase_value(spark):
    schema = ("rq decimal(12,3), rw decimal(12,3), fq decimal(12,3), fw decimal(12,3), "
              "np decimal(14,4), pf decimal(6,3), vt int")
    rows = [(Decimal("0"), Decimal("2.5"), None, Decimal("0.5"), Decimal("10"), Decimal("1"), 1),
            (Decimal("4"), Decimal("9"), Decimal("1"), None, Decimal("10"), Decimal("0.5"), 3),
            (Decimal("4"), Decimal("9"), Decimal("1"), None, Decimal("10"), Decimal("0.5"), 2),
            (None, None, Decimal("1"), None, Decimal("10"), Decimal("1"), 1)]
    df = spark.createDataFrame(rows, schema)
    out = df.select(case_fallback("rq", "rw").alias("r"),
                    purchase_value("rq", "rw", "fq", "fw", "np", "pf", "vt").alias("v")).collect()
    assert [r.r for r in out] == [Decimal("2.5"), Decimal("4"), Decimal("4"), None]
    assert [r.v for r in out] == [Decimal("20"), Decimal("15"), None, None]


def test_catalogue_join_same_rows_broadcast_or_shuffled(spark):
    from gondola.operators.joins import join_catalogue, measured_bytes

    # One hot key holding most fact rows, a null key and a key missing from the catalogue side.
    facts = spark.createDataFrame(
        [(1, 7)] * 50 + [(2, 8), (3, None), (4, 9)], "line bigint, article_id bigint"
    )
    dim = spark.createDataFrame([(7, "seven"), (8, None)], "article_id bigint, label string")
    assert measured_bytes(dim) == 2 * 16 + len("seven")
    expected = sorted(map(tuple, facts.join(dim, "article_id").collect()))
    small = join_catalogue(facts, dim, "article_id")
    large = join_catalogue(facts, dim, "article_id", limit_bytes=0)
    assert sorted(map(tuple, small.collect())) == expected
    assert sorted(map(tuple, large.collect())) == expected
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    left = join_catalogue(facts, dim, "article_id", how="left", limit_bytes=0)
    assert left.count() == facts.count()
