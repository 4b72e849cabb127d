"""Approximate statistics stay within their stated errors."""

from __future__ import annotations

from gondola.plans import approx


def _sales(spark):
    # Unit u of 1,000 is sold once, the first five units 100 to 500 times more.
    return spark.range(1000).selectExpr(
        "1L AS site_id", "id AS unit_id", "150 AS movement_type", "TIMESTAMP_NTZ '2025-01-05 10:00:00' AS moved_at",
        "CAST(-id - 1 AS DECIMAL(18,4)) AS gross_amount",
        "explode(sequence(0, IF(id < 5, CAST(500 - 100 * id AS INT), 0))) AS n").drop("n")


def test_distinct_units(spark):
    row = approx.approx_distinct_units_by_site(_sales(spark)).first()
    assert abs(row.distinct_units - 1000) <= 4 * approx.DISTINCT_RSD * 1000


def test_quantiles(spark):
    sales = _sales(spark)
    values = sorted(-float(r.gross_amount) for r in sales.collect())
    row = approx.approx_margin_quantiles(sales).first()
    assert row.movement_count == len(values)
    slack = len(values) / approx.QUANTILE_ACCURACY + 1
    for share, found in ((0.5, row.p50_value), (0.9, row.p90_value)):
        below, up_to = sum(v < found for v in values), sum(v <= found for v in values)
        assert below - slack <= share * len(values) <= up_to + slack


def test_top_units(spark):
    rows = sorted(tuple(r) for r in approx.approx_top_units(_sales(spark), 5).collect())
    assert rows == [(i + 1, i, 501 - 100 * i) for i in range(5)]
