"""Reports over small catalogues: closing periods and replaced catalogue files."""

from __future__ import annotations

from gondola import jobs
from gondola.operators.joins import join_catalogue
from gondola.plans import sales
from gondola.sources.tables import Tables
from tests.compare import rows_of
from tests.conftest import data_dir

Q1 = ("01/01/2025", "01/04/2025")


def _report(spark, periods):
    t = Tables(spark, data_dir("sf0.001"))
    nodes = jobs.nodes_by_code(t.hierarchy_link, jobs.SALES_LEVEL, jobs.SALES_SECTION_CODES)
    return sales.sales_margin_closing_periods(t, periods, nodes, jobs.AS_OF)


def test_one_period_and_a_repeated_period(spark):
    once = _report(spark, [Q1])
    assert "NestedLoop" not in once._jdf.queryExecution().executedPlan().toString()
    want = rows_of(tuple(r) for r in jobs.sales_margin_report(spark, data_dir("sf0.001")).collect())
    assert want
    for periods in ([Q1], [Q1, Q1]):
        assert rows_of(tuple(r)[2:] for r in _report(spark, periods).collect()) == want


def test_a_replaced_catalogue_file_shows_at_once(spark, tmp_out):
    facts = spark.range(1).selectExpr("id AS article_id")
    found = []
    for label in ("old", "new"):
        spark.range(1).selectExpr("id AS article_id", f"'{label}' AS label").write.mode("overwrite").parquet(tmp_out)
        found.append(join_catalogue(facts, spark.read.parquet(tmp_out), "article_id").first().label)
    assert found == ["old", "new"]
