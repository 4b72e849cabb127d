"""Each standing job equals its plain-SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from gondola import jobs
from gondola import jobs_sql as sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (jobs.group_count, sql.SITE_LINK_COUNT_SQL),
    (jobs.group_min_max, sql.SITE_LINK_SPAN_SQL),
    (jobs.group_negated_sum, sql.SALES_BY_SITE_UNIT_SQL),
    (jobs.sum_null_propagating, sql.NET_REVENUE_BY_SITE_SQL),
    (jobs.sum_null_safe, sql.NET_MARGIN_BY_SITE_SQL),
    (jobs.daily_sales_by_site, sql.DAILY_SALES_SQL),
    (jobs.charset_fallback, sql.VENDOR_NAMES_DECODED_SQL),
    (jobs.truncate_to_day_job, sql.ATTRIBUTE_DAYS_SQL),
    (jobs.null_default_job, sql.MOVEMENT_AMOUNTS_ZEROED_SQL),
    (jobs.case_fallback, sql.RECEIVED_AMOUNTS_SQL),
    (jobs.decode_value, sql.PURCHASE_VALUE_BY_LINE_SQL),
    (jobs.decimal_arithmetic, sql.PRICE_EXTENSIONS_SQL),
    (jobs.filter_valid_at, sql.LINKS_VALID_AT_MIDNIGHT_SQL),
    (jobs.filter_valid_on_day, sql.ATTRIBUTES_VALID_ON_DAY_SQL),
    (jobs.filter_period, sql.MOVEMENTS_OF_PERIOD_SQL),
    (jobs.filter_in_list, sql.RECEIPT_LINES_OF_SITES_SQL),
    (jobs.filter_subtree, sql.MOVEMENTS_UNDER_SECTIONS_SQL),
    (jobs.filter_equals, sql.UNKNOWN_SUPPLIER_ATTRIBUTES_SQL),
    (jobs.join_inner_multiway, sql.SALES_WITH_SUPPLIER_ROWS_SQL),
    (jobs.join_effective_dated, sql.ARTICLE_SUPPLIER_ON_DAY_SQL),
    (jobs.join_correlated_sum, sql.ORDERED_QTY_PER_LINE_SQL),
    (jobs.project_alias, sql.RECEIPT_LINE_HEADERS_SQL),
    (jobs.active_links_report, sql.HYPERMARKET_ACTIVE_LINKS_SQL),
    (jobs.sql_extract, sql.HYPERMARKET_ACTIVE_LINKS_SQL),
    (jobs.active_links_all_sites, sql.ACTIVE_LINKS_PER_SITE_SQL),
    (jobs.parameterized_query, sql.ACTIVE_LINKS_LISTED_SITES_SQL),
    (jobs.movement_dedup, sql.DISTINCT_MOVEMENTS_SQL),
    (jobs.late_movements, sql.LATE_MOVEMENTS_SQL),
    (jobs.supplier_assignment_audit, sql.SUPPLIER_ASSIGNMENT_ISSUES_SQL),
    (jobs.unresolved_references_audit, sql.UNRESOLVED_REFERENCES_SQL),
    (jobs.label_coverage, sql.LABEL_COVERAGE_SQL),
    (jobs.barcode_conflicts, sql.BARCODE_CONFLICTS_SQL),
    (jobs.vendor_code_conflicts, sql.VENDOR_CODE_CONFLICTS_SQL),
    (jobs.order_fill_rate, sql.ORDER_FILL_RATE_SQL),
    (jobs.vendor_purchase_value_monthly, sql.VENDOR_MONTHLY_PURCHASES_SQL),
    (jobs.receipt_lead_time, sql.RECEIPT_LEAD_TIME_SQL),
    (jobs.ancestor_at_level, sql.ANCESTOR_AT_LEVEL_SQL),
    (jobs.hierarchy_closure, sql.TREE_CLOSURE_SQL),
    (jobs.hierarchy_level_check, sql.LEVEL_MISMATCH_SQL),
    (jobs.node_code_lookup, sql.NODE_CODES_SQL),
    (jobs.hierarchy_flatten, sql.ARTICLE_LEVELS_SQL),
    (jobs.label_lookup, sql.FRENCH_LABELS_SQL),
    (jobs.closest_barcode, sql.CLOSEST_BARCODE_SQL),
    (jobs.vendor_name_lookup, sql.SUPPLIER_NAMES_SQL),
    (jobs.sales_margin_report, sql.SALES_MARGIN_SQL),
    (jobs.goods_receipts_report, sql.GOODS_RECEIPTS_SQL),
    (jobs.goods_receipts_all_sites, sql.GOODS_RECEIPTS_ALL_SITES_SQL),
    (jobs.sales_margin_by_section, sql.SALES_BY_SECTION_SQL),
    (jobs.hierarchy_integrity_audit, sql.HIERARCHY_PLACEMENT_ISSUES_SQL),
    (jobs.sales_margin_closing_periods, sql.SALES_MARGIN_CLOSING_PERIODS_SQL),
    (jobs.sales_margin_point_in_time, sql.SALES_POINT_IN_TIME_SQL),
    (jobs.receipt_line_dedup, sql.RECEIPT_LINES_ONCE_SQL),
    (jobs.stock_ledger_monthly, sql.STOCK_LEDGER_SQL),
    (jobs.sales_margin_reconciliation, sql.SALES_RECONCILIATION_SQL),
    (jobs.closing_restatement, sql.CLOSING_RESTATEMENT_SQL),
    (jobs.vendor_scorecard, sql.VENDOR_SCORECARD_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os

    base = data_dir(request.param) if request.param != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return base, duck(base)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, statement):
    base, con = tables
    assert_same(job(spark, base), con, statement)
