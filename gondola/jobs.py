"""Standing jobs: each takes a session and the folder of the extract tables.

Every job reads the tables of ``base_dir`` (one Parquet file per table) and
returns a DataFrame.  Report parameters are the standing values of the
monthly closing below; node lists are given by external code and resolved to
internal ids on the catalogue by Spark.  Jobs that export files write under
a fresh folder of the shared checkpoint root and return their manifest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola import catalog
from gondola.extract import batch
from gondola.extract.parameterized import parameterized_extract as run_parameterized_extract
from gondola.extract.schedule import scheduled_extract as run_schedule
from gondola.extract.sql import parameterized_query as run_parameterized
from gondola.extract.sql import sql_extract as run_sql
from gondola.functions.charset import decode_utf8_or_latin1
from gondola.functions.dates import truncate_to_day
from gondola.functions.values import null_default
from gondola.operators import aggregates, filters, hierarchy, history, joins, lookups
from gondola.plans import approx, audits, closing, links, receipts, sales
from gondola.session import scratch_dir
from gondola.sinks import export, parts
from gondola.sources.storage import spark_path
from gondola.sources.tables import Tables, read_table, register_tables

# Standing parameters of the closing jobs.
AS_OF = dt.datetime(2025, 6, 15, 10, 30, 0)
HYPERMARKET_SITE = 1172
SALES_PERIOD = ("01/01/2025", "01/04/2025")
CLOSING_PERIODS = [("01/01/2025", "01/02/2025"), ("01/02/2025", "01/03/2025"),
                   ("01/03/2025", "01/04/2025"), ("01/01/2025", "01/04/2025")]
SALES_LEVEL = 4
SALES_SECTION_CODES = ["L4-010101", "L4-010102", "L4-010201", "L4-010202", "L4-020101", "L4-020102"]
RECEIPT_PERIOD = ("01/01/2023", "01/10/2025")
RECEIPT_LEVEL = 5
RECEIPT_FAMILY_CODES = ["L5-01010101", "L5-01010102", "L5-01010201", "L5-01020101",
                        "L5-01020201", "L5-02010101", "L5-02010201"]
# Sites of the receipts extract: 58 entries, 1172 listed twice.
RECEIPT_SITES = [
    1172, 780, 1937, 1546, 1466, 8235, 6030, 1298, 565, 8770, 6482, 4663, 218, 7923, 2862,
    3700, 471, 2389, 5452, 6887, 3221, 1208, 7702, 6602, 4300, 5937, 3399, 2866, 1382, 5122,
    5125, 1519, 7277, 5679, 1370, 4814, 7816, 7732, 6583, 1165, 788, 1251, 1797, 7062, 3804,
    8927, 911, 1114, 3242, 3379, 5045, 7210, 5736, 282, 5154, 5147, 444, 1172,
]
# Parameters of the yearly review of closed periods.
REVIEW_PERIOD = ("01/01/2023", "01/10/2025")
REVIEW_DAY = dt.date(2025, 10, 17)
CLOSED_YEAR = ("01/01/2024", "01/01/2025")
CLOSED_AT = dt.date(2025, 1, 2)
# Days that the facts span.
HISTORY_DAYS = (dt.date(2022, 1, 1), dt.date(2025, 12, 31))
RUN_DAYS = (dt.date(2025, 8, 1), dt.date(2025, 9, 1), dt.date(2025, 10, 1))
EXPORT_CAP = parts.DEFAULT_CAP
RUN_STAMP = "20250615_103000"


def nodes_by_code(hierarchy_link: DataFrame, level: int, codes: list[str], hierarchy_id: int = 1) -> DataFrame:
    """Internal ids (``node_id``) of the nodes at ``level`` whose external code is listed."""
    return (
        hierarchy_link.where((F.col("hierarchy_id") == hierarchy_id) & (F.col("child_level") == level)
                             & F.col("child_code").isin(sorted(set(codes))))
        .select(F.col("child_id").alias("node_id"))
        .distinct()
    )


def _sales_nodes(t: Tables) -> DataFrame:
    return nodes_by_code(t.hierarchy_link, SALES_LEVEL, SALES_SECTION_CODES)


def _receipt_nodes(t: Tables) -> DataFrame:
    return nodes_by_code(t.hierarchy_link, RECEIPT_LEVEL, RECEIPT_FAMILY_CODES)


# ---- aggregates ---------------------------------------------------------------

def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of stored link rows per site."""
    return aggregates.group_count(read_table(spark, base_dir, "site_link"), ["site_id"], "link_count")


def group_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest start and latest end of each site's link rows."""
    return aggregates.group_min_max(read_table(spark, base_dir, "site_link"), ["site_id"],
                                    "valid_from", "valid_to", "first_valid_from", "last_valid_to")


def group_negated_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-flipped sales sums per site and unit."""
    return sales.group_negated_sum(read_table(spark, base_dir, "stock_movement"))


def sum_null_propagating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue per site, rows with a null side skipped."""
    return sales.net_revenue_by_site(read_table(spark, base_dir, "stock_movement"))


def sum_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net margin per site, nulls read as zero."""
    return sales.net_margin_by_site(read_table(spark, base_dir, "stock_movement"))


def daily_sales_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales of every site."""
    return sales.daily_sales_by_site(read_table(spark, base_dir, "stock_movement"))


# ---- functions -------------------------------------------------------------------

def charset_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier names decoded from raw bytes."""
    vm = read_table(spark, base_dir, "vendor_master")
    return vm.select("vendor_id", decode_utf8_or_latin1("vendor_name").alias("vendor_name"))


def truncate_to_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute validity bounds truncated to midnight."""
    aa = read_table(spark, base_dir, "article_attribute")
    return aa.select("article_id", "attr_class", truncate_to_day("valid_from").alias("valid_from_day"),
                     truncate_to_day("valid_to").alias("valid_to_day"))


def null_default_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement amounts with nulls replaced by zero."""
    sm = read_table(spark, base_dir, "stock_movement")
    z = "decimal(18,4)"
    return sm.select("movement_id", null_default("gross_amount", z).alias("gross_amount"),
                     null_default("tax_amount", z).alias("tax_amount"),
                     null_default("cost_amount", z).alias("cost_amount"))


def case_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received and free amounts, quantity else weight."""
    return receipts.case_fallback_amounts(read_table(spark, base_dir, "receipt_line"))


def decode_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase value by vendor type."""
    t = Tables(spark, base_dir)
    return receipts.decode_value_lines(t.receipt_line, t.receipt, t.vendor_master)


def decimal_arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact price extensions of receipt lines."""
    return receipts.decimal_arithmetic(read_table(spark, base_dir, "receipt_line"))


# ---- filters ---------------------------------------------------------------------

def filter_valid_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site links valid at midnight of the run day."""
    return filters.filter_valid_at(read_table(spark, base_dir, "site_link"), AS_OF)


def filter_valid_on_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute rows valid on the run day in whole days."""
    return filters.filter_valid_on_day(read_table(spark, base_dir, "article_attribute"), AS_OF)


def filter_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements of the sales period."""
    return filters.filter_period(read_table(spark, base_dir, "stock_movement"), "moved_at", *SALES_PERIOD)


def filter_in_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt lines of the listed sites."""
    return filters.filter_in_list(read_table(spark, base_dir, "receipt_line"), "site_id", RECEIPT_SITES)


def filter_equals(spark: SparkSession, base_dir: str, attr_class: str = "CNUF", attr_value: str = "UNKNOWN") -> DataFrame:
    """Attribute rows of one class and value: by default those of articles whose supplier is not known."""
    return filters.filter_equals(read_table(spark, base_dir, "article_attribute"),
                                 attr_class=attr_class, attr_value=attr_value)


def filter_subtree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements of articles under the sales sections on the run day."""
    t = Tables(spark, base_dir)
    anc = hierarchy.ancestor_at_level(t.hierarchy_link, AS_OF)
    return filters.filter_subtree(t.stock_movement, t.article_unit, anc, SALES_LEVEL, _sales_nodes(t))


# ---- joins -----------------------------------------------------------------------

def join_inner_multiway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales movements with unit, article and supplier attribute."""
    t = Tables(spark, base_dir)
    sm = t.stock_movement.where(F.col("movement_type") == 150)
    return joins.join_inner_multiway(sm, t.article_unit, t.article, t.article_attribute)


def join_effective_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles with the supplier numbers valid on the run day."""
    t = Tables(spark, base_dir)
    return joins.join_effective_dated(t.article, t.article_attribute, AS_OF)


def join_correlated_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt lines with the quantity ordered for their order and article."""
    t = Tables(spark, base_dir)
    return joins.join_correlated_sum(t.receipt_line, t.receipt, t.order_line)


def project_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt lines with header columns under report names."""
    t = Tables(spark, base_dir)
    return joins.project_alias(t.receipt_line, t.receipt)


def display_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header row of a receipt-line export under display headers, after exporting it."""
    rl = read_table(spark, base_dir, "receipt_line")
    mapping = {k: receipts.RECEIPT_DISPLAY_HEADERS[k] for k in
               ("receipt_id", "line_received_at", "site_id", "article_code", "received_qty")}
    export.export_workbooks(rl, scratch_dir(spark, "display-headers"), "receipt_lines", RUN_STAMP,
                            EXPORT_CAP, headers=mapping)
    return export.display_header_rows(rl, mapping)


# ---- lookups and hierarchy ---------------------------------------------------------

def ancestor_at_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each article's node at levels 2..7 on the run day."""
    return hierarchy.ancestor_at_level(read_table(spark, base_dir, "hierarchy_link"), AS_OF)


def article_classification_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each article's place in the product tree for every day that the facts span, as runs of days."""
    return history.article_classification_history(read_table(spark, base_dir, "hierarchy_link"), *HISTORY_DAYS)


def node_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """External codes of the nodes that hold articles on the run day."""
    hl = read_table(spark, base_dir, "hierarchy_link")
    nodes = hierarchy.ancestor_at_level(hl, AS_OF).select("node_id").distinct()
    return hierarchy.node_code_lookup(hl, nodes)


def label_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """French label of every article and labelled object."""
    t = Tables(spark, base_dir)
    return lookups.label_lookup(t.object_label, t.article, "FR")


def closest_barcode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One checkout barcode per logistic unit."""
    t = Tables(spark, base_dir)
    return lookups.closest_barcode(t.barcode, t.article_unit, AS_OF)


def vendor_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable supplier name of each stored supplier number."""
    t = Tables(spark, base_dir)
    return lookups.vendor_name_lookup(t.vendor_master, lookups.supplier_codes(t.article_attribute))


def hierarchy_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles with code and label of their levels 2..7."""
    t = Tables(spark, base_dir)
    return lookups.hierarchy_flatten(t.article, t.hierarchy_link, t.object_label, AS_OF, "FR")


def hierarchy_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ancestor pairs of the product tree on the run day."""
    return hierarchy.hierarchy_closure(read_table(spark, base_dir, "hierarchy_link"), AS_OF)


def hierarchy_level_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects whose stored level differs from their depth."""
    return hierarchy.hierarchy_level_check(read_table(spark, base_dir, "hierarchy_link"), AS_OF)


# ---- reports -----------------------------------------------------------------------

def active_links_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active links of the hypermarket on the run day."""
    return links.active_links_report(read_table(spark, base_dir, "site_link"), HYPERMARKET_SITE, AS_OF)


def active_links_all_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active links of every site on the run day."""
    return links.active_links_all_sites(read_table(spark, base_dir, "site_link"), AS_OF)


def sales_margin_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and margin of the sales sections over the closing period."""
    t = Tables(spark, base_dir)
    return sales.sales_margin_report(t, *SALES_PERIOD, _sales_nodes(t), AS_OF)


def sales_margin_closing_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and margin for the three months of the quarter and the quarter itself."""
    t = Tables(spark, base_dir)
    return sales.sales_margin_closing_periods(t, CLOSING_PERIODS, _sales_nodes(t), AS_OF)


def sales_margin_by_section(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and margin per site and section over the closing period."""
    return sales.sales_margin_by_section(Tables(spark, base_dir), *SALES_PERIOD, AS_OF)


def sales_margin_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and margin resolved on each movement's own day."""
    return sales.sales_margin_point_in_time(Tables(spark, base_dir), *SALES_PERIOD)


def goods_receipts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valued receipt lines of the listed sites and families."""
    t = Tables(spark, base_dir)
    return receipts.goods_receipts_report(t, *RECEIPT_PERIOD, RECEIPT_SITES, _receipt_nodes(t), AS_OF)


def goods_receipts_all_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valued receipt lines of every site and vendor type for the listed families."""
    t = Tables(spark, base_dir)
    return receipts.goods_receipts_all_sites(t, *RECEIPT_PERIOD, _receipt_nodes(t), AS_OF)


def order_fill_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered against received quantity per order and article."""
    t = Tables(spark, base_dir)
    return receipts.order_fill_rate(t.order_line, t.receipt, t.receipt_line)


def vendor_purchase_value_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly purchase value per vendor."""
    t = Tables(spark, base_dir)
    return receipts.vendor_purchase_value_monthly(t.receipt_line, t.receipt, t.vendor_master)


def receipt_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late receipts per vendor."""
    t = Tables(spark, base_dir)
    return receipts.receipt_lead_time(t.receipt, t.vendor_master)


# ---- audits ------------------------------------------------------------------------

def movement_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock movements without replayed copies."""
    return audits.movement_dedup(read_table(spark, base_dir, "stock_movement"))


def late_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-loaded movements per site and month."""
    return audits.late_movements(read_table(spark, base_dir, "stock_movement"), 1)


def supplier_assignment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles with no or several suppliers on the run day."""
    t = Tables(spark, base_dir)
    return audits.supplier_assignment_audit(t.article, t.article_attribute, AS_OF)


def hierarchy_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles badly placed in the product tree on the run day."""
    t = Tables(spark, base_dir)
    return audits.hierarchy_integrity_audit(t.article, t.hierarchy_link, AS_OF)


def unresolved_references_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows whose references point nowhere."""
    t = Tables(spark, base_dir)
    return audits.unresolved_references_audit(t.stock_movement, t.article_unit, t.article, t.receipt,
                                              t.receipt_line, t.vendor_master)


def label_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label gaps and defects per language."""
    t = Tables(spark, base_dir)
    return audits.label_coverage(t.article, t.hierarchy_link, t.object_label, ("FR", "EN"))


def barcode_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Barcodes valid for several units on the run day."""
    t = Tables(spark, base_dir)
    return audits.barcode_conflicts(t.barcode, t.article_unit, AS_OF)


def vendor_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier numbers held by several vendors."""
    return audits.vendor_code_conflicts(read_table(spark, base_dir, "vendor_master"))


# ---- closed periods ---------------------------------------------------------------

def receipt_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt lines without stored repeats."""
    return receipts.receipt_line_dedup(read_table(spark, base_dir, "receipt_line"))


def stock_ledger_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly stock ledger per site and unit."""
    return closing.stock_ledger_monthly(read_table(spark, base_dir, "stock_movement"))


def sales_margin_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that the sales report drops or multiplies, per site."""
    return closing.sales_margin_reconciliation(Tables(spark, base_dir), *REVIEW_PERIOD, REVIEW_DAY)


def closing_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why the revenue of the closed year differs when reported again."""
    return closing.closing_restatement(Tables(spark, base_dir), *CLOSED_YEAR, CLOSED_AT, REVIEW_DAY)


def vendor_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries and sales per supplier number over the review period."""
    return closing.vendor_scorecard(Tables(spark, base_dir), *REVIEW_PERIOD, REVIEW_DAY)


# ---- approximate statistics -------------------------------------------------------

def approx_distinct_units_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct units sold per site and month."""
    return approx.approx_distinct_units_by_site(read_table(spark, base_dir, "stock_movement"))


def approx_margin_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sales value per site."""
    return approx.approx_margin_quantiles(read_table(spark, base_dir, "stock_movement"))


def approx_top_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred units sold most often."""
    return approx.approx_top_units(read_table(spark, base_dir, "stock_movement"), 100)


# ---- sinks and extraction ------------------------------------------------------------

def row_cap_split(spark: SparkSession, base_dir: str, cap: int = parts.DEFAULT_CAP) -> DataFrame:
    """Stock movements numbered into parts of at most ``cap`` rows."""
    parted, _ = parts.row_cap_split(read_table(spark, base_dir, "stock_movement"), cap)
    return parted


def output_manifest(spark: SparkSession, base_dir: str, cap: int = 10_000) -> DataFrame:
    """File names and row counts of the parts of the movement extract."""
    parted, total = parts.row_cap_split(read_table(spark, base_dir, "stock_movement"), cap)
    return parts.output_manifest(parted, total, cap, "stock_movement", RUN_STAMP, "xlsx")


def xlsx_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt lines written as workbooks; path and rows per file."""
    rl = read_table(spark, base_dir, "receipt_line")
    manifest = export.export_workbooks(rl, scratch_dir(spark, "xlsx"), "receipt_line", RUN_STAMP, EXPORT_CAP)
    return manifest.select("path", "row_count")


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object labels written as CSV part files; path and rows per file."""
    ol = read_table(spark, base_dir, "object_label")
    return export.export_csv(ol, f"{scratch_dir(spark, 'csv')}/object_label")


def json_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt headers written as JSON Lines; path and rows per file."""
    rc = read_table(spark, base_dir, "receipt")
    return export.export_json(rc, f"{scratch_dir(spark, 'json')}/receipt")


def result_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the listed sites' receipt lines, counted while they are written."""
    rl = filters.filter_in_list(read_table(spark, base_dir, "receipt_line"), "site_id", RECEIPT_SITES)
    folder = f"{scratch_dir(spark, 'row-count')}/receipt_line"
    n = export.write_counted(rl, lambda df: df.write.parquet(spark_path(folder)))
    return spark.createDataFrame([(n,)], "row_count bigint")


def sales_margin_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales report exported as row-capped workbooks; the file manifest."""
    report = sales_margin_report(spark, base_dir)
    return export.export_workbooks(report, scratch_dir(spark, "sales-extract"), "sales_margin",
                                   RUN_STAMP, EXPORT_CAP)


def goods_receipts_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The receipts report exported under display headers; the file manifest."""
    report = goods_receipts_report(spark, base_dir)
    return export.export_workbooks(report, scratch_dir(spark, "receipts-extract"), "goods_receipts",
                                   RUN_STAMP, EXPORT_CAP, headers=receipts.RECEIPT_DISPLAY_HEADERS)


def active_links_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hypermarket's active links exported as one workbook; the file manifest."""
    report = active_links_report(spark, base_dir)
    return export.export_workbooks(report, scratch_dir(spark, "links-extract"), "active_links",
                                   RUN_STAMP, EXPORT_CAP)


def sql_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored active-links text of the hypermarket, run with the clock bound once."""
    register_tables(spark, base_dir)
    text = catalog.read_text(catalog.EXTRACTS_DIR, "active_links_hypermarket")
    return run_sql(spark, "active_links_hypermarket", text, AS_OF)


def parameterized_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active-links text with sites and clock bound as typed values."""
    register_tables(spark, base_dir)
    name = "active_links_for_sites"
    text = catalog.read_text(catalog.PARAMETERIZED_DIR, name)
    return run_parameterized(spark, name, text, catalog.PARAMETER_KINDS[name],
                             {"site_ids": [HYPERMARKET_SITE, 780, 1937, 780], "as_of": AS_OF})


def parameterized_extract(spark: SparkSession, base_dir: str, file_format: str = "json") -> DataFrame:
    """The receipt-lines text with sites and period bound, exported as xlsx, csv or json."""
    register_tables(spark, base_dir)
    name = "receipt_lines_for_sites"
    values = {"site_ids": RECEIPT_SITES, "start": dt.datetime(2023, 1, 1), "end": dt.datetime(2025, 10, 1)}
    return run_parameterized_extract(spark, name, catalog.read_text(catalog.PARAMETERIZED_DIR, name),
                                     catalog.PARAMETER_KINDS[name], values,
                                     f"{scratch_dir(spark, 'parameterized')}/{name}", file_format)


def batch_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored extract of the catalogue exported as workbooks; one summary row per query."""
    register_tables(spark, base_dir)
    return batch.batch_extract(spark, catalog.EXTRACTS_DIR, scratch_dir(spark, "batch"), as_of=AS_OF)


def batch_extract_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """A batch run restarted under its run id: published queries are kept, the rest are run."""
    register_tables(spark, base_dir)
    out = scratch_dir(spark, "batch-resume")
    names = [n for n, _, _ in batch.load_catalog(spark, catalog.EXTRACTS_DIR)]
    batch.selected_extract(spark, catalog.EXTRACTS_DIR, names[:2], out, run_id="closing", as_of=AS_OF)
    return batch.batch_extract_resume(spark, catalog.EXTRACTS_DIR, out, "closing", as_of=AS_OF)


def selected_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two chosen stored extracts (and one unknown name) exported; the run summary."""
    register_tables(spark, base_dir)
    return batch.selected_extract(spark, catalog.EXTRACTS_DIR,
                                  ["daily_sales", "active_links_hypermarket", "daily_sales", "no_such_query"],
                                  scratch_dir(spark, "selected"), as_of=AS_OF)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of a batch run in its saved column order."""
    return batch.run_summary(batch_extract(spark, base_dir))


def scheduled_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active links of each run day, and daily sales and receipts of the month before it, each in its own format."""
    t = Tables(spark, base_dir)

    def month_before(day: dt.date) -> tuple[dt.date, dt.date]:
        end = day.replace(day=1)
        return (end - dt.timedelta(1)).replace(day=1), end

    extracts = {
        "active_links": ("xlsx", lambda day: links.active_links_all_sites(t.site_link, day)),
        "daily_sales": ("csv", lambda day: sales.daily_sales_by_site(
            filters.filter_period(t.stock_movement, "moved_at", *month_before(day)))),
        "receipts": ("json", lambda day: filters.filter_period(t.receipt, "received_at", *month_before(day))),
    }
    return run_schedule(spark, RUN_DAYS, extracts, out_dir or scratch_dir(spark, "schedule"))
