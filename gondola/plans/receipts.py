"""Goods-receipt reports: valued receipt lines, fill rates, vendor figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.charset import decode_utf8_or_latin1
from gondola.functions.dates import day_of, in_period, month_of
from gondola.functions.values import case_fallback, null_default, price_extension, purchase_value
from gondola.operators.filters import articles_under
from gondola.operators.hierarchy import ancestor_at_level
from gondola.operators.joins import join_catalogue, ordered_totals, written_once
from gondola.operators.lookups import flatten_levels, labels_in
from gondola.sources.tables import Tables

LEVELS = (2, 3, 4, 5, 6, 7)
RECEIPT_COLUMNS = [
    "receipt_id", "line_received_at", "site_id", "order_code", "ordered_at", "due_at",
    "vendor_code", "vendor_name", "article_code", "article_label",
    *[f"level{n}_code" for n in LEVELS], *[f"level{n}_label" for n in LEVELS],
    "received_qty", "free_qty", "received_weight", "free_weight",
    "cost_price", "gross_price", "net_price", "tax_rate", "purchase_value", "ordered_qty",
]

# Display headers of the goods-receipts export (French business names, as the
# users' spreadsheets expect them), in report column order.
RECEIPT_DISPLAY_HEADERS = {
    "receipt_id": "N° BRV",
    "line_received_at": "Date Réception",
    "site_id": "N° SITE",
    "order_code": "N° Commande",
    "ordered_at": "Date Commande",
    "due_at": "Date Livraison prévue",
    "vendor_code": "CNUF",
    "vendor_name": "Fournisseur",
    "article_code": "Code Article",
    "article_label": "Désignation Article",
    "level2_code": "Code Groupe",
    "level3_code": "Code Deprt",
    "level4_code": "Code Rayon",
    "level5_code": "Code Fam",
    "level6_code": "Code SFam",
    "level7_code": "Code SSFam",
    "level2_label": "Groupe",
    "level3_label": "Deprt",
    "level4_label": "Rayon",
    "level5_label": "Fam",
    "level6_label": "SFam",
    "level7_label": "SSFam",
    "received_qty": "Qté Reçue",
    "free_qty": "Qté Gratuit",
    "received_weight": "Poids Reçu",
    "free_weight": "Poids Gratuit",
    "cost_price": "Prix Revient",
    "gross_price": "Prix Achat Brut",
    "net_price": "Prix Achat Net",
    "tax_rate": "Taux TVA",
    "purchase_value": "CA Achat",
    "ordered_qty": "Qté Commandée",
}


def receipt_line_dedup(receipt_line: DataFrame) -> DataFrame:
    """Each receipt line once: rows equal in every column, nulls included, are repeats."""
    return receipt_line.distinct()


def valued_lines(receipt_line: DataFrame, receipt: DataFrame, vendor_master: DataFrame) -> DataFrame:
    """Receipt lines inner-joined to their header and vendor, with prices extended and valued."""
    head = receipt.select("receipt_id", "order_id", "order_code", "vendor_id", "movement_type",
                          "ordered_at", "due_at", "received_at")
    vend = vendor_master.select("vendor_id", "vendor_code", "vendor_type",
                                decode_utf8_or_latin1("vendor_name").alias("vendor_name"))
    return (
        receipt_line.join(head, "receipt_id").join(vend, "vendor_id")
        .withColumn("purchase_value", purchase_value("received_qty", "received_weight", "free_qty",
                                                     "free_weight", "net_price", "price_factor",
                                                     "vendor_type"))
    )


def _receipts(t: Tables, start, end, node_ids, as_of, movement_type: int, level: int, lang: str,
              site_ids=None, vendor_type: int | None = None, with_vendor_type: bool = False) -> DataFrame:
    ancestors = ancestor_at_level(t.hierarchy_link, as_of)
    arts = articles_under(ancestors, level, node_ids)
    head = t.receipt.where((F.col("movement_type") == movement_type) & in_period("received_at", start, end))
    vend = t.vendor_master
    if vendor_type is not None:
        vend = vend.where(F.col("vendor_type") == vendor_type)
    # The chosen articles with their label and level columns: one catalogue-sized
    # table, so the lines are joined on the article once (inner join = the subtree
    # filter, as each chosen article has exactly one row).
    labels = labels_in(t.object_label, lang).select(
        F.col("object_id").alias("article_id"), F.col("label").alias("article_label")
    )
    levels = flatten_levels(ancestors.join(arts, "article_id", "left_semi"),
                            t.hierarchy_link, t.object_label, lang)
    chosen = written_once(arts.join(labels, "article_id", "left").join(levels, "article_id", "left"), "articles")
    lines = t.receipt_line
    if site_ids is not None:
        ids = sorted({int(s) for s in site_ids if s is not None})
        lines = lines.where(F.col("site_id").isin(ids))
    valued = valued_lines(join_catalogue(lines, chosen, "article_id"), head, vend)
    out = (
        valued.join(ordered_totals(t.order_line), ["order_id", "article_id"], "left")
        .withColumn("cost_price", price_extension("cost_price", "price_factor"))
        .withColumn("gross_price", price_extension("gross_price", "price_factor"))
        .withColumn("net_price", price_extension("net_price", "price_factor"))
    )
    cols = list(RECEIPT_COLUMNS) + (["vendor_type"] if with_vendor_type else [])
    return out.select(*cols)


def goods_receipts_report(t: Tables, start, end, site_ids, node_ids, as_of, vendor_type: int = 1,
                          movement_type: int = 1, level: int = 5, lang: str = "FR") -> DataFrame:
    """Valued receipt lines of chosen sites and vendor type, under a node, received in ``[start, end)``.

    The period tests the header's ``received_at``; the line's own date is the
    one shown.  ``ordered_qty`` is the order-and-article total repeated on every
    matching line, so it must not be summed as a business figure.
    """
    return _receipts(t, start, end, node_ids, as_of, movement_type, level, lang,
                     site_ids=site_ids, vendor_type=vendor_type)


def goods_receipts_all_sites(t: Tables, start, end, node_ids, as_of, movement_type: int = 1,
                             level: int = 5, lang: str = "FR") -> DataFrame:
    """As :func:`goods_receipts_report` for every site and vendor type, with ``vendor_type`` last."""
    return _receipts(t, start, end, node_ids, as_of, movement_type, level, lang, with_vendor_type=True)


def case_fallback_amounts(receipt_line: DataFrame) -> DataFrame:
    """Received and free amounts of each line: quantity when non-zero, else weight."""
    return receipt_line.select(
        "receipt_id", "line_no",
        case_fallback("received_qty", "received_weight").alias("received_amount"),
        case_fallback("free_qty", "free_weight").alias("free_amount"),
    )


def decode_value_lines(receipt_line: DataFrame, receipt: DataFrame, vendor_master: DataFrame) -> DataFrame:
    """Purchase value per joined line chosen by vendor type (1 and 3 valued, others null)."""
    return valued_lines(receipt_line, receipt, vendor_master).select(
        "receipt_id", "line_no", "vendor_type", "purchase_value"
    )


def decimal_arithmetic(receipt_line: DataFrame) -> DataFrame:
    """Exact price extensions and discount of each line; nulls propagate."""
    return receipt_line.select(
        "receipt_id", "line_no",
        price_extension("cost_price", "price_factor").alias("cost_value"),
        price_extension("gross_price", "price_factor").alias("gross_value"),
        price_extension("net_price", "price_factor").alias("net_value"),
        (F.col("gross_price") - F.col("net_price")).cast("decimal(15,4)").alias("discount"),
    )


def order_fill_rate(order_line: DataFrame, receipt: DataFrame, receipt_line: DataFrame) -> DataFrame:
    """Per (order, article): quantity ordered against quantity received, and receipts involved."""
    ordered = ordered_totals(order_line)
    z = "decimal(12,3)"
    received = (
        receipt_line.select("receipt_id", "article_id", "received_qty", "free_qty")
        .join(receipt.select("receipt_id", "order_id"), "receipt_id")
        .groupBy("order_id", "article_id")
        .agg(
            F.sum(null_default("received_qty", z) - null_default("free_qty", z))
            .cast("decimal(23,3)").alias("received_qty"),
            F.countDistinct("receipt_id").alias("receipt_count"),
        )
    )
    return ordered.join(received, ["order_id", "article_id"], "full_outer").select(
        "order_id", "article_id", "ordered_qty", "received_qty",
        F.coalesce(F.col("receipt_count"), F.lit(0)).cast("bigint").alias("receipt_count"),
    )


def vendor_purchase_value_monthly(receipt_line: DataFrame, receipt: DataFrame,
                                  vendor_master: DataFrame) -> DataFrame:
    """Monthly purchase value, receipts and lines per vendor (month of the header date)."""
    return (
        valued_lines(receipt_line, receipt, vendor_master)
        .groupBy("vendor_id", month_of("received_at").alias("month"))
        .agg(
            F.first("vendor_code").alias("vendor_code"),
            F.countDistinct("receipt_id").alias("receipt_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("purchase_value").cast("decimal(38,10)").alias("purchase_value"),
        )
    )


def receipt_lead_time(receipt: DataFrame, vendor_master: DataFrame) -> DataFrame:
    """Per vendor: receipts, those with a promised date, late ones, and the mean delay in days."""
    delay = F.datediff(day_of("received_at"), day_of("due_at"))
    return (
        receipt.select("vendor_id", "received_at", "due_at")
        .join(vendor_master.select("vendor_id", "vendor_code"), "vendor_id")
        .withColumn("delay_days", delay)
        .groupBy("vendor_id", "vendor_code")
        .agg(
            F.count(F.lit(1)).alias("receipt_count"),
            F.count("due_at").alias("dated_count"),
            F.count(F.when(F.col("delay_days") > 0, F.lit(1))).alias("late_count"),
            F.avg("delay_days").cast("double").alias("avg_delay_days"),
        )
    )
