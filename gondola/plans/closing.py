"""Reports that explain and carry forward closed periods: stock ledger, reconciliation, restatement, vendor scorecard.

Movements are reduced to sums per site and unit before they meet the
catalogue, so a hot site or unit is added up where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.dates import day_of, in_period, month_of, ts_literal
from gondola.functions.values import null_default
from gondola.operators.aggregates import MONEY, QTY, net_margin_term
from gondola.operators.hierarchy import ancestor_at_level
from gondola.operators.joins import valid_attributes
from gondola.plans.audits import movement_dedup
from gondola.plans.receipts import receipt_line_dedup, valued_lines
from gondola.plans.sales import sales_movements
from gondola.sources.tables import Tables

# Ledger columns by the kinds of movement that they add up; all other kinds go to other_qty.
LEDGER_KINDS = {"received_qty": (1,), "returned_qty": (2,), "transferred_qty": (17,), "inventory_qty": (50,),
                "sold_qty": (150, 151)}


def _gross() -> Column:
    return null_default("gross_amount", "decimal(18,4)")


def _total(value: Column, dtype: str = MONEY) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(dtype)


def stock_ledger_monthly(stock_movement: DataFrame) -> DataFrame:
    """Opening stock, movements by kind and closing stock per site, unit and month with movements."""
    known = [kind for kinds in LEDGER_KINDS.values() for kind in kinds]
    moves = movement_dedup(stock_movement.select("movement_id", "site_id", "unit_id", "movement_type", "moved_at",
                                                 "quantity"))
    monthly = moves.groupBy("site_id", "unit_id", month_of("moved_at").alias("month")).agg(
        *[_total(F.when(F.col("movement_type").isin(*kinds), F.col("quantity")), QTY).alias(name)
          for name, kinds in LEDGER_KINDS.items()],
        _total(F.when(~F.col("movement_type").isin(*known), F.col("quantity")), QTY).alias("other_qty"),
        _total(F.col("quantity"), QTY).alias("_change"))
    so_far = Window.partitionBy("site_id", "unit_id").orderBy("month")
    closing = F.sum("_change").over(so_far)
    return monthly.select("site_id", "unit_id", "month", (closing - F.col("_change")).cast(QTY).alias("opening_qty"),
                          *LEDGER_KINDS, "other_qty", closing.cast(QTY).alias("closing_qty"))


def _sections(t: Tables, as_of, level: int, name: str) -> DataFrame:
    return ancestor_at_level(t.hierarchy_link, as_of).where(F.col("level") == level).select(
        "article_id", F.col("node_id").alias(name))


def sales_margin_reconciliation(t: Tables, start, end, as_of, attr_class: str = "CNUF", level: int = 4) -> DataFrame:
    """Per site and outcome: sales of the period, their revenue, and the revenue that the sales report shows.

    The report drops sales without unit, article, supplier or section, and
    counts those of articles with several suppliers once for each.
    """
    per_unit = sales_movements(t.stock_movement, start, end).groupBy("site_id", "unit_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_gross()).alias("gross"))
    suppliers = valid_attributes(t.article_attribute, as_of, attr_class).groupBy("article_id").agg(
        F.count(F.lit(1)).alias("suppliers"))
    units = (t.article_unit.select("unit_id", "article_id", F.lit(True).alias("has_unit"))
             .join(t.article.select("article_id", F.lit(True).alias("has_article")), "article_id", "left")
             .join(suppliers, "article_id", "left").join(_sections(t, as_of, level, "section_id"), "article_id", "left"))
    outcome = (F.when(F.col("has_unit").isNull(), "no_unit").when(F.col("has_article").isNull(), "no_article")
               .when(F.col("suppliers").isNull(), "no_supplier").when(F.col("section_id").isNull(), "no_section")
               .when(F.col("suppliers") > 1, "multiplied").otherwise("reported"))
    shown = F.when(F.col("outcome").isin("multiplied", "reported"), F.col("gross") * F.col("suppliers"))
    return (per_unit.join(units, "unit_id", "left").withColumn("outcome", outcome).groupBy("site_id", "outcome")
            .agg(F.sum("n").alias("movement_count"), _total(-F.col("gross")).alias("stored_revenue"),
                 _total(-shown).alias("reported_revenue")))


def closing_restatement(t: Tables, start, end, closed_at, as_of, level: int = 4) -> DataFrame:
    """Per site and section: revenue as closed, what arrived late, what was reclassified, and revenue as of today."""
    sales = movement_dedup(sales_movements(t.stock_movement, start, end))
    on_time = F.col("loaded_at") < ts_literal(closed_at)
    per_unit = sales.groupBy("site_id", "unit_id").agg(
        _total(F.when(on_time, -_gross())).alias("closed"), _total(-_gross()).alias("all"))
    placed = (per_unit.join(t.article_unit.select("unit_id", "article_id"), "unit_id")
              .join(_sections(t, closed_at, level, "old"), "article_id", "left")
              .join(_sections(t, as_of, level, "new"), "article_id", "left"))
    zero, everything = F.lit(0).cast(MONEY), F.col("all")
    stayed = F.col("old").eqNullSafe(F.col("new"))

    def part(section: str, closed: Column, late: Column, moved: Column, current: Column) -> Column:
        return F.struct(F.col(section).alias("section_id"), closed.alias("closed_revenue"), late.cast(MONEY).alias("late_revenue"),
                        moved.cast(MONEY).alias("reclassified_revenue"), current.alias("current_revenue"))

    late = everything - F.col("closed")
    parts = F.when(stayed, F.array(part("old", F.col("closed"), late, zero, everything))).otherwise(
        F.array(part("old", F.col("closed"), late, -everything, zero), part("new", zero, zero, everything, everything)))
    measures = ["closed_revenue", "late_revenue", "reclassified_revenue", "current_revenue"]
    return (placed.select("site_id", F.inline(parts)).where("section_id is not null").groupBy("site_id", "section_id")
            .agg(*[F.sum(m).cast(MONEY).alias(m) for m in measures]))


def vendor_scorecard(t: Tables, start, end, as_of, attr_class: str = "CNUF") -> DataFrame:
    """Per supplier number: receipts, late ones and purchase value beside revenue and margin of its articles."""
    receipts = t.receipt.where(in_period("received_at", start, end))
    vendors = t.vendor_master.select("vendor_id", "vendor_code")
    delivered = receipts.join(vendors, "vendor_id").groupBy("vendor_code").agg(
        F.count(F.lit(1)).alias("receipt_count"),
        F.count(F.when(day_of("received_at") > day_of("due_at"), 1)).alias("late_count"))
    bought = valued_lines(receipt_line_dedup(t.receipt_line), receipts, t.vendor_master).groupBy("vendor_code").agg(
        F.sum("purchase_value").alias("purchase_value"))
    per_unit = movement_dedup(sales_movements(t.stock_movement, start, end)).groupBy("unit_id").agg(
        F.sum(-_gross()).alias("gross"), F.sum(-net_margin_term()).alias("margin"))
    suppliers = valid_attributes(t.article_attribute, as_of, attr_class).select(
        "article_id", F.col("attr_value").alias("vendor_code")).distinct()
    sold = (per_unit.join(t.article_unit.select("unit_id", "article_id"), "unit_id").join(suppliers, "article_id")
            .groupBy("vendor_code").agg(F.sum("gross").alias("gross_revenue"), F.sum("margin").alias("net_margin")))
    joined = vendors.select("vendor_code").distinct()
    for side in (delivered, bought, sold):
        joined = joined.join(side, "vendor_code", "left")
    kinds = {"receipt_count": "bigint", "late_count": "bigint", "purchase_value": "decimal(38,10)", "gross_revenue": MONEY,
             "net_margin": MONEY}
    return joined.select("vendor_code", *[F.coalesce(c, F.lit(0)).cast(k).alias(c) for c, k in kinds.items()])
