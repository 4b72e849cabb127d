"""Sales and margin reports over stock movements.

Plan shape (for every variant): filter movements on type and period at the
scan, keep units of the chosen subtree with a semi-join against a
catalogue-sized unit set, pre-aggregate per (site, unit) -- the step that
shrinks the fact volume -- then join the aggregate to unit, article and the
supplier attributes valid on the run day, re-aggregate on the report keys,
and only then attach labels, hierarchy, barcode and supplier name.  Labels
and lookups are therefore computed over report rows, never over facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import day_of, in_period, period_days, period_time, ts_literal
from gondola.operators.aggregates import (
    MEASURES, MONEY, QTY, final_sales, neg_sum, net_margin_term, net_revenue_term, partial_sales,
)
from gondola.operators.filters import articles_under
from gondola.operators.hierarchy import ancestor_at_level, node_code_lookup
from gondola.operators.history import article_classification_history, overlap
from gondola.operators.joins import join_catalogue, valid_attributes
from gondola.operators.lookups import (
    LEVEL_COLUMNS, closest_barcode, flatten_levels, labels_in, vendor_names,
)
from gondola.sources.tables import Tables

SALES_REPORT_COLUMNS = [
    "site_id", "article_code", "article_label", "stat_code", "barcode", *LEVEL_COLUMNS,
    "vendor_code", "vendor_name", *MEASURES,
]
GROUP_KEYS = ["site_id", "article_code", "article_id", "stat_code", "unit_id", "attr_value"]


def sales_movements(stock_movement: DataFrame, start, end, movement_type: int = 150) -> DataFrame:
    """Movements of one type in ``[start, end)``, filters on bare columns so they reach the scan."""
    return stock_movement.where((F.col("movement_type") == movement_type) & in_period("moved_at", start, end))


def _per_site_unit(movements: DataFrame, keys=("site_id", "unit_id")) -> DataFrame:
    return partial_sales(movements, list(keys))


def _attach_supplier(per_unit: DataFrame, t: Tables, as_of, attr_class: str) -> DataFrame:
    units = t.article_unit.select("unit_id", "article_id")
    arts = t.article.select("article_id", "article_code", "stat_code")
    attrs = valid_attributes(t.article_attribute, as_of, attr_class).select("article_id", "attr_value")
    return per_unit.join(units, "unit_id").join(arts, "article_id").join(attrs, "article_id")


def _enrich(report: DataFrame, t: Tables, ancestors: DataFrame, as_of, lang: str) -> DataFrame:
    """Attach article label, level codes and labels, barcode and supplier name to report rows."""
    labels = labels_in(t.object_label, lang).withColumnRenamed("object_id", "article_id") \
        .withColumnRenamed("label", "article_label")
    levels = flatten_levels(ancestors, t.hierarchy_link, t.object_label, lang)
    barcodes = closest_barcode(t.barcode, t.article_unit, as_of)
    names = vendor_names(t.vendor_master).withColumnRenamed("vendor_code", "attr_value")
    return (
        report.join(labels, "article_id", "left")
        .join(levels, "article_id", "left")
        .join(barcodes, "unit_id", "left")
        .join(names, "attr_value", "left")
        .withColumnRenamed("attr_value", "vendor_code")
    )


def sales_margin_report(t: Tables, start, end, node_ids, as_of, movement_type: int = 150,
                        level: int = 4, attr_class: str = "CNUF", lang: str = "FR",
                        ancestors: DataFrame | None = None) -> DataFrame:
    """Quantity, revenue, tax, cost and margin per site, unit and supplier, with labels and hierarchy.

    Hierarchy and supplier are resolved on the run day ``as_of``.  Several
    valid supplier rows multiply the movements, as the effective-dated join
    dictates; ``article_id`` and ``unit_id`` are grouped on but not output.
    """
    ancestors = ancestors if ancestors is not None else ancestor_at_level(t.hierarchy_link, as_of)
    arts = articles_under(ancestors, level, node_ids)
    units = t.article_unit.select("unit_id", "article_id").join(arts, "article_id", "left_semi").select("unit_id")
    moves = sales_movements(t.stock_movement, start, end, movement_type).join(units, "unit_id", "left_semi")
    per_unit = _per_site_unit(moves)
    grouped = final_sales(_attach_supplier(per_unit, t, as_of, attr_class), GROUP_KEYS)
    return _enrich(grouped, t, ancestors, as_of, lang).select(*SALES_REPORT_COLUMNS)


def sales_margin_from_partials(t: Tables, per_unit: DataFrame, node_ids, as_of, level: int = 4,
                               attr_class: str = "CNUF", lang: str = "FR") -> DataFrame:
    """The sales report from plain partial sums per (site, unit) kept elsewhere (e.g. by a stream).

    ``per_unit`` holds ``site_id, unit_id, _qty, _gross, _tax, _net, _cost,
    _margin``; the subtree filter, supplier fan-out and enrichment are those of
    :func:`sales_margin_report`, so both give the same rows for the same movements.
    """
    ancestors = ancestor_at_level(t.hierarchy_link, as_of)
    arts = articles_under(ancestors, level, node_ids)
    units = t.article_unit.select("unit_id", "article_id").join(arts, "article_id", "left_semi").select("unit_id")
    kept = per_unit.join(units, "unit_id", "left_semi")
    grouped = final_sales(_attach_supplier(kept, t, as_of, attr_class), GROUP_KEYS)
    return _enrich(grouped, t, ancestors, as_of, lang).select(*SALES_REPORT_COLUMNS)


def sales_margin_closing_periods(t: Tables, periods, node_ids, as_of, movement_type: int = 150,
                                 level: int = 4, attr_class: str = "CNUF", lang: str = "FR") -> DataFrame:
    """The sales report for several (possibly overlapping) periods, labelled, in one plan.

    The periods' bounds cut the time line into segments.  Movements are read
    once and summed per segment, site and unit; these sums are then added up
    for every period that holds the segment.  A period listed twice counts
    once.
    """
    spans = sorted({(period_time(s), period_time(e)) for s, e in periods})
    if not spans:
        raise ValueError("no periods given")
    bounds = sorted({t for span in spans for t in span})
    kind = "array<struct<period_start:timestamp_ntz,period_end:timestamp_ntz>>"
    holders = F.array(*[
        F.array(*[F.struct(ts_literal(s).alias("period_start"), ts_literal(e).alias("period_end"))
                  for s, e in spans if s <= bound < e]).cast(kind)
        for bound in bounds])
    ancestors = ancestor_at_level(t.hierarchy_link, as_of)
    arts = articles_under(ancestors, level, node_ids)
    units = t.article_unit.select("unit_id", "article_id").join(arts, "article_id", "left_semi").select("unit_id")
    moves = sales_movements(t.stock_movement, bounds[0], bounds[-1], movement_type).join(units, "unit_id", "left_semi")
    segment = sum((F.col("moved_at") >= ts_literal(b)).cast("int") for b in bounds[1:]) + F.lit(0)
    per_segment = _per_site_unit(moves.withColumn("segment", segment), ("segment", "site_id", "unit_id"))
    per_unit = per_segment.withColumn("period", F.explode(F.get(holders, F.col("segment")))).select(
        "period.*", *[c for c in per_segment.columns if c != "segment"])
    grouped = final_sales(_attach_supplier(per_unit, t, as_of, attr_class),
                          ["period_start", "period_end", *GROUP_KEYS])
    return _enrich(grouped, t, ancestors, as_of, lang).select(
        "period_start", "period_end", *SALES_REPORT_COLUMNS
    )


def sales_margin_by_section(t: Tables, start, end, as_of, lang: str = "FR", movement_type: int = 150,
                            attr_class: str = "CNUF", level: int = 4) -> DataFrame:
    """Sales and margin per site and level-4 section, every section, with its code and label on the run day."""
    ancestors = ancestor_at_level(t.hierarchy_link, as_of)
    sections = ancestors.where(F.col("level") == level).select("article_id", F.col("node_id").alias("section_id"))
    moves = sales_movements(t.stock_movement, start, end, movement_type)
    per_unit = _per_site_unit(moves)
    units = t.article_unit.select("unit_id", "article_id")
    arts = t.article.select("article_id")
    attrs = valid_attributes(t.article_attribute, as_of, attr_class).select("article_id")
    joined = per_unit.join(units, "unit_id").join(arts, "article_id").join(attrs, "article_id") \
        .join(sections, "article_id")
    grouped = final_sales(joined, ["site_id", "section_id"])
    codes = node_code_lookup(t.hierarchy_link, sections.select(F.col("section_id").alias("node_id")))
    labels = labels_in(t.object_label, lang).withColumnRenamed("object_id", "node_id")
    info = codes.join(labels, "node_id", "left").select(
        F.col("node_id").alias("section_id"), F.col("node_code").alias("section_code"),
        F.col("label").alias("section_label"),
    )
    return grouped.join(info, "section_id", "left").select(
        "site_id", "section_id", "section_code", "section_label", *MEASURES
    )


def sales_margin_point_in_time(t: Tables, start, end, movement_type: int = 150, level: int = 4,
                               attr_class: str = "CNUF") -> DataFrame:
    """Sales and margin per site, section and supplier, resolved on each movement's own day.

    Facts are first reduced to (site, unit, day) partial sums.  Units with
    their dated sections and suppliers form one catalogue-sized table with a row per
    unit, section, supplier and run of days; the sums meet it in one join on
    the unit, broadcast if its measured size allows.
    """
    moves = sales_movements(t.stock_movement, start, end, movement_type).withColumn("day", day_of("moved_at"))
    per_day = partial_sales(moves, ["site_id", "unit_id", "day"])
    placed = article_classification_history(t.hierarchy_link, *period_days(start, end)).select(
        "article_id", "from_day", "to_day", F.col(f"level{level}_id").alias("section_id")).where("section_id is not null")
    suppliers = t.article_attribute.where(F.col("attr_class") == F.lit(attr_class)).select(
        F.col("article_id").alias("_article"), F.col("attr_value").alias("vendor_code"),
        day_of("valid_from").alias("_start"), day_of("valid_to").alias("_end"))
    dated = placed.join(suppliers, (F.col("article_id") == F.col("_article"))
                        & overlap(("from_day", "to_day"), ("_start", "_end")))
    units = t.article_unit.select(F.col("unit_id").alias("_unit"), "article_id").join(dated, "article_id").select(
        "_unit", "section_id", "vendor_code", F.greatest("from_day", "_start").alias("_first"),
        F.least("to_day", "_end").alias("_last"))
    joined = join_catalogue(per_day, units, (F.col("unit_id") == F.col("_unit"))
                            & F.col("day").between(F.col("_first"), F.col("_last")))
    return joined.groupBy("site_id", "section_id", "vendor_code").agg(
        neg_sum("_qty", QTY).alias("quantity_sold"),
        neg_sum("_gross", MONEY).alias("gross_revenue"),
        neg_sum("_margin", MONEY).alias("net_margin"),
    )


def daily_sales_by_site(stock_movement: DataFrame, movement_type: int = 150) -> DataFrame:
    """Daily sales count, quantity, revenue and margin of every site (negated sums)."""
    return (
        stock_movement.where(F.col("movement_type") == movement_type)
        .groupBy("site_id", day_of("moved_at").alias("sale_day"))
        .agg(
            F.count(F.lit(1)).alias("movement_count"),
            neg_sum("quantity", QTY).alias("quantity_sold"),
            neg_sum("gross_amount", MONEY).alias("gross_revenue"),
            neg_sum(net_margin_term(), MONEY).alias("net_margin"),
        )
    )


def group_negated_sum(stock_movement: DataFrame, movement_type: int = 150) -> DataFrame:
    """Sign-flipped sums of quantity, gross, tax and cost per site and unit."""
    return stock_movement.where(F.col("movement_type") == movement_type).groupBy("site_id", "unit_id").agg(
        neg_sum("quantity", QTY).alias("quantity_sold"),
        neg_sum("gross_amount", MONEY).alias("gross_revenue"),
        neg_sum("tax_amount", MONEY).alias("tax_value"),
        neg_sum("cost_amount", MONEY).alias("cost_value"),
    )


def net_revenue_by_site(stock_movement: DataFrame, movement_type: int = 150) -> DataFrame:
    """Minus the sum of gross - tax per site over rows with both set."""
    return stock_movement.where(F.col("movement_type") == movement_type).groupBy("site_id").agg(
        neg_sum(net_revenue_term(), MONEY).alias("net_revenue")
    )


def net_margin_by_site(stock_movement: DataFrame, movement_type: int = 150) -> DataFrame:
    """Minus the sum of gross - tax - cost per site, nulls as zero; never null."""
    return stock_movement.where(F.col("movement_type") == movement_type).groupBy("site_id").agg(
        neg_sum(net_margin_term(), MONEY).alias("net_margin")
    )
