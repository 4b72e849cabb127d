"""Incremental refresh of a stored daily sales table per site and unit.

The table is stored by month of ``sale_day``, together with the greatest
``loaded_at`` already processed.  A run reads only movements loaded after that
mark, finds the (site, day) pairs they touch, recomputes those pairs from every
stored movement of their days, and replaces them.  New rows and new mark
appear in one step, so a stopped run leaves the table as it was and can be run
again; a run with nothing new changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import day_of, ts_literal
from gondola.operators.aggregates import MONEY, QTY, neg_sum
from gondola.streaming.tables import create_table, read_table, replace_rows, table_state

UNIT_DAILY_SCHEMA = (
    "site_id bigint, unit_id bigint, sale_day date, quantity_sold decimal(38,3), gross_revenue decimal(38,4), "
    "sale_month date"
)


def refresh_unit_daily_sales(stock_movement: DataFrame, table_dir: str, movement_type: int = 150) -> DataFrame:
    """Bring the table up to date with movements loaded since the mark; returns the whole table."""
    mark = table_state(table_dir)["mark"]
    sales = stock_movement.where(F.col("movement_type") == movement_type)
    fresh = sales if mark is None else sales.where(F.col("loaded_at") > ts_literal(mark))
    seen = fresh.agg(F.max("loaded_at").alias("mark"), F.min("moved_at").alias("first"),
                     F.max("moved_at").alias("last")).first()
    if seen["mark"] is not None:
        month = F.trunc("sale_day", "month")
        touched = fresh.select("site_id", day_of("moved_at").alias("sale_day")).distinct().withColumn("sale_month", month)
        # The bounds as literals let the scan skip files and row groups of other days.
        first, last = (dt.datetime.combine(seen[k].date(), dt.time()) for k in ("first", "last"))
        recomputed = (
            sales.where((F.col("moved_at") >= ts_literal(first)) & (F.col("moved_at") < ts_literal(last + dt.timedelta(1))))
            .withColumn("sale_day", day_of("moved_at"))
            .join(touched, ["site_id", "sale_day"], "left_semi")
            .groupBy("site_id", "unit_id", "sale_day")
            .agg(neg_sum("quantity", QTY).alias("quantity_sold"),
                 neg_sum("gross_amount", MONEY).alias("gross_revenue"))
            .withColumn("sale_month", month)
        )
        create_table(table_dir)
        replace_rows(recomputed, touched, table_dir, "sale_month", seen["mark"].isoformat())
    return read_table(stock_movement.sparkSession, table_dir, UNIT_DAILY_SCHEMA).select(
        "site_id", "unit_id", "sale_day", "quantity_sold", "gross_revenue")
