"""Standing streaming jobs run over the stored history; each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola import jobs
from gondola.functions.dates import ts_literal
from gondola.plans import sales
from gondola.session import scratch_dir
from gondola.sources.tables import Tables, read_table
from gondola.streaming import alerts, incremental, movements
from gondola.streaming.replay import replay
from gondola.streaming.tables import read_table as read_stored

# What streaming_orphan_lines returns, over the whole tables.
ORPHAN_LINES_SQL = """
SELECT receipt_id, line_no, line_received_at, site_id, article_id, article_code FROM receipt_line l
WHERE NOT EXISTS (SELECT 1 FROM receipt r WHERE r.receipt_id = l.receipt_id
                  AND r.received_at BETWEEN l.line_received_at - INTERVAL 7 DAY AND l.line_received_at + INTERVAL 7 DAY)
"""


def _replay_movements(spark: SparkSession, base_dir: str, start) -> str:
    """Run ``start(stream, table_dir, checkpoint_dir)`` over all movements in load order; returns the table's folder."""
    stored = {"movements": (read_table(spark, base_dir, "stock_movement"), "loaded_at")}
    root = replay(spark, stored, lambda landing, root: start(
        movements.movement_stream(spark, landing["movements"]), f"{root}/table", f"{root}/progress"))
    return f"{root}/table"


def streaming_movement_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movement once."""
    return spark.read.schema(movements.MOVEMENT_SCHEMA).parquet(_replay_movements(spark, base_dir, movements.dedup_movements))


def streaming_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales per site."""
    table = _replay_movements(spark, base_dir, movements.maintain_daily_sales)
    return read_stored(spark, table, movements.DAILY_SCHEMA).select("site_id", "sale_day", "movement_count", "quantity_sold", "gross_revenue")


def streaming_sales_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales-and-margin report of the closing period from sums that the stream keeps."""
    table = _replay_movements(spark, base_dir, lambda *to: movements.maintain_period_partials(*to, *jobs.SALES_PERIOD))
    t = Tables(spark, base_dir)
    partials = read_stored(spark, table, movements.PARTIAL_SCHEMA).drop("site_group")
    return sales.sales_margin_from_partials(t, partials, jobs.nodes_by_code(
        t.hierarchy_link, jobs.SALES_LEVEL, jobs.SALES_SECTION_CODES), jobs.AS_OF)


def streaming_silent_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that usually sell at a site but have stopped, or had for a while."""
    return alerts.silent_units(spark, _replay_movements(spark, base_dir, alerts.watch_silent_units))


def streaming_orphan_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt lines whose header did not arrive within a week before or after them."""
    t = Tables(spark, base_dir)
    lines = t.receipt_line.select("receipt_id", "line_no", "line_received_at", "site_id", "article_id", "article_code")
    headers = t.receipt.select("receipt_id", "received_at")
    last = lines.agg(F.max("line_received_at")).first()[0], headers.agg(F.max("received_at")).first()[0]

    def close(landing: dict[str, str]) -> None:
        if any(last):
            alerts.close_streams(spark, landing["lines"], landing["headers"], max(filter(None, last)))

    root = replay(spark, {"lines": (lines, "line_received_at"), "headers": (headers, "received_at")}, lambda landing, root:
                  alerts.write_orphan_lines(spark, landing["lines"], landing["headers"], f"{root}/table", f"{root}/progress"), close)
    return spark.read.schema(alerts.LINE_SCHEMA).parquet(f"{root}/table")


def sales_margin_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored daily sales per site and unit after a refresh at the closing of 2024 and one with all movements."""
    table = f"{scratch_dir(spark, 'incremental')}/unit_daily_sales"
    sm = read_table(spark, base_dir, "stock_movement")
    incremental.refresh_unit_daily_sales(sm.where(F.col("loaded_at") < ts_literal("2025-01-01")), table)
    return incremental.refresh_unit_daily_sales(sm, table)
