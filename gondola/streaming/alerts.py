"""Alerts from streams: receipt lines without a receipt header, and units that have stopped selling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gondola.functions.dates import day_literal, day_of
from gondola.streaming.movements import SITE_GROUPS, use_rocksdb
from gondola.streaming.tables import create_table, read_table, replace_rows, table_state

LINE_SCHEMA = ("receipt_id bigint, line_no int, line_received_at timestamp_ntz, site_id bigint, article_id bigint, article_code string")
NO_RECEIPT = -(2**63)
HEADER_SCHEMA = "receipt_id bigint, received_at timestamp_ntz"
SILENCE_SCHEMA = "site_group int, site_id bigint, unit_id bigint, last_sale_day date, resumed_on date"


def _instant(time: str) -> Column:
    """A time without zone as an instant, read as UTC whatever the session's zone."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})"))


def orphan_lines(lines: DataFrame, headers: DataFrame, max_wait_hours: int = 7 * 24, lateness: str = "1 day") -> DataFrame:
    """Receipt lines, as a stream, without a header of their receipt within ``max_wait_hours`` before or after them.

    A line is given out once both streams are past the time in which its header
    could come; headers and lines are forgotten then.  Rows that come more
    than ``lateness`` out of order may be missed.
    """
    left = lines.withColumn("line_at", _instant("line_received_at")).withWatermark("line_at", lateness)
    right = headers.select(F.col("receipt_id").alias("header_id"), _instant("received_at").alias("header_at")).withWatermark(
        "header_at", lateness)
    wait = F.expr(f"interval {max_wait_hours} hours")
    in_time = ((F.col("receipt_id") == F.col("header_id")) & (F.col("header_at") >= F.col("line_at") - wait)
               & (F.col("header_at") <= F.col("line_at") + wait))
    return left.join(right, in_time, "left_outer").where("header_at is null").select(*lines.columns)


def close_streams(spark: SparkSession, lines_dir: str, headers_dir: str, after: dt.datetime) -> None:
    """End both streams with a row far ``after`` all others, so that no line waits any longer.

    The two rows share a receipt number that no receipt has, so neither is given out.
    """
    end = after + dt.timedelta(days=365)
    spark.createDataFrame([(NO_RECEIPT, None, end, None, None, None)], LINE_SCHEMA).write.mode("append").parquet(lines_dir)
    spark.createDataFrame([(NO_RECEIPT, end)], HEADER_SCHEMA).write.mode("append").parquet(headers_dir)


def write_orphan_lines(spark: SparkSession, lines_dir: str, headers_dir: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Add the orphan lines of all files that have landed to a table; progress and waiting rows are saved for the next run."""
    use_rocksdb(spark)
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(lines_dir)
    headers = spark.readStream.schema(HEADER_SCHEMA).parquet(headers_dir)
    return (orphan_lines(lines, headers).writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())


def silent_spells(pairs: DataFrame, usual_days: int = 4, usual_within: int = 28, silence: int = 14) -> DataFrame:
    """Days after which a pair with its sale ``days`` did not sell for ``silence`` days, though it usually did.

    Usually means ``usual_days`` sale days or more among the ``usual_within``
    days that end with the last one.  resumed_on is the next sale day, if any;
    without one, the silence is complete only when ``silence`` days are over.
    """
    days = F.array_sort("days")
    none = F.lit(None).cast("date")
    steps = F.arrays_zip(days.alias("last_sale_day"), F.slice(days, F.lit(2), F.size("days")).alias("resumed_on"),
                         F.concat(F.array(*[none] * (usual_days - 1)), days).alias("earlier"))
    return (pairs.select("site_group", "site_id", "unit_id", F.inline(steps))
            .where((F.datediff("last_sale_day", "earlier") < usual_within)
                   & (F.col("resumed_on").isNull() | (F.datediff("resumed_on", "last_sale_day") > silence)))
            .drop("earlier"))


def watch_silent_units(stream: DataFrame, table_dir: str, checkpoint_dir: str, sale_type: int = 150) -> StreamingQuery:
    """Keep a table of silent spells current while movements arrive, however late.

    The saved state is the set of sale days of each site and unit.  Spells of
    the pairs that a batch touches are worked out anew and take the place of
    their earlier ones.  The day that the stream has reached is stored with the
    table; it decides when a spell that still lasts is due.
    """
    use_rocksdb(stream.sparkSession)
    create_table(table_dir)
    group = F.pmod(F.xxhash64("site_id"), F.lit(SITE_GROUPS)).cast("int").alias("site_group")
    sales = stream.groupBy(group, "site_id", "unit_id").agg(
        F.collect_set(F.when(F.col("movement_type") == sale_type, day_of("moved_at"))).alias("days"),
        F.max(day_of("moved_at")).alias("reached"))

    def update(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            reached = kept.agg(F.max("reached")).first()[0]
            known = table_state(table_dir)["mark"]
            mark = max(filter(None, [known, reached and reached.isoformat()]), default=None)
            replace_rows(silent_spells(kept), kept.select("site_group", "site_id", "unit_id"), table_dir, "site_group", mark)
        finally:
            kept.unpersist()

    return (sales.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(update)
            .trigger(availableNow=True).start())


def silent_units(spark: SparkSession, table_dir: str, silence: int = 14) -> DataFrame:
    """Spells that are due: those that have ended, and those that have lasted ``silence`` days when the stream got there."""
    reached = table_state(table_dir)["mark"]
    due = F.col("resumed_on").isNotNull()
    if reached:
        due = due | (F.datediff(day_literal(reached), "last_sale_day") > silence)
    return read_table(spark, table_dir, SILENCE_SCHEMA).where(due).select("site_id", "unit_id", "last_sale_day", "resumed_on")
