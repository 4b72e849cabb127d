"""Structured Streaming over the stock-movement feed.

The feed is a folder where the extract drops Parquet files in load order.
Each stream keeps its progress and state in a checkpoint folder on shared
storage, so a stopped job restarts where it left off; sinks are either the
file sink (exactly-once through its commit log) or idempotent upserts in
``foreachBatch`` keyed by the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gondola.functions.dates import day_of, in_period
from gondola.operators.aggregates import MONEY, QTY, neg_sum
from gondola.streaming.tables import create_table, replace_rows

MOVEMENT_SCHEMA = (
    "movement_id bigint, site_id bigint, unit_id bigint, movement_type int, moved_at timestamp_ntz, "
    "quantity decimal(12,3), gross_amount decimal(18,4), tax_amount decimal(18,4), "
    "cost_amount decimal(18,4), loaded_at timestamp_ntz"
)
DAILY_SCHEMA = (
    "site_id bigint, sale_day date, movement_count bigint, quantity_sold decimal(38,3), "
    "gross_revenue decimal(38,4), sale_month date"
)
PARTIAL_SCHEMA = (
    "site_group int, site_id bigint, unit_id bigint, _qty decimal(38,3), _gross decimal(38,4), "
    "_tax decimal(38,4), _net decimal(38,4), _cost decimal(38,4), _margin decimal(38,4)"
)


# Parts in which the sums of an open period are stored; each batch rewrites those that it touches.
SITE_GROUPS = 64


def movement_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stock movements as a stream, reading the landing folder's files oldest first.

    ``files_per_trigger`` bounds a batch; without it a batch takes all files there are.
    """
    reader = spark.readStream.schema(MOVEMENT_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of streams on disk, unless the session chose another store.

    The rows of the state are not counted, since that costs a lookup before
    every write, and a join keeps its state in one store per partition instead
    of four.  Values that the session was given stay.
    """
    prefix = "spark.sql.streaming"
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    if spark.conf.get(f"{prefix}.stateStore.providerClass", None) in (None, provider):
        for key, value in (("stateStore.providerClass", provider), ("stateStore.rocksdb.trackTotalNumberOfRows", "false"),
                           ("join.stateFormatVersion", "3")):
            if spark.conf.get(f"{prefix}.{key}", None) is None:
                spark.conf.set(f"{prefix}.{key}", value)


def dedup_movements(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Write each movement id once, however late its copies arrive.

    The seen ids live in the (RocksDB) state store, partitioned by id across
    the executors; the file sink's commit log makes the output exactly-once
    across restarts.  Late rows are never dropped: there is no watermark.
    """
    use_rocksdb(stream.sparkSession)
    return (
        stream.dropDuplicates(["movement_id"])
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def daily_sales_updates(stream: DataFrame, movement_type: int = 150) -> DataFrame:
    """Running daily totals per site; in update mode each batch emits the days it changed."""
    return (
        stream.where(F.col("movement_type") == movement_type)
        .groupBy("site_id", day_of("moved_at").alias("sale_day"))
        .agg(
            F.count(F.lit(1)).alias("movement_count"),
            neg_sum("quantity", QTY).alias("quantity_sold"),
            neg_sum("gross_amount", MONEY).alias("gross_revenue"),
        )
    )


def maintain_daily_sales(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep a month-partitioned daily sales table current; late rows restate their own day."""
    use_rocksdb(stream.sparkSession)
    create_table(table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The update reads the batch several times; keep it rather than re-run the stateful step.
        monthly = batch.withColumn("sale_month", F.trunc("sale_day", "month")).persist()
        try:
            replace_rows(monthly, monthly.select("site_id", "sale_day", "sale_month"), table_dir, "sale_month")
        finally:
            monthly.unpersist()

    return (
        daily_sales_updates(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def period_partials(stream: DataFrame, start, end, movement_type: int = 150) -> DataFrame:
    """Running plain sums of the report measures per (site, unit) for one open period."""
    return (
        stream.where((F.col("movement_type") == movement_type) & in_period("moved_at", start, end))
        .groupBy(F.pmod(F.xxhash64("site_id"), F.lit(SITE_GROUPS)).cast("int").alias("site_group"), "site_id", "unit_id")
        .agg(
            F.sum("quantity").cast(QTY).alias("_qty"),
            F.sum("gross_amount").cast(MONEY).alias("_gross"),
            F.sum("tax_amount").cast(MONEY).alias("_tax"),
            F.sum(F.col("gross_amount") - F.col("tax_amount")).cast(MONEY).alias("_net"),
            F.sum("cost_amount").cast(MONEY).alias("_cost"),
            F.sum(F.coalesce("gross_amount", F.lit(0)) - F.coalesce("tax_amount", F.lit(0))
                  - F.coalesce("cost_amount", F.lit(0))).cast(MONEY).alias("_margin"),
        )
    )


def maintain_period_partials(stream: DataFrame, table_dir: str, checkpoint_dir: str, start, end) -> StreamingQuery:
    """Keep the per-(site, unit) partial sums of an open period current in a table."""
    use_rocksdb(stream.sparkSession)
    create_table(table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            replace_rows(kept, kept.select("site_group", "site_id", "unit_id"), table_dir, "site_group")
        finally:
            kept.unpersist()

    return (
        period_partials(stream, start, end)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
