"""Approximate sales statistics computed in one pass with bounded error.

Each uses a mergeable sketch built per partition and merged in the final
aggregation, so a hot site never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import month_of

# HyperLogLog++ relative standard deviation of the distinct-unit estimate.
DISTINCT_RSD = 0.02
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 1000


def approx_distinct_units_by_site(stock_movement: DataFrame, movement_type: int = 150,
                                  rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct units sold per site and month (HyperLogLog++)."""
    return (
        stock_movement.where(F.col("movement_type") == movement_type)
        .groupBy("site_id", month_of("moved_at").alias("month"))
        .agg(F.approx_count_distinct("unit_id", rsd).alias("distinct_units"))
    )


def approx_margin_quantiles(stock_movement: DataFrame, movement_type: int = 150,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of per-movement sales value per site."""
    value = (-F.col("gross_amount")).cast("double")
    return (
        stock_movement.where((F.col("movement_type") == movement_type) & F.col("gross_amount").isNotNull())
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("movement_count"),
            F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("site_id", "movement_count",
                F.col("_q")[0].alias("p50_value"), F.col("_q")[1].alias("p90_value"))
    )


def approx_top_units(stock_movement: DataFrame, k: int = 100, movement_type: int = 150,
                     max_items_tracked: int = 10_000) -> DataFrame:
    """The ``k`` units sold most often, from a frequent-items sketch merged across partitions.

    Returns ``rank, unit_id, estimated_count``; the sketch bounds the counting
    error by the rows it did not track exactly.
    """
    top = stock_movement.where(F.col("movement_type") == movement_type).select(
        F.expr(f"approx_top_k(unit_id, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select(F.posexplode("top").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").cast("bigint").alias("unit_id"),
        F.col("item.count").cast("bigint").alias("estimated_count"),
    )
