"""Aggregates of the reports: counts, extremes and sign-flipped sums.

Sales are stored as negative amounts, so report figures are minus the sums.
All sums are exact decimals; Spark computes partial sums before each shuffle,
so a hot site or unit is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions.values import null_default

QTY = "decimal(38,3)"
MONEY = "decimal(38,4)"


def neg_sum(col: Column | str, dtype: str) -> Column:
    """Minus the sum, nulls skipped; null when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    return (-F.sum(c)).cast(dtype)


def net_revenue_term() -> Column:
    """gross - tax, null when either side is null (such rows add nothing)."""
    return F.col("gross_amount") - F.col("tax_amount")


def net_margin_term() -> Column:
    """gross - tax - cost with each null read as zero: never null."""
    z = "decimal(18,4)"
    return (null_default("gross_amount", z) - null_default("tax_amount", z)
            - null_default("cost_amount", z))


def group_count(df: DataFrame, keys: list[str], name: str = "row_count") -> DataFrame:
    """Rows per key, nulls included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_min_max(df: DataFrame, keys: list[str], low: str, high: str,
                  low_name: str, high_name: str) -> DataFrame:
    """Least ``low`` and greatest ``high`` per key; nulls skipped, extremes may come from different rows."""
    return df.groupBy(*keys).agg(F.min(low).alias(low_name), F.max(high).alias(high_name))


def sales_measures() -> list[Column]:
    """The six report measures over raw stock movements."""
    return [
        neg_sum("quantity", QTY).alias("quantity_sold"),
        neg_sum("gross_amount", MONEY).alias("gross_revenue"),
        neg_sum("tax_amount", MONEY).alias("tax_value"),
        neg_sum(net_revenue_term(), MONEY).alias("net_revenue"),
        neg_sum("cost_amount", MONEY).alias("cost_value"),
        neg_sum(net_margin_term(), MONEY).alias("net_margin"),
    ]


MEASURES = ["quantity_sold", "gross_revenue", "tax_value", "net_revenue", "cost_value", "net_margin"]


def partial_sales(df: DataFrame, keys: list[str]) -> DataFrame:
    """Plain (not negated) partial sums of the six measures per key, for re-aggregation."""
    return df.groupBy(*keys).agg(
        F.sum("quantity").alias("_qty"),
        F.sum("gross_amount").alias("_gross"),
        F.sum("tax_amount").alias("_tax"),
        F.sum(net_revenue_term()).alias("_net"),
        F.sum("cost_amount").alias("_cost"),
        F.sum(net_margin_term()).alias("_margin"),
    )


def final_sales(df: DataFrame, keys: list[str]) -> DataFrame:
    """Negated totals of partial sums: null only when every partial is null, as over raw rows."""
    return df.groupBy(*keys).agg(
        neg_sum("_qty", QTY).alias("quantity_sold"),
        neg_sum("_gross", MONEY).alias("gross_revenue"),
        neg_sum("_tax", MONEY).alias("tax_value"),
        neg_sum("_net", MONEY).alias("net_revenue"),
        neg_sum("_cost", MONEY).alias("cost_value"),
        neg_sum("_margin", MONEY).alias("net_margin"),
    )
