"""A table stored so that filters on any of several columns read few of its files."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.functions.dates import ts_literal
from gondola.sources.storage import spark_path

ROWS_PER_FILE = 2_000_000
INDEX_FOLDER = "value_ranges"


def write_clustered(df: DataFrame, columns: list[str], folder: str, rows_per_file: int = ROWS_PER_FILE,
                    least_parts: int = 4) -> DataFrame:
    """Write ``df`` to new files below ``folder`` and return, and store beside them, each file's rows and value ranges.

    Every column's values are cut into ranges of about equal rows, at least
    ``least_parts`` of them, or more for large tables.  The cells of this grid
    are numbered along a Z-shaped curve, which keeps neighbours together, and
    written each to files of its own.  So a value of one column lies in the
    files of one range only, whatever the other columns hold.
    """
    rows = df.count()
    parts = max(least_parts, math.ceil((rows / rows_per_file) ** (1 / len(columns))))
    bits = max(math.ceil(math.log2(parts)), 1)
    parts = 1 << bits
    shares = F.array(*[F.lit(k / parts) for k in range(1, parts)])
    bounds = df.select(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]).first()
    curve = F.lit(0).cast("bigint")
    for k, c in enumerate(columns):
        limits = [ts_literal(x) if isinstance(x, dt.datetime) else F.lit(x) for x in sorted(set(bounds[c] or []))]
        place = sum((F.when(F.col(c) > limit, 1).otherwise(0) for limit in limits), F.lit(0))
        for bit in range(bits):
            one = F.shiftright(place, bit).bitwiseAND(F.lit(1)).cast("bigint")
            curve = curve + one * (1 << (bit * len(columns) + k))
    data = f"{spark_path(folder)}/rows"
    (df.withColumn("_cell", curve).hint("rebalance", "_cell")
     .write.partitionBy("_cell").option("maxRecordsPerFile", rows_per_file).parquet(data))
    stored = df.sparkSession.read.schema(df.schema).parquet(data)
    ranges = stored.groupBy(F.input_file_name().alias("file_path")).agg(
        F.count(F.lit(1)).alias("row_count"), *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))])
    ranges.coalesce(1).write.parquet(f"{spark_path(folder)}/{INDEX_FOLDER}")
    return df.sparkSession.read.parquet(f"{spark_path(folder)}/{INDEX_FOLDER}")


def read_matching(spark: SparkSession, folder: str, column: str, value) -> DataFrame:
    """Rows of a clustered table with one value in a column, from the files whose range holds it."""
    value = ts_literal(value) if isinstance(value, dt.datetime) else F.lit(value)
    ranges = spark.read.parquet(f"{spark_path(folder)}/{INDEX_FOLDER}")
    holding = ranges.where(value.between(F.col(f"min_{column}"), F.col(f"max_{column}")))
    files = [r["file_path"] for r in holding.select("file_path").collect()]
    everything = spark.read.parquet(f"{spark_path(folder)}/rows").drop("_cell")
    found = spark.read.schema(everything.schema).parquet(*files) if files else everything.limit(0)
    return found.where(F.col(column) == value)
