"""Rows that differ between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of groups whose checksums are compared.
BUCKETS = 1 << 16


def table_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that occur a different number of times in two tables with the same columns.

    Returns their columns, old_count, new_count and change: inserted, deleted
    or repeated.  Null equals null.  Rows are dealt by hash to buckets, whose
    checksums don't depend on order and show where the tables differ.  Only
    rows of those buckets are shuffled and compared, so two versions that are
    nearly the same cost little more than reading them twice.
    """
    columns = new.columns
    # Equal numbers must hash alike, so the old rows take the new types.
    old = old.select(*[F.col(c).cast(new.schema[c].dataType).alias(c) for c in columns])
    sides = old.withColumn("_side", F.lit(1)).unionByName(new.withColumn("_side", F.lit(-1)))
    row = F.xxhash64(F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in columns]))
    dealt = sides.withColumn("_hash", row).withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)).cast("int"))
    checksum = F.sum(F.col("_side") * F.col("_hash").cast("decimal(38,0)"))
    # At most BUCKETS numbers.
    changed = dealt.groupBy("_bucket").agg(checksum.alias("sum"), F.sum("_side").alias("more")).where("sum <> 0 or more <> 0")
    counted = (dealt.join(F.broadcast(changed), "_bucket", "left_semi").groupBy(*columns)
               .agg(F.count(F.when(F.col("_side") == 1, 1)).alias("old_count"), F.count(F.when(F.col("_side") == -1, 1)).alias("new_count")))
    return counted.where("old_count <> new_count").withColumn(
        "change", F.when(F.col("old_count") == 0, "inserted").when(F.col("new_count") == 0, "deleted").otherwise("repeated"))
