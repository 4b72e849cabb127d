"""Remote relational databases read through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, *, table: str | None = None, query: str | None = None,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or a query result into the cluster.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries run in parallel by the executors; without
    them one task reads everything.  A query is wrapped as a derived table with
    a newline before the closing parenthesis, so a trailing ``--`` comment in
    the text cannot swallow it.  Filters and column selections applied to the
    result are pushed into the remote query.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"(\n{query.rstrip().rstrip(';')}\n) gondola_q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
