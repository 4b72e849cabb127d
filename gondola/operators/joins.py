"""Joins of the reports: multiway inner joins, effective-dated attributes, ordered totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from gondola.functions.dates import valid_on_day
from gondola.session import scratch_dir
from gondola.sources.storage import spark_path

# Largest catalogue-side table, in measured bytes, sent whole to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Size of the values of ``df``: eight bytes per value plus the byte length of texts and binaries."""
    row = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row = row + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    total = df.agg(F.sum(row)).first()[0]
    return int(total or 0)


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, worked out once and read from a new folder of the shared storage wherever they are used."""
    folder = spark_path(f"{scratch_dir(df.sparkSession, purpose)}/rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_catalogue(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join fact rows to a catalogue-sized table ``dim``.

    ``dim`` is measured first.  Within ``limit_bytes`` it is broadcast, so the
    facts are never shuffled on the key and a hot key costs nothing extra;
    beyond it the join stays a shuffle join whose skewed partitions adaptive
    execution splits.  Nothing is kept between calls, so a replaced catalogue
    file is seen at once.
    """
    side = F.broadcast(dim) if measured_bytes(dim) <= limit_bytes else dim
    return facts.join(side, on, how)


def valid_attributes(article_attribute: DataFrame, as_of, attr_class: str = "CNUF") -> DataFrame:
    """Attribute rows of one class valid on the run day in whole days; repeats kept."""
    return article_attribute.where(
        (F.col("attr_class") == F.lit(attr_class)) & valid_on_day("valid_from", "valid_to", as_of)
    )


def join_inner_multiway(stock_movement: DataFrame, article_unit: DataFrame, article: DataFrame,
                        article_attribute: DataFrame, attr_class: str = "CNUF") -> DataFrame:
    """Movements joined to unit, article and every attribute row of a class (no validity filter)."""
    m = stock_movement.select("movement_id", "site_id", "unit_id", "moved_at", "quantity", "gross_amount")
    u = article_unit.select("unit_id", "article_id")
    a = article.select("article_id", "article_code")
    attrs = article_attribute.where(F.col("attr_class") == F.lit(attr_class)).select(
        "article_id", "attr_value", "valid_from", "valid_to"
    )
    return (
        join_catalogue(m, u.join(a, "article_id").join(attrs, "article_id"), "unit_id")
        .select("movement_id", "site_id", "unit_id", "moved_at", "quantity", "gross_amount",
                "article_id", "article_code", "attr_value", "valid_from", "valid_to")
    )


def join_effective_dated(article: DataFrame, article_attribute: DataFrame, as_of,
                         attr_class: str = "CNUF") -> DataFrame:
    """Each article with every attribute row of the class valid on the run day (drops or multiplies)."""
    valid = valid_attributes(article_attribute, as_of, attr_class).select("article_id", "attr_value", "valid_from")
    return article.select("article_id", "article_code").join(valid, "article_id").select(
        "article_id", "article_code", "attr_value", "valid_from"
    )


def ordered_totals(order_line: DataFrame) -> DataFrame:
    """``(order_id, article_id, ordered_qty)``: sum of ordered quantities, nulls skipped."""
    return order_line.groupBy("order_id", "article_id").agg(
        F.sum("ordered_qty").cast("decimal(22,3)").alias("ordered_qty")
    )


def join_correlated_sum(receipt_line: DataFrame, receipt: DataFrame, order_line: DataFrame) -> DataFrame:
    """Each receipt line with the total ordered for its header's order and its article (null if none).

    The correlated sum becomes one aggregation of ``order_line`` and a left
    join, so every order line is read once however many receipt lines match.
    """
    lines = receipt_line.select("receipt_id", "line_no", "article_id").join(
        receipt.select("receipt_id", "order_id"), "receipt_id"
    )
    return lines.join(ordered_totals(order_line), ["order_id", "article_id"], "left").select(
        "receipt_id", "line_no", "article_id", "order_id", "ordered_qty"
    )


def project_alias(receipt_line: DataFrame, receipt: DataFrame) -> DataFrame:
    """Receipt lines with header columns, each output name taken from its named table."""
    line = receipt_line.alias("line")
    head = receipt.alias("head")
    return line.join(head, F.col("line.receipt_id") == F.col("head.receipt_id")).select(
        F.col("line.receipt_id").alias("receipt_id"),
        F.col("line.line_received_at").alias("line_received_at"),
        F.col("line.site_id").alias("site_id"),
        F.col("head.order_code").alias("order_code"),
        F.col("head.ordered_at").alias("ordered_at"),
        F.col("head.due_at").alias("due_at"),
        F.col("line.article_code").alias("article_code"),
    )
