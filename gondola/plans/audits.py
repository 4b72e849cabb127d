"""Data-quality audits: rows the reports would drop, multiply or mislabel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import valid_on_day
from gondola.operators.hierarchy import REPORT_LEVELS, ancestor_at_level
from gondola.operators.joins import valid_attributes


def supplier_assignment_audit(article: DataFrame, article_attribute: DataFrame, as_of,
                              attr_class: str = "CNUF") -> DataFrame:
    """Articles with no supplier, or several, valid on the run day."""
    valid = valid_attributes(article_attribute, as_of, attr_class).groupBy("article_id").agg(
        F.count(F.lit(1)).alias("valid_count"),
        F.countDistinct("attr_value").alias("distinct_values"),
    )
    return (
        article.select("article_id", "article_code").join(valid, "article_id", "left")
        .select(
            "article_id", "article_code",
            F.coalesce("valid_count", F.lit(0)).cast("bigint").alias("valid_count"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        .where(F.col("valid_count") != 1)
        .withColumn("issue", F.when(F.col("valid_count") == 0, "none").otherwise("multiple"))
    )


def hierarchy_integrity_audit(article: DataFrame, hierarchy_link: DataFrame, as_of,
                              hierarchy_id: int = 1) -> DataFrame:
    """Articles whose placement on the run day is missing, ambiguous or incomplete."""
    parents = (
        hierarchy_link.where((F.col("hierarchy_id") == hierarchy_id)
                             & valid_on_day("valid_from", "valid_to", as_of))
        .groupBy(F.col("child_id").alias("article_id"))
        .agg(F.count(F.lit(1)).alias("parent_count"))
    )
    levels = ancestor_at_level(hierarchy_link, as_of, hierarchy_id).groupBy("article_id").agg(
        F.countDistinct("level").alias("levels_found")
    )
    full = len(REPORT_LEVELS)
    return (
        article.select("article_id").distinct()
        .join(parents, "article_id", "left").join(levels, "article_id", "left")
        .select(
            "article_id",
            F.coalesce("parent_count", F.lit(0)).cast("bigint").alias("parent_count"),
            F.coalesce("levels_found", F.lit(0)).cast("int").alias("levels_found"),
        )
        .where((F.col("parent_count") != 1) | (F.col("levels_found") < full))
        .withColumn(
            "issue",
            F.when(F.col("parent_count") == 0, "orphan")
            .when(F.col("parent_count") > 1, "ambiguous")
            .otherwise("incomplete"),
        )
    )


def _unmatched(facts: DataFrame, key: str, dim: DataFrame, dim_key: str, name: str) -> DataFrame:
    """Rows and different keys of ``facts`` without a partner; rows are counted by key before the join, so a hot key is one row."""
    keys = dim.select(F.col(dim_key).alias(key)).distinct()
    miss = facts.groupBy(key).count().join(keys, key, "left_anti")
    return miss.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"), F.count(key).alias("distinct_keys")).select(
        F.lit(name).alias("check_name"), "row_count", "distinct_keys")


def unresolved_references_audit(stock_movement: DataFrame, article_unit: DataFrame, article: DataFrame,
                                receipt: DataFrame, receipt_line: DataFrame,
                                vendor_master: DataFrame) -> DataFrame:
    """Four counts of fact rows whose reference points nowhere; zero counts included."""
    checks = [
        _unmatched(stock_movement, "unit_id", article_unit, "unit_id", "movement_without_unit"),
        _unmatched(article_unit, "article_id", article, "article_id", "unit_without_article"),
        _unmatched(receipt_line, "receipt_id", receipt, "receipt_id", "line_without_receipt"),
        _unmatched(receipt, "vendor_id", vendor_master, "vendor_id", "receipt_without_vendor"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def label_coverage(article: DataFrame, hierarchy_link: DataFrame, object_label: DataFrame,
                   langs=("FR", "EN")) -> DataFrame:
    """Per language and object kind: objects, missing labels, padded labels, repeated label rows."""
    objects = (
        article.select(F.col("article_id").alias("object_id"), F.lit("article").alias("object_kind"))
        .unionByName(
            hierarchy_link.where(F.col("child_level") < 8)
            .select(F.col("child_id").alias("object_id"), F.lit("node").alias("object_kind"))
        )
        .distinct()
    )
    per_object = (
        object_label.where(F.col("lang").isin(list(dict.fromkeys(langs))))
        .groupBy("lang", "object_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.when(F.col("label").rlike(r"^\s|\s$"), 1).otherwise(0)).alias("_padded"),
        )
    )
    grid = objects.withColumn("lang", F.explode(F.array(*[F.lit(lang) for lang in dict.fromkeys(langs)])))
    return (
        grid.join(per_object, ["lang", "object_id"], "left")
        .groupBy("lang", "object_kind")
        .agg(
            F.count(F.lit(1)).alias("object_count"),
            F.count(F.when(F.col("_rows").isNull(), 1)).alias("missing_count"),
            F.count(F.when(F.col("_padded") == 1, 1)).alias("padded_count"),
            F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_count"),
        )
    )


def barcode_conflicts(barcode: DataFrame, article_unit: DataFrame, as_of) -> DataFrame:
    """Barcodes valid on the run day for two or more distinct units."""
    valid = barcode.where(valid_on_day("valid_from", "valid_to", as_of)).select("barcode", "unit_id").distinct()
    return (
        valid.join(article_unit.select("unit_id", "article_id"), "unit_id", "left")
        .groupBy("barcode")
        .agg(F.countDistinct("unit_id").alias("unit_count"), F.countDistinct("article_id").alias("article_count"))
        .where(F.col("unit_count") >= 2)
    )


def vendor_code_conflicts(vendor_master: DataFrame) -> DataFrame:
    """Supplier numbers held by two or more vendor rows, with the holders' ids ascending."""
    return (
        vendor_master.groupBy("vendor_code")
        .agg(F.count(F.lit(1)).alias("vendor_count"),
             F.array_sort(F.collect_list("vendor_id")).alias("vendor_ids"))
        .where(F.col("vendor_count") >= 2)
    )


def late_movements(stock_movement: DataFrame, lag_days: float = 1) -> DataFrame:
    """Per site and month of the movement: rows, rows loaded more than ``lag_days`` late, worst delay."""
    delay_days = F.timestamp_diff("MICROSECOND", F.col("moved_at"), F.col("loaded_at")) / F.lit(86_400_000_000.0)
    return (
        stock_movement.select("site_id", "moved_at", delay_days.alias("_delay"))
        .groupBy("site_id", F.trunc(F.to_date("moved_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("movement_count"),
            F.count(F.when(F.col("_delay") > F.lit(float(lag_days)), 1)).alias("late_count"),
            F.max("_delay").cast("double").alias("max_delay_days"),
        )
    )


def movement_dedup(stock_movement: DataFrame) -> DataFrame:
    """One row per movement id: replayed copies (identical rows) are dropped."""
    return stock_movement.dropDuplicates(["movement_id"])
