"""Row filters of the reports.

Each filter compares bare stored columns with literals, so Parquet and JDBC
scans receive the predicates (``PushedFilters``) and skip row groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.dates import in_period, valid_at, valid_on_day


def filter_equals(df: DataFrame, **equalities) -> DataFrame:
    """Conjunction of exact equalities, e.g. ``attr_class='CNUF', attr_value='012345'``.

    Text is compared as stored (case, spaces, accents); a null never equals.
    """
    cond = F.lit(True)
    for name, value in equalities.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Membership in a literal list; repeats in the list never repeat rows, null matches nothing."""
    distinct = sorted({v for v in values if v is not None})
    if not distinct:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(distinct))


def filter_period(df: DataFrame, column: str, start, end) -> DataFrame:
    """Half-open period ``start <= column < end``; day-first text bounds read as midnight."""
    return df.where(in_period(column, start, end))


def filter_valid_at(df: DataFrame, as_of, valid_from: str = "valid_from",
                    valid_to: str = "valid_to") -> DataFrame:
    """Rows whose raw validity contains midnight of the run day (null bound: out)."""
    return df.where(valid_at(valid_from, valid_to, as_of))


def filter_valid_on_day(df: DataFrame, as_of, valid_from: str = "valid_from",
                        valid_to: str = "valid_to") -> DataFrame:
    """Rows whose validity counted in whole days contains the run day (null bound: out)."""
    return df.where(valid_on_day(valid_from, valid_to, as_of))


def node_id_frame(spark, node_ids) -> DataFrame:
    """Node ids given as a list or as a DataFrame with a ``node_id`` column, deduplicated."""
    if isinstance(node_ids, DataFrame):
        return node_ids.select(F.col("node_id").cast("bigint").alias("node_id")).distinct()
    ids = sorted({int(n) for n in node_ids if n is not None})
    return spark.createDataFrame([(i,) for i in ids], "node_id bigint")


def articles_under(ancestors: DataFrame, level: int, node_ids) -> DataFrame:
    """Distinct article ids whose ancestor at ``level`` is one of ``node_ids``.

    ``ancestors`` is the output of ``ancestor_at_level``.  The result has one
    row per article at most (catalogue-sized), so joining facts to it never
    adds rows.
    """
    nodes = node_id_frame(ancestors.sparkSession, node_ids)
    return (
        ancestors.where(F.col("level") == level)
        .join(nodes, "node_id", "left_semi")
        .select("article_id")
        .distinct()
    )


def filter_subtree(movements: DataFrame, article_unit: DataFrame, ancestors: DataFrame,
                   level: int, node_ids) -> DataFrame:
    """Stock movements whose unit's article sits under one of ``node_ids`` at ``level``.

    The qualifying units are resolved on the catalogue first, then the facts
    are semi-joined on ``unit_id``: the filter never adds or changes rows.
    """
    arts = articles_under(ancestors, level, node_ids)
    units = article_unit.select("unit_id", "article_id").join(arts, "article_id", "left_semi")
    return movements.join(units.select("unit_id"), "unit_id", "left_semi").select(*movements.columns)
