"""The retail extract tables, read as Parquet from one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gondola.sources.storage import shown_path

RETAIL_TABLES = (
    "stock_movement",
    "site_link",
    "receipt",
    "receipt_line",
    "order_line",
    "article",
    "article_unit",
    "article_attribute",
    "barcode",
    "hierarchy_link",
    "object_label",
    "vendor_master",
    "merchandising_link",
    "receipt_line_status",
)


# Schemas already inferred in this process, by application, path and the
# modification stamp of its folders.  Inferring a Parquet schema runs a Spark job per
# read; a run reads the same tables in many reports, so later reads pass the
# known schema instead.  Adding or replacing files changes the stamp.
_SCHEMAS: dict[tuple, StructType] = {}


def _stamp(path: str):
    """Modification times of the table's file or of all its folders; null for what is not a mounted path."""
    local = shown_path(path)
    if "://" in local or not os.path.exists(local):
        return None
    if os.path.isfile(local):
        return os.stat(local).st_mtime_ns, os.stat(local).st_size
    return tuple(sorted((folder, os.stat(folder).st_mtime_ns) for folder, _, _ in os.walk(local)))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    stamp = _stamp(path)
    if stamp is None:
        return spark.read.parquet(path)
    key = (spark.sparkContext.applicationId, path, stamp)
    schema = _SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to the tables of one folder; each read is planned once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RETAIL_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]


def register_tables(spark: SparkSession, base_dir: str, names=RETAIL_TABLES) -> list[str]:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return list(names)
