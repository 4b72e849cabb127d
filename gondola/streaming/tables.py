"""Stored Parquet tables that are brought up to date part by part, safely when a writer is stopped.

A table is a folder of written versions and one small state file, which names
the folder that holds each part (such as a month) and may carry a mark of how
far the input has been read.  An update writes new copies of the parts that it
touches beside the old ones, then replaces the state file in one rename.  A
reader or a rerun therefore sees the table before the update or after it,
never between.  Files of earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.sources.storage import exists, move, open_store, read_bytes, spark_path, write_bytes

STATE_FILE = "_table.json"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def table_state(path: str) -> dict:
    """``parts``: folder of each part below ``path``; ``mark``: what the last update stored, or null."""
    file = f"{path}/{STATE_FILE}"
    return json.loads(read_bytes(file)) if exists(file) else {"parts": {}, "mark": None}


def _read_parts(spark: SparkSession, path: str, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[spark_path(f"{path}/{f}") for f in folders])


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` before its first write."""
    return _read_parts(spark, path, list(table_state(path)["parts"].values()), schema)


def replace_rows(updates: DataFrame, replaced: DataFrame, path: str, part_col: str, mark: str | None = None) -> None:
    """Put ``updates`` in place of the rows whose values in the columns of ``replaced`` are listed there.

    ``replaced`` has ``part_col``, which names the part of every row and is a
    date or whole number, and covers all of ``updates``.  Only parts that it
    lists are read and rewritten; large ones are written by several tasks.
    """
    spark = updates.sparkSession
    state = table_state(path)
    # One row per touched part.
    touched = [_NULL_PART if r[0] is None else str(r[0]) for r in replaced.select(part_col).distinct().collect()]
    if not touched:
        return
    fresh = [updates]
    if stored := [state["parts"][t] for t in touched if t in state["parts"]]:
        fresh.append(_read_parts(spark, path, stored, updates.schema).join(replaced, replaced.columns, "left_anti"))
    version = f"version-{uuid.uuid4().hex}"
    # Not as one union: when a stream's batch occurs twice in a plan, Spark finds the cached rows only once
    # and runs the stateful step again for the other.
    for rows in fresh:
        (rows.withColumn("_part", F.col(part_col)).hint("rebalance", "_part")
         .write.mode("append").partitionBy("_part").parquet(spark_path(f"{path}/{version}")))
    parts = {k: v for k, v in state["parts"].items() if k not in touched}
    parts |= {t: f"{version}/_part={t}" for t in touched if exists(f"{path}/{version}/_part={t}")}
    new_state = f"{path}/_table-{uuid.uuid4().hex}.json"
    write_bytes(new_state, json.dumps({"parts": parts, "mark": mark or state["mark"]}).encode())
    move(new_state, f"{path}/{STATE_FILE}")


def create_table(path: str) -> None:
    """Make the folder of a table, if it is not there yet."""
    store, root = open_store(path)
    store.create_dir(root)
