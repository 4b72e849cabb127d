"""One stored query with bound values, exported in a chosen file format."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gondola.extract.batch import error_message
from gondola.extract.sql import parameterized_query
from gondola.sinks.export import export_csv, export_json, export_workbooks

RUN_SCHEMA = "query_name string, status string, row_count bigint, output_path string, error string"


def _write_workbooks(df: DataFrame, folder: str, name: str) -> DataFrame:
    return export_workbooks(df, folder, name)


# What writes each format; all return path and row_count of every file.
FORMATS = {
    "xlsx": _write_workbooks,
    "csv": lambda df, folder, name: export_csv(df, folder),
    "json": lambda df, folder, name: export_json(df, folder),
}


def parameterized_extract(spark: SparkSession, name: str, text: str, types: dict[str, str], values: dict, out_dir: str,
                          file_format: str = "xlsx", as_of: dt.datetime | None = None) -> DataFrame:
    """Run ``text`` with typed ``values`` and write its result to ``out_dir`` as xlsx, csv or json.

    Returns one row: query_name, status, row_count, output_path and error.  A
    missing value, one of the wrong type or an unknown format fails before
    anything is written.
    """
    try:
        if file_format not in FORMATS:
            raise ValueError(f"unknown format {file_format!r}; known are {', '.join(FORMATS)}")
        df = parameterized_query(spark, name, text, types, values, as_of)
        # One row per written file.
        n = sum(r["row_count"] for r in FORMATS[file_format](df, out_dir, name).collect())
        row = (name, "ok", n, out_dir, None)
    except Exception as exc:
        row = (name, "failed", 0, None, error_message(exc))
    return spark.createDataFrame([row], RUN_SCHEMA)
