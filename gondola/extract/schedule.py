"""A planned set of extracts for several run days, each in its own file format."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from gondola.extract.batch import error_message
from gondola.extract.parameterized import FORMATS
from gondola.sources.storage import shown_path

SCHEDULE_SCHEMA = ("run_day date, query_name string, format string, status string, row_count bigint, "
                   "output_path string, error string")


def scheduled_extract(spark: SparkSession, run_days: Iterable[dt.date],
                      extracts: dict[str, tuple[str, Callable[[dt.date], DataFrame]]], out_dir: str) -> DataFrame:
    """Write every extract (name: format and query of a day) for every run day; one row for each.

    Every run has new folders, ``{out_dir}/{day}/{name}-{run}``, so earlier
    files stay as they are.  A failed extract is recorded and the others go on.
    """
    run = uuid.uuid4().hex[:12]
    rows = []
    for day in dict.fromkeys(run_days):
        for name, (file_format, query) in extracts.items():
            folder = f"{shown_path(out_dir)}/{day}/{name}-{run}"
            try:
                # One row per written file.
                n = sum(r["row_count"] for r in FORMATS[file_format](query(day), folder, name).collect())
                rows.append((day, name, file_format, "ok", n, folder, None))
            except Exception as exc:
                rows.append((day, name, file_format, "failed", 0, None, error_message(exc)))
    return spark.createDataFrame(rows, SCHEDULE_SCHEMA)
