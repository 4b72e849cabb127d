"""Stored tables replayed as streams, to fill a streaming job's tables with history before it goes live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gondola.functions.dates import ts_literal
from gondola.session import scratch_dir

# Slices by year; a job stops and starts again between its halves of them.
SLICE_BOUNDS = ("2023-01-01", "2024-01-01", "2025-01-01", "2026-01-01")


def time_slices(table: DataFrame, time_column: str, bounds=SLICE_BOUNDS) -> list[DataFrame]:
    """The rows before the first bound, between each two, and from the last one on."""
    time = F.col(time_column)
    limits = [ts_literal(b) for b in bounds]
    return [table.where(time < limits[0]), *[table.where((time >= a) & (time < b)) for a, b in zip(limits, limits[1:], strict=False)],
            table.where(time >= limits[-1])]


def replay(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]], start: Callable[[dict[str, str], str], StreamingQuery],
           finish: Callable[[dict[str, str]], None] | None = None) -> str:
    """Run a streaming job over the history of ``tables`` (name: rows and time column); returns the job's folder.

    Each table is laid down as files in order of time.  ``start`` gets the
    landing folder of every table and a folder for output and progress, and
    starts the job on all files there are.  It is called twice, so the second
    half of the history is read by a job that resumes from saved progress.
    ``finish`` may add last rows to the landing folders before that.
    """
    root = scratch_dir(spark, "stream")
    landing = {name: f"{root}/landing/{name}" for name in tables}
    slices = {name: time_slices(rows, column) for name, (rows, column) in tables.items()}
    half = (len(SLICE_BOUNDS) + 1) // 2
    for part in (slice(0, half), slice(half, None)):
        for name, parts in slices.items():
            for rows in parts[part]:
                rows.write.mode("append").parquet(landing[name])
        if finish and part.start:
            finish(landing)
        start(landing, root).awaitTermination()
    return root
