"""Batch extraction: every (or chosen) stored query exported as row-capped workbooks.

One Spark job per query over shared temporary views, each labelled with a
job tag.  Each run has a folder of its own, ``{out_dir}/{run_id}``, so that
runs add up in one output folder.  A query's workbooks are staged there and
published by renaming their folder to the query's name, together with a small
manifest; a query counts as done exactly when that folder exists.  A failing
query is recorded and the others go on.  The run summary is written as one CSV
file, ``{out_dir}/summary_{run_id}.csv``.

Restarting a run with the same run id skips the queries already published,
runs the rest, and rewrites the summary for the whole catalogue.  What a
stopped attempt left in its staging folders is never read or published.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from gondola.extract.sql import sql_extract
from gondola.sinks.export import export_csv, export_workbooks
from gondola.sinks.parts import DEFAULT_CAP, run_stamp
from gondola.sources import storage
from gondola.sources.queries import load_catalog

SUMMARY_SCHEMA = (
    "query_name string, status string, row_count bigint, output_path string, "
    "error string, duration_min double"
)
RUN_SUMMARY_COLUMNS = ["query_name", "output_path", "row_count", "duration_min", "status", "error"]
MANIFEST_FILE = "_manifest.json"


def error_message(exc: BaseException) -> str:
    """The whole text of an error, or its kind if it has none."""
    return str(exc).strip() or type(exc).__name__


def _published(run_dir: str, name: str) -> dict | None:
    path = f"{run_dir}/{name}/{MANIFEST_FILE}"
    return json.loads(storage.read_bytes(path)) if storage.exists(path) else None


def extract_one(spark: SparkSession, name: str, text: str, run_dir: str, as_of: dt.datetime, cap: int) -> tuple:
    """Run and publish one query; returns its summary row."""
    stamp = run_stamp()
    started = time.monotonic()
    staging = f"{run_dir}/_staging-{name}-{uuid.uuid4().hex[:8]}"
    target = f"{run_dir}/{name}"
    spark.addTag(f"gondola-extract-{name}")
    try:
        df = sql_extract(spark, name, text, as_of)
        manifest = export_workbooks(df, staging, name, stamp, cap)
        parts = sorted((r["part_no"], r["path"].rpartition("/")[2], r["row_count"]) for r in manifest.collect())
        rows = sum(n for _, _, n in parts)
        record = {"query_name": name, "status": "ok", "row_count": rows, "output_path": f"{target}/{parts[0][1]}",
                  "files": [p[1] for p in parts], "stamp": stamp}
        storage.write_bytes(f"{staging}/{MANIFEST_FILE}", json.dumps(record).encode())
        storage.move(staging, target)
        return (name, "ok", rows, record["output_path"], None, (time.monotonic() - started) / 60.0)
    except Exception as exc:
        if storage.exists(staging):
            store, path = storage.open_store(staging)
            store.delete_dir(path)
        return (name, "failed", 0, None, error_message(exc), (time.monotonic() - started) / 60.0)
    finally:
        spark.removeTag(f"gondola-extract-{name}")


def _run(spark: SparkSession, catalog: list[tuple[str, str, str]], out_dir: str, run_id: str,
         as_of: dt.datetime | None, cap: int, resume: bool) -> list[tuple]:
    run_dir = f"{storage.shown_path(out_dir)}/{run_id}"
    store, path = storage.open_store(run_dir)
    store.create_dir(path)
    as_of = as_of or dt.datetime.now()
    rows = []
    for name, _path, text in catalog:
        done = _published(run_dir, name) if resume else None
        if done is not None:
            rows.append((name, done["status"], done["row_count"], done["output_path"], None, 0.0))
        elif not resume and storage.exists(f"{run_dir}/{name}"):
            rows.append((name, "failed", 0, None, f"run {run_id!r} has published {name!r} already", 0.0))
        else:
            rows.append(extract_one(spark, name, text, run_dir, as_of, cap))
    return rows


def write_summary(spark: SparkSession, rows: list[tuple], path: str) -> DataFrame:
    """Save the summary rows as one CSV file with a header at ``path``; returns the summary."""
    summary = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    folder = f"{path}.parts-{uuid.uuid4().hex[:8]}"
    part = export_csv(summary.select(*RUN_SUMMARY_COLUMNS), folder, single_file=True).first()["path"]
    storage.move(part, path)
    store, own = storage.open_store(folder)
    store.delete_dir(own)
    return summary


def batch_extract(spark: SparkSession, query_dir: str, out_dir: str, run_id: str | None = None,
                  as_of: dt.datetime | None = None, cap: int = DEFAULT_CAP,
                  resume: bool = False) -> DataFrame:
    """Export every stored query of ``query_dir``; one summary row per query.

    The registered temporary views are the tables the queries read.  The
    summary is also saved as ``{out_dir}/summary_{run_id}.csv``.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    catalog = load_catalog(spark, query_dir)
    rows = _run(spark, catalog, out_dir, run_id, as_of, cap, resume)
    return write_summary(spark, rows, f"{storage.shown_path(out_dir)}/summary_{run_id}.csv")


def batch_extract_resume(spark: SparkSession, query_dir: str, out_dir: str, run_id: str,
                         as_of: dt.datetime | None = None, cap: int = DEFAULT_CAP) -> DataFrame:
    """Finish a stopped run: published queries keep their files and first status, the rest run."""
    return batch_extract(spark, query_dir, out_dir, run_id, as_of, cap, resume=True)


def selected_extract(spark: SparkSession, query_dir: str, names: list[str], out_dir: str,
                     run_id: str | None = None, as_of: dt.datetime | None = None,
                     cap: int = DEFAULT_CAP) -> DataFrame:
    """Export only the queries named (exact, case-sensitive); a missing name gives a 'missing' row."""
    run_id = run_id or uuid.uuid4().hex[:12]
    catalog = {name: (name, path, text) for name, path, text in load_catalog(spark, query_dir)}
    wanted = list(dict.fromkeys(names))
    chosen = [catalog[n] for n in wanted if n in catalog]
    rows = _run(spark, chosen, out_dir, run_id, as_of, cap, resume=False)
    rows += [(n, "missing", 0, None, f"no query file named {n!r} in {query_dir}", 0.0)
             for n in wanted if n not in catalog]
    return write_summary(spark, rows, f"{storage.shown_path(out_dir)}/summary_{run_id}.csv")


def run_summary(summary: DataFrame) -> DataFrame:
    """The run summary in its saved column order."""
    return summary.select(*RUN_SUMMARY_COLUMNS)
