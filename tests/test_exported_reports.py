"""Exported files hold exactly the report, and run summaries tell what was written."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

import pytest

from gondola import catalog, jobs
from gondola.extract import batch
from gondola.extract.sql import sql_extract
from gondola.plans.receipts import RECEIPT_DISPLAY_HEADERS
from gondola.sources.tables import register_tables
from tests.conftest import data_dir

BASE = "sf0.01"


def _cell(value):
    """A report value as ``read_workbook`` shows it; numbers by value, times to the second."""
    if isinstance(value, dt.datetime):
        return "date", round((value - dt.datetime(1899, 12, 30)).total_seconds())
    if isinstance(value, (int, float, Decimal)):
        return "num", Decimal(str(value)).normalize()
    return value


def _read(cell):
    if isinstance(cell, tuple):
        return (cell[0], round(float(cell[1]) * 86400)) if cell[0] == "date" else (cell[0], Decimal(cell[1]).normalize())
    return cell


def test_display_headers_name_every_column_in_order(spark):
    got = [tuple(r) for r in jobs.display_headers(spark, data_dir(BASE)).orderBy("position").collect()]
    columns = spark.read.parquet(f"{data_dir(BASE)}/receipt_line.parquet").columns
    assert [(n, c) for n, c, _ in got] == list(enumerate(columns, 1))
    shown = {c: h for _, c, h in got if h != c}
    assert shown == {"receipt_id": "N° BRV", "line_received_at": "Date Réception", "site_id": "N° SITE", "article_code": "Code Article",
                     "received_qty": "Qté Reçue"}


def test_saved_summary_counts_the_rows_of_every_query(spark, tmp_out):
    register_tables(spark, data_dir(BASE))
    summary = batch.run_summary(batch.batch_extract(spark, catalog.EXTRACTS_DIR, tmp_out, run_id="check", as_of=jobs.AS_OF))
    with open(f"{tmp_out}/summary_check.csv", encoding="utf-8") as file:
        saved = {r["query_name"]: r for r in csv.DictReader(file)}
    texts = {name: text for name, _, text in batch.load_catalog(spark, catalog.EXTRACTS_DIR)}
    assert summary.columns == batch.RUN_SUMMARY_COLUMNS == list(next(iter(saved.values()))) and saved.keys() == texts.keys()
    for name, text in texts.items():
        assert saved[name]["status"] == "ok" and int(saved[name]["row_count"]) == sql_extract(spark, name, text, jobs.AS_OF).count()
