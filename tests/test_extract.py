"""Stored queries: clock binding, typed parameters, batch runs with failures, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gondola import jobs
from gondola.extract import batch
from gondola.extract.parameterized import parameterized_extract
from gondola.extract.sql import QueryError, parameterized_query, sql_extract
from gondola.sources.queries import load_catalog
from tests.conftest import data_dir

AS_OF = dt.datetime(2025, 6, 15, 10, 30)
D = dt.datetime


@pytest.fixture
def links_view(spark):
    rows = [(1, 7, 70, "DIRECT", D(2025, 1, 1), D(2049, 12, 31)), (2, 7, 71, "DIRECT", D(2025, 6, 15, 9), None),
            (3, 8, 72, "XDOCK", D(2020, 1, 1), D(2026, 1, 1))]
    spark.createDataFrame(rows, "link_id bigint, site_id bigint, vendor_id bigint, link_type string, "
                                "valid_from timestamp_ntz, valid_to timestamp_ntz").createOrReplaceTempView("site_link")


ACTIVE = ("SELECT site_id, COUNT(*) AS link_count FROM site_link "
          "WHERE CAST(CAST(sysdate AS DATE) AS TIMESTAMP_NTZ) BETWEEN valid_from AND valid_to GROUP BY site_id")


def test_clock_bound_and_text_cleaned(spark, links_view):
    text = "﻿" + ACTIVE + " -- trailing comment"
    assert sorted(tuple(r) for r in sql_extract(spark, "q", text, AS_OF).collect()) == [(7, 1), (8, 1)]
    later = sql_extract(spark, "q", ACTIVE, D(2026, 6, 1)).collect()
    assert [tuple(r) for r in later] == [(7, 1)]


def test_errors_name_the_query(spark, links_view):
    with pytest.raises(QueryError, match="broken"):
        sql_extract(spark, "broken", "SELEC nothing", AS_OF)
    with pytest.raises(QueryError, match="missing_table"):
        sql_extract(spark, "missing_table", "SELECT * FROM no_such_table", AS_OF)


def test_typed_parameters(spark, links_view):
    text = ("SELECT site_id, COUNT(*) AS n FROM site_link WHERE array_contains(:ids, site_id) "
            "AND valid_from <= :at GROUP BY site_id")
    kinds = {"ids": "array<bigint>", "at": "timestamp"}
    got = parameterized_query(spark, "p", text, kinds, {"ids": [7, 7, 8], "at": D(2025, 6, 15)}).collect()
    assert sorted(tuple(r) for r in got) == [(7, 1), (8, 1)]
    with pytest.raises(TypeError):
        parameterized_query(spark, "p", text, kinds, {"ids": ["7 OR 1=1"], "at": AS_OF})
    with pytest.raises(TypeError):
        parameterized_query(spark, "p", text, kinds, {"ids": [7]})


def _catalog(folder):
    # Made-up query files: two good ones, one broken, one in Latin-1 with a BOM-free accent.
    os.makedirs(folder)
    with open(os.path.join(folder, "links.sql"), "w", encoding="utf-8") as fh:
        fh.write("﻿" + ACTIVE)
    with open(os.path.join(folder, "all_links.txt"), "w", encoding="utf-8") as fh:
        fh.write("SELECT * FROM site_link")
    with open(os.path.join(folder, "broken.sql"), "w", encoding="utf-8") as fh:
        fh.write("SELECT FROM WHERE")
    with open(os.path.join(folder, "accents.sql"), "wb") as fh:
        fh.write("SELECT 'é' AS label -- commentaire\n".encode("latin-1"))
    with open(os.path.join(folder, "notes.md"), "w", encoding="utf-8") as fh:
        fh.write("not a query")


def test_catalog_rules(spark, tmp_out):
    folder = os.path.join(tmp_out, "queries")
    _catalog(folder)
    names = [n for n, _, _ in load_catalog(spark, folder)]
    assert names == ["accents", "all_links", "broken", "links"]
    text = dict((n, t) for n, _, t in load_catalog(spark, folder))
    assert "'é'" in text["accents"] and not text["links"].startswith("﻿")
    with open(os.path.join(folder, "links.txt"), "w", encoding="utf-8") as fh:
        fh.write("SELECT 1")
    with pytest.raises(ValueError, match="links"):
        load_catalog(spark, folder)


def test_batch_records_failures_and_resumes(spark, links_view, tmp_out):
    folder = os.path.join(tmp_out, "queries")
    _catalog(folder)
    out = os.path.join(tmp_out, "out")
    summary = {r.query_name: r for r in batch.batch_extract(spark, folder, out, "r1", AS_OF, cap=2).collect()}
    assert summary["broken"].status == "failed" and summary["broken"].output_path is None
    assert "broken" in summary["broken"].error
    assert summary["all_links"].status == "ok" and summary["all_links"].row_count == 3
    books = sorted(f for f in os.listdir(os.path.join(out, "r1", "all_links")) if f.endswith(".xlsx"))
    assert len(books) == 2 and books[0].startswith("all_links_part_1_")
    assert summary["links"].row_count == 2 and summary["accents"].row_count == 1
    assert os.path.exists(os.path.join(out, "summary_r1.csv"))
    # A restart under the same run id keeps published queries and reruns only the failed one.
    again = {r.query_name: r for r in batch.batch_extract_resume(spark, folder, out, "r1", AS_OF, cap=2).collect()}
    assert again["all_links"].output_path == summary["all_links"].output_path
    assert again["broken"].status == "failed"
    assert not any(e.startswith("_staging") for e in os.listdir(os.path.join(out, "r1")))


def test_selected_extract_missing_and_repeats(spark, links_view, tmp_out):
    folder = os.path.join(tmp_out, "queries")
    _catalog(folder)
    out = os.path.join(tmp_out, "sel")
    rows = {r.query_name: r for r in batch.selected_extract(
        spark, folder, ["links", "links", "Links", "nothing"], out, "s1", AS_OF).collect()}
    assert set(rows) == {"links", "Links", "nothing"}
    assert rows["links"].status == "ok"
    assert rows["Links"].status == "missing" and "Links" in rows["Links"].error
    assert sorted(os.listdir(out)) == ["s1", "summary_s1.csv"]
    assert os.listdir(os.path.join(out, "s1")) == ["links"]


def test_runs_add_up_in_one_folder_and_resume_only_themselves(spark, links_view, tmp_out):
    folder, out = os.path.join(tmp_out, "queries"), os.path.join(tmp_out, "out")
    _catalog(folder)
    june = {r.query_name: r for r in batch.batch_extract(spark, folder, out, "june", AS_OF).collect()}
    with open(os.path.join(folder, "all_links.txt"), "w", encoding="utf-8") as fh:
        fh.write("SELECT * FROM site_link WHERE site_id = 8")
    july = {r.query_name: r for r in batch.batch_extract(spark, folder, out, "july", AS_OF).collect()}
    assert (june["all_links"].row_count, july["all_links"].row_count) == (3, 1)
    assert os.path.exists(june["all_links"].output_path) and os.path.exists(july["all_links"].output_path)
    august = {r.query_name: r for r in batch.batch_extract_resume(spark, folder, out, "august", AS_OF).collect()}
    assert august["all_links"].row_count == 1


def test_every_query_file_is_listed_and_errors_stay_whole(spark, links_view, tmp_out):
    folder = os.path.join(tmp_out, "queries")
    os.makedirs(folder)
    for name, text in (("_b.sql", "SELECT 1 AS one"), ("empty.sql", ""), ("wrong.sql", "SELECT nothing_like_it\nFROM site_link")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = {r.query_name: r for r in batch.batch_extract(spark, folder, os.path.join(tmp_out, "out"), "r", AS_OF).collect()}
    assert {k: r.status for k, r in rows.items()} == {"_b": "ok", "empty": "failed", "wrong": "failed"}
    assert "nothing_like_it" in rows["wrong"].error and "\n" in rows["wrong"].error


def test_lists_in_membership_reach_the_scan(spark, tmp_out):
    spark.range(20).selectExpr("id AS site_id").write.parquet(f"{tmp_out}/sites")
    spark.read.parquet(f"{tmp_out}/sites").createOrReplaceTempView("sites")
    df = parameterized_query(spark, "p", "SELECT * FROM sites WHERE site_id IN (:ids)", {"ids": "array<bigint>"},
                             {"ids": [3, 5, 3]})
    assert sorted(r.site_id for r in df.collect()) == [3, 5]
    assert "In(site_id, [3,5])" in df._jdf.queryExecution().toString()


@pytest.mark.parametrize("file_format", ["xlsx", "csv", "json"])
def test_parameterized_extract_formats(spark, links_view, tmp_out, file_format):
    text, kinds = "SELECT * FROM site_link WHERE site_id IN (:ids)", {"ids": "array<bigint>"}
    out = os.path.join(tmp_out, file_format)
    row = parameterized_extract(spark, "p", text, kinds, {"ids": [7]}, out, file_format).first()
    assert (row.status, row.row_count, row.output_path, row.error) == ("ok", 2, out, None)
    assert any(f.endswith(f".{file_format}") for f in os.listdir(out))
    failed = parameterized_extract(spark, "p", text, kinds, {"ids": ["7"]}, out + "-none", file_format).first()
    assert (failed.status, failed.row_count, failed.output_path) == ("failed", 0, None)
    assert not os.path.exists(out + "-none")


def test_schedule_repeats_without_touching_earlier_files(spark, tmp_out):
    def total(folder):
        return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}

    first = jobs.scheduled_extract(spark, data_dir("sf0.001"), tmp_out).collect()
    files = total(tmp_out)
    again = jobs.scheduled_extract(spark, data_dir("sf0.001"), f"file:{tmp_out}").collect()
    assert len(first) == 9 and all(r.status == "ok" and os.path.isdir(r.output_path) for r in first + again)
    assert [r.row_count for r in first] == [r.row_count for r in again] and sum(r.row_count for r in first) > 0
    assert files.items() <= total(tmp_out).items()
