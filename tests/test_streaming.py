"""Streams that stop and start again end with the same tables as one batch over all rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gondola import jobs
from gondola.sources.tables import Tables
from gondola.streaming import alerts
from gondola.streaming import jobs as streams
from gondola.streaming.movements import MOVEMENT_SCHEMA, maintain_daily_sales, movement_stream, use_rocksdb
from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_dir

BASE = "sf0.001"


@pytest.mark.parametrize("stream,batch,columns", [
    (streams.streaming_movement_dedup, jobs.movement_dedup, None),
    (streams.streaming_daily_sales, jobs.daily_sales_by_site, ["site_id", "sale_day", "movement_count", "quantity_sold", "gross_revenue"]),
    (streams.streaming_sales_margin, jobs.sales_margin_report, None),
])
def test_stream_ends_equal_to_batch(spark, stream, batch, columns):
    want = batch(spark, data_dir(BASE))
    want = want.select(*columns) if columns else want
    assert rows_of(stream(spark, data_dir(BASE)).collect()) == rows_of(want.collect())


def test_incremental_equals_full_recompute(spark):
    got = streams.sales_margin_incremental(spark, data_dir(BASE))
    sm = Tables(spark, data_dir(BASE)).stock_movement
    full = (sm.where("movement_type = 150").groupBy("site_id", "unit_id", F.to_date("moved_at").alias("sale_day"))
            .agg((-F.sum("quantity")).cast("decimal(38,3)"), (-F.sum("gross_amount")).cast("decimal(38,4)")))
    assert rows_of(got.collect()) == rows_of(full.collect())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_orphan_lines_equal_those_of_the_whole_tables(spark, sf):
    assert assert_same(streams.streaming_orphan_lines(spark, data_dir(sf)), duck(data_dir(sf)), streams.ORPHAN_LINES_SQL) > 0


def test_headers_count_up_to_the_last_moment(spark, tmp_path):
    """Made-up lines exactly, and just over, a week away from their header; one without any; and a repeated one."""
    at, week, moment = dt.datetime(2025, 3, 28, 12), dt.timedelta(7), dt.timedelta(microseconds=1)
    lines = [(1, 1, at + week), (1, 2, at + week + moment), (1, 3, at - week), (1, 4, at - week - moment), (2, 1, at), (2, 1, at)]
    paths = [str(tmp_path / p) for p in ("lines", "headers", "out", "progress")]
    spark.createDataFrame([(*r, 5, 6, "x") for r in lines], alerts.LINE_SCHEMA).write.parquet(paths[0])
    spark.createDataFrame([(1, at)], alerts.HEADER_SCHEMA).write.parquet(paths[1])
    for _ in range(2):
        alerts.write_orphan_lines(spark, *paths).awaitTermination()
        alerts.close_streams(spark, paths[0], paths[1], at + 2 * week)
    alerts.write_orphan_lines(spark, *paths).awaitTermination()
    got = sorted(tuple(r)[:3] for r in spark.read.parquet(paths[2]).collect())
    assert got == sorted(lines[k] for k in (1, 3, 4, 5))


def test_lines_without_key_or_time(spark, tmp_path):
    """Made up: a missing receipt number or header time matches nothing; a line without a time is never due."""
    at = dt.datetime(2025, 3, 28, 12)
    paths = [str(tmp_path / p) for p in ("lines", "headers", "out", "progress")]
    lines = [(None, 1, at), (1, 1, None), (1, 2, at), (2, 1, None), (3, 1, at), (4, 1, at)]
    spark.createDataFrame([(*r, 5, 6, "x") for r in lines], alerts.LINE_SCHEMA).write.parquet(paths[0])
    spark.createDataFrame([(1, at), (1, at), (None, at), (3, None)], alerts.HEADER_SCHEMA).write.parquet(paths[1])
    alerts.close_streams(spark, paths[0], paths[1], at)
    alerts.write_orphan_lines(spark, *paths).awaitTermination()
    assert {tuple(r)[:2] for r in spark.read.parquet(paths[2]).collect()} == {(None, 1), (3, 1), (4, 1)}


def test_state_settings_give_way_to_those_of_the_session(spark):
    keys = [f"spark.sql.streaming.{k}" for k in ("stateStore.providerClass", "stateStore.rocksdb.trackTotalNumberOfRows", "join.stateFormatVersion")]
    plain, chosen, other = (spark.newSession() for _ in range(3))
    chosen.conf.set(keys[1], "true")
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    other.conf.set(keys[0], in_memory)
    for session in (plain, chosen, other):
        use_rocksdb(session)
    assert [plain.conf.get(k).rpartition(".")[2] for k in keys] == ["RocksDBStateStoreProvider", "false", "3"]
    assert [chosen.conf.get(k) for k in keys[1:]] == ["true", "3"]
    assert [other.conf.get(k, None) for k in keys] == [in_memory, None, None]


def _spells(rows):
    """Silent spells by looking at every day of every pair."""
    days, last = defaultdict(set), max((r[3].date() for r in rows), default=None)
    for site, unit, kind, moved in rows:
        if kind == 150:
            days[site, unit].add(moved.date())
    for pair, sold in days.items():
        for day in sold:
            later = [d for d in sold if d > day]
            usual = sum(0 <= (day - d).days < 28 for d in sold) >= 4
            if usual and all((d - day).days > 14 for d in later) and (last - day).days > 14:
                yield *pair, day, min(later, default=None)


@pytest.mark.parametrize("sf", [BASE, "odd"])
def test_silent_units_equal_those_of_the_whole_table(spark, sf):
    moves = Tables(spark, data_dir(sf)).stock_movement.select("site_id", "unit_id", "movement_type", "moved_at").collect()
    want = rows_of(_spells([tuple(r) for r in moves]))
    assert rows_of(streams.streaming_silent_units(spark, data_dir(sf)).collect()) == want and want


@pytest.mark.parametrize("watch", [alerts.watch_silent_units, maintain_daily_sales])
def test_each_batch_updates_its_state_once(spark, tmp_path, watch):
    """Made-up sales of six units at one site, each on a day of its own, twice."""
    start, paths = dt.datetime(2025, 1, 1), [str(tmp_path / p) for p in ("in", "table", "progress")]
    for _ in range(2):
        rows = [(k, 1, k, 150, start + dt.timedelta(k), None, None, None, None, start) for k in range(6)]
        spark.createDataFrame(rows, MOVEMENT_SCHEMA).write.mode("append").parquet(paths[0])
        query = watch(movement_stream(spark, paths[0]), *paths[1:])
        query.awaitTermination()
        assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) == 6


def test_late_sale_takes_back_an_alert(spark, tmp_path):
    """Made up: four days of sales, a month without, then news from another site, and at last a late row."""
    start, paths = dt.datetime(2025, 1, 1), [str(tmp_path / p) for p in ("in", "table", "progress")]

    def land(*moves):
        rows = [(i, s, u, k, start + dt.timedelta(d), None, None, None, None, start) for i, (s, u, k, d) in enumerate(moves)]
        spark.createDataFrame(rows, MOVEMENT_SCHEMA).write.mode("append").parquet(paths[0])
        alerts.watch_silent_units(movement_stream(spark, paths[0]), *paths[1:]).awaitTermination()
        return [tuple(r) for r in alerts.silent_units(spark, paths[1]).collect()]

    assert land(*[(1, 1, 150, d) for d in range(4)]) == []
    assert land((2, 9, 1, 17)) == []
    assert land((2, 9, 1, 18)) == [(1, 1, dt.date(2025, 1, 4), None)]
    assert land((1, 1, 150, 19)) == [(1, 1, dt.date(2025, 1, 4), dt.date(2025, 1, 20))]
    assert land((1, 1, 150, 10), (1, 1, 150, 10)) == []
