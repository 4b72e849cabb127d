"""Tables kept up to date in parts: stopped writers, URIs, repeated refreshes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gondola.streaming import incremental, tables

MOVEMENTS = ("site_id bigint, unit_id bigint, movement_type int, moved_at timestamp_ntz, quantity decimal(12,3), "
             "gross_amount decimal(18,4), loaded_at timestamp_ntz")


def _sale(site, unit, moved, quantity, loaded):
    return site, unit, 150, dt.datetime.fromisoformat(moved), Decimal(-quantity), Decimal(-quantity), dt.datetime.fromisoformat(loaded)


FIRST = [_sale(1, 10, "2025-01-05 10:00", 2, "2025-01-06"), _sale(1, 11, "2025-01-05 11:00", 3, "2025-01-06"),
         _sale(2, 10, "2025-01-31 23:59", 4, "2025-02-01"), _sale(2, 10, "2025-02-01 00:00", 5, "2025-02-02")]
LATE = [_sale(1, 10, "2025-01-05 12:00", 7, "2025-03-01"), _sale(3, 12, "2025-02-28 12:00", 1, "2025-03-01")]


def _rows(df):
    return sorted((r.site_id, r.unit_id, r.sale_day.isoformat(), int(r.quantity_sold)) for r in df.collect())


@pytest.mark.parametrize("prefix", ["", "file:"])
def test_a_stopped_refresh_loses_nothing(spark, tmp_out, monkeypatch, prefix):
    table = f"{prefix}{tmp_out}/unit_daily"
    before = _rows(incremental.refresh_unit_daily_sales(spark.createDataFrame(FIRST, MOVEMENTS), table))
    assert before == [(1, 10, "2025-01-05", 2), (1, 11, "2025-01-05", 3), (2, 10, "2025-01-31", 4), (2, 10, "2025-02-01", 5)]
    everything = spark.createDataFrame(FIRST + LATE, MOVEMENTS)

    def stop(source, target):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "move", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.refresh_unit_daily_sales(everything, table)
    assert _rows(tables.read_table(spark, table, incremental.UNIT_DAILY_SCHEMA)) == before
    after = _rows(incremental.refresh_unit_daily_sales(everything, table))
    assert after == [(1, 10, "2025-01-05", 9), (1, 11, "2025-01-05", 3), (2, 10, "2025-01-31", 4), (2, 10, "2025-02-01", 5),
                     (3, 12, "2025-02-28", 1)]
    state = tables.table_state(table)
    assert _rows(incremental.refresh_unit_daily_sales(everything, table)) == after
    assert tables.table_state(table) == state


def test_rows_without_a_key_are_never_replaced(spark, tmp_out):
    schema, table = "part int, id int, value int", f"{tmp_out}/table"
    tables.create_table(table)
    for rows in ([(1, 1, 1), (1, None, 1), (2, 2, 1), (None, 3, 1)], [(1, 1, 2), (1, None, 2), (None, 3, 2)], []):
        updates = spark.createDataFrame(rows, schema)
        tables.replace_rows(updates, updates.select("part", "id"), table, "part")
    got = {tuple(r) for r in tables.read_table(spark, table, schema).collect()}
    assert got == {(1, 1, 2), (1, None, 1), (1, None, 2), (2, 2, 1), (None, 3, 1), (None, 3, 2)}


def test_only_stored_parts_are_joined(spark, tmp_out, monkeypatch):
    schema, table, read = "part int, id int", f"{tmp_out}/table", []
    parts = tables._read_parts
    monkeypatch.setattr(tables, "_read_parts", lambda s, path, folders, schema: read.append(len(folders)) or parts(s, path, folders, schema))
    tables.create_table(table)
    for rows in ([(1, 1), (2, 2)], [(3, 3)], [(2, 2), (2, 4), (4, 4)]):
        updates = spark.createDataFrame(rows, schema)
        tables.replace_rows(updates, updates, table, "part")
    assert read == [1]
    assert sorted(tuple(r) for r in tables.read_table(spark, table, schema).collect()) == [(1, 1), (2, 2), (2, 4), (3, 3), (4, 4)]
