"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from gondola.sources.tables import RETAIL_TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RETAIL_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", round(value, 9))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(norm(v) for v in value))
    return value


def rows_of(values) -> list[tuple]:
    out = [tuple(norm(v) for v in row) for row in values]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str) -> int:
    got = rows_of(tuple(r) for r in spark_df.collect())
    rel = con.execute(sql)
    want = rows_of(rel.fetchall())
    cols = [d[0] for d in rel.description]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
    return len(got)
