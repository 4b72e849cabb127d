"""Evaluate stored SQL texts, with the run clock and bound parameters.

Stored texts name the database clock ``sysdate``.  It is declared once per
run as a session variable holding the run's ``as_of``, so every use of the
current date in every query of a run sees the same value.  Named markers
(``:name``) take typed literals, never pasted text.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLOCK_VARIABLE = "sysdate"


class QueryError(RuntimeError):
    """A stored query failed to parse, resolve or run; the message names the query."""


def bind_clock(spark: SparkSession, as_of: dt.datetime) -> None:
    """Declare ``sysdate`` as the run clock (a ``timestamp_ntz``) for this session."""
    text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    spark.sql(f"DECLARE OR REPLACE VARIABLE {CLOCK_VARIABLE} TIMESTAMP_NTZ DEFAULT TIMESTAMP_NTZ '{text}'")


def clean_text(text: str) -> str:
    """Drop a byte-order mark, surrounding blanks and one trailing semicolon."""
    text = text.lstrip("\ufeff").strip()
    if text.endswith(";"):
        text = text[:-1]
    # A trailing line comment must not swallow anything Spark appends.
    return text + "\n"


def sql_extract(spark: SparkSession, name: str, text: str, as_of: dt.datetime | None = None,
                args: dict | None = None) -> DataFrame:
    """The result of one stored text, analysed now so that errors surface before any output."""
    if as_of is not None:
        bind_clock(spark, as_of)
    try:
        df = spark.sql(clean_text(text), args=args or None)
        df.schema  # analysis happens here: bad syntax or a missing table fails now
    except Exception as exc:
        raise QueryError(f"query {name!r} failed: {exc}") from exc
    return df


# Parameter kinds accepted by :func:`check_args`, with the Spark type of the bound literal.
PARAMETER_TYPES = {
    "bigint": "bigint",
    "int": "int",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "decimal": "decimal(38,10)",
    "array<bigint>": "array<bigint>",
    "array<string>": "array<string>",
}


def _check_scalar(name: str, kind: str, value) -> None:
    ok = {
        "bigint": lambda v: isinstance(v, int) and not isinstance(v, bool),
        "int": lambda v: isinstance(v, int) and not isinstance(v, bool),
        "string": lambda v: isinstance(v, str),
        "date": lambda v: isinstance(v, dt.date) and not isinstance(v, dt.datetime),
        "timestamp": lambda v: isinstance(v, dt.datetime),
        "decimal": lambda v: isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool),
    }[kind](value)
    if not ok:
        raise TypeError(f"parameter {name!r} expects {kind}, got {value!r}")


def _literal(kind: str, value):
    """A typed SQL literal column for a validated value; text is never parsed as SQL."""
    if kind == "bigint":
        return F.expr(f"{int(value)}L")
    if kind == "int":
        return F.expr(f"{int(value)}")
    if kind == "timestamp":
        return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")
    if kind == "date":
        return F.expr(f"DATE '{value.isoformat()}'")
    if kind == "decimal":
        return F.expr(f"{decimal.Decimal(value)}BD")
    return F.lit(value)


def check_args(types: dict[str, str], values: dict) -> dict:
    """Validate that every declared marker has a value of its kind; lists lose their repeats.

    Fails before anything runs on a missing marker value, an undeclared value
    or a value of the wrong kind.
    """
    missing = sorted(set(types) - set(values))
    if missing:
        raise TypeError(f"no value for parameter(s) {', '.join(missing)}")
    extra = sorted(set(values) - set(types))
    if extra:
        raise TypeError(f"undeclared parameter(s) {', '.join(extra)}")
    checked = {}
    for name, kind in types.items():
        value = values[name]
        if kind not in PARAMETER_TYPES:
            raise TypeError(f"unknown parameter kind {kind!r}")
        if kind.startswith("array<"):
            if not isinstance(value, (list, tuple, set, frozenset)):
                raise TypeError(f"parameter {name!r} expects a list")
            for v in value:
                _check_scalar(name, kind[len("array<"):-1], v)
            value = list(dict.fromkeys(value))
            if not value:
                raise TypeError(f"parameter {name!r} is an empty list")
        else:
            _check_scalar(name, kind, value)
        checked[name] = value
    return checked


def bind(text: str, types: dict[str, str], values: dict) -> tuple[str, dict]:
    """The text and typed literals for its markers.

    ``IN (:name)`` with a list gets one marker per value, so that the scan
    receives the list; anywhere else a list is bound as an array.
    """
    bound = {}
    for name, value in check_args(types, values).items():
        kind = types[name]
        if not kind.startswith("array<"):
            bound[name] = _literal(kind, value)
            continue
        items = [_literal(kind[len("array<"):-1], v) for v in value]
        markers = ", ".join(f":{name}__{i}" for i in range(len(items)))
        text, lists = re.subn(rf"\bIN\s*\(\s*:{name}\s*\)", f"IN ({markers})", text, flags=re.IGNORECASE)
        if lists:
            bound |= {f"{name}__{i}": item for i, item in enumerate(items)}
        if re.search(rf":{name}\b", text):
            bound[name] = F.array(*items)
    return text, bound


def parameterized_query(spark: SparkSession, name: str, text: str, types: dict[str, str],
                        values: dict, as_of: dt.datetime | None = None) -> DataFrame:
    """Run ``text`` with each ``:marker`` bound to a typed literal from ``values``."""
    text, args = bind(text, types, values)
    return sql_extract(spark, name, text, as_of, args)
