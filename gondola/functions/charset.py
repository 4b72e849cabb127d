"""Decode raw bytes as UTF-8, or the whole value as Latin-1 when any byte is invalid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8_or_latin1(raw: Column | str) -> Column:
    """UTF-8 text when every byte sequence is valid, else Latin-1 for the whole value.

    Null stays null and empty bytes give ''.  Runs inside generated code: the
    validity test and both decodings are built-in expressions.
    """
    b = F.col(raw) if isinstance(raw, str) else raw
    as_text = b.cast("string")
    return F.when(b.isNull(), F.lit(None).cast("string")).when(
        F.is_valid_utf8(as_text), as_text
    ).otherwise(F.decode(b, "ISO-8859-1"))


def strip_byte_order_mark(text: Column | str) -> Column:
    """Remove a leading U+FEFF left by a UTF-8 byte-order mark."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, r"^\x{FEFF}", "")
