"""Folders of stored query files, read as a small table of texts.

Only files directly in the folder whose names end exactly in ``.sql`` or
``.txt`` are queries; the query name is the file name without extension.
Texts are decoded as UTF-8, or wholly as Latin-1 when any byte is invalid,
and a leading byte-order mark is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.functions.charset import decode_utf8_or_latin1, strip_byte_order_mark
from gondola.sources.storage import file_names, read_bytes

QUERY_EXTENSIONS = (".sql", ".txt")


def text_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``(name, path, sql_text)`` for each query file directly in ``folder``.

    The folder is listed through its file system, since Spark's own readers
    leave out files that are empty or whose names start with ``_``.
    """
    folder = folder.rstrip("/")
    files = [(f[:-4], f"{folder}/{f}", read_bytes(f"{folder}/{f}")) for f in file_names(folder)
             if f.endswith(QUERY_EXTENSIONS) and len(f) > 4]
    raw = spark.createDataFrame(files, "name string, path string, content binary")
    return raw.select("name", "path", strip_byte_order_mark(decode_utf8_or_latin1("content")).alias("sql_text"))


def load_catalog(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """Query files of ``folder`` as ``(name, path, text)``, names checked for duplicates.

    The catalogue is a handful of small texts, so it is brought to the driver,
    which submits one Spark job per query.  Two files with one name (``x.sql``
    and ``x.txt``) are rejected before anything runs.
    """
    rows = sorted((r["name"], r["path"], r["sql_text"]) for r in text_file_scan(spark, folder).collect())
    seen: dict[str, str] = {}
    for name, path, _ in rows:
        if name in seen:
            raise ValueError(f"two query files named {name!r}: {seen[name]} and {path}")
        seen[name] = path
    return rows
