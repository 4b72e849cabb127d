"""Stored query texts shipped with the library.

``extracts/`` holds the standing extraction catalogue (Spark SQL over the
registered tables, the run clock named ``sysdate``); ``parameterized/``
holds texts with named markers, whose value kinds are declared below.
"""

from __future__ import annotations

import os

EXTRACTS_DIR = os.path.join(os.path.dirname(__file__), "extracts")
PARAMETERIZED_DIR = os.path.join(os.path.dirname(__file__), "parameterized")

# Kinds of the named markers of each parameterized text.
PARAMETER_KINDS = {
    "active_links_for_sites": {"site_ids": "array<bigint>", "as_of": "timestamp"},
    "receipt_lines_for_sites": {"site_ids": "array<bigint>", "start": "timestamp", "end": "timestamp"},
}


def read_text(folder: str, name: str) -> str:
    """The text of stored query ``name`` in ``folder``."""
    with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
