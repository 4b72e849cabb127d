"""Licence notices are told apart from those of similar licences."""

from __future__ import annotations

import pytest

from gondola.llm.license_scan import TEMPLATES, WIDTH, _Scanner, _template, scan_licenses
from tests.llm.test_text_operators import DOCS, changed, prose

GPL = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
       "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")


@pytest.fixture(scope="module")
def scanner():
    return _Scanner(TEMPLATES, 0.8, 0.9999)


@pytest.mark.parametrize("text,name", [
    (GPL.format("", 2), "GPL-2.0-or-later"), (GPL.format("", 3), "GPL-3.0-or-later"), (GPL.format("Affero ", 3), "AGPL-3.0-or-later"),
    (GPL.format("Lesser ", "2.1").replace("program", "library"), "LGPL-2.1-or-later"),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0-only"),
    ("Licensed under the Apache License, Version 1.1", "Apache-1.1"), ("Licensed under the Apache License, Version 2.0", "Apache-2.0"),
    *[(text, name) for name, text in TEMPLATES],
])
def test_each_notice_has_its_own_name(scanner, text, name):
    found = scanner.scan(f"{prose(1, 50)} {text} {prose(2, 50)}")
    assert [m["license_id"] for m in found] == [name] and found[0]["first_word"] == 50


def test_equal_notices_close_together_count_each(scanner):
    notice = GPL.format("", 3)
    size = len(notice.split())
    for gap in (0, 1, 10, 40):
        found = scanner.scan(" ".join(f"{notice} {prose(i, gap)}" for i in range(3)))
        assert [(m["first_word"], m["end_word"]) for m in found] == [(i * (size + gap), i * (size + gap) + size) for i in range(3)]


def test_windows_find_what_trying_every_place_finds(scanner):
    """Changed notices among prose, against a scan of all windows for all templates."""
    for seed in range(40):
        text = " ".join(f"{prose(seed + i, 30)} {changed(TEMPLATES[(seed + i) % len(TEMPLATES)][1], 0.04, seed + i)}" for i in range(6))
        found = scanner.scan(text)
        full = _Scanner(TEMPLATES, 0.8, 0.9999)
        full._near = lambda shingles: {(k, w) for k, t in enumerate(full.templates) for w in range(shingles.size // t.size + 1)}
        assert found == full.scan(text)


def test_empty_table_and_further_columns(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.", "x"), (None, "All rights reserved", "y"), (2, None, "z")], DOCS + ", license_id string")
    assert sorted(tuple(r)[1:4] for r in scan_licenses(docs).collect()) == [("LicenseRef-all-rights-reserved", 0, WIDTH)] * 2
    assert scan_licenses(docs.limit(0)).count() == 0
    assert _template("x", "version 4 of it").versions.size == 2
