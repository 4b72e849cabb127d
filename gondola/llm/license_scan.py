"""Licence notices in texts: MinHash bands over overlapping windows find templates, shared shingles confirm them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gondola.llm.text_features import LOWER
from gondola.llm.words import mix, shingles, span_hashes, text_bytes, word_spans

WIDTH = 3

# Beginning and first two conditions of the BSD licences.
BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met:")
BSD_CONDITIONS = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.")

# Notices as their licences ask for them or as they are commonly written, by SPDX identifier.
TEMPLATES = (
    *[(f"Apache-{n}", f"Licensed under the Apache License, Version {n}.") for n in ("1.1", "2.0")],
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
     "compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
     'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
     "either express or implied. See the License for the specific language governing permissions and limitations "
     "under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
     "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    *[(f"GPL-{n}.0-only", f"This work is licensed under the GNU General Public License, version {n}.") for n in (2, 3)],
    *[(f"{name}-{version}-or-later", f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU "
       f"{title}General Public License as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the "
       "License, or (at your option) any later version.")
      for name, version, title, kind in (("GPL", "2.0", "", "program"), ("GPL", "3.0", "", "program"), ("LGPL", "2.1", "Lesser ", "library"),
                                         ("LGPL", "3.0", "Lesser ", "library"), ("AGPL", "3.0", "Affero ", "program"))],
    ("BSD-2-Clause OR BSD-3-Clause", BSD_START),
    ("BSD-2-Clause", BSD_START + BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_START + BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be "
     "used to endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
)
# Marks around a word that do not count.
MARKS = ".,;:!?\"'()[]{}<>*#/-"
_TRIM = np.zeros(256, bool)
_TRIM[list(MARKS.encode())] = True


def _words(text: str | None) -> np.ndarray:
    """Hashes of the words in lower case, without marks around them; words of marks alone are left out."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    plain = np.flatnonzero(~_TRIM[data])
    if not starts.size or not plain.size:
        return np.zeros(0, np.uint64)
    low, high = np.searchsorted(plain, starts), np.searchsorted(plain, ends)
    full = high > low
    return span_hashes(LOWER[data], plain[low[full]], plain[high[full] - 1] + 1)


def bands_for(similarity: float, certainty: float) -> int:
    """Bands of one MinHash value each, so that sets this similar meet in one with the given certainty."""
    return math.ceil(math.log(1 - certainty) / math.log(1 - similarity))


@dataclass(frozen=True)
class _Template:
    """``versions`` are the shingles with a version number, which similar notices of other versions lack."""

    license_id: str
    shingles: np.ndarray
    size: int
    versions: np.ndarray


def _template(license_id: str, text: str) -> _Template:
    plain = [w for w in (w.strip(MARKS).lower() for w in text.split()) if w]
    numbers = [i for i, w in enumerate(plain) if re.fullmatch(r"\d+\.\d+", w) or w.isdigit() and plain[i - 1] == "version"]
    found = shingles(_words(text), WIDTH)
    with_number = [i for i in range(found.size) if any(i <= n < i + WIDTH for n in numbers)]
    return _Template(license_id, np.unique(found), max(1, found.size), np.unique(found[with_number]))


class _Scanner:
    """Windows of twice a template's length begin every length, so that one of them holds any notice whole."""

    def __init__(self, templates: tuple[tuple[str, str], ...], containment: float, certainty: float) -> None:
        self.containment = containment
        self.templates = [_template(name, text) for name, text in templates]
        if any(not t.shingles.size for t in self.templates):
            raise ValueError("a template has no words")
        # A window of 2n shingles that holds a share c of a template's n has at least this similarity to it.
        bands = bands_for(containment / (3 - containment), certainty)
        self.factors = mix(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)
        # For each shingle that is the MinHash of a template in some band: those templates and bands.
        self.leading: dict[int, list[tuple[int, int]]] = {}
        for k, t in enumerate(self.templates):
            for band, factor in enumerate(self.factors):
                self.leading.setdefault(int(t.shingles[np.argmin(t.shingles * factor)]), []).append((k, band))
        self.marked = np.zeros(1 << 16, bool)
        self.marked[np.array(list(self.leading), np.uint64) >> np.uint64(48)] = True

    def _near(self, found: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of template and window whose MinHashes are equal in a band.

        A window can only meet a template in a band if it holds the shingle
        with the template's MinHash, so the others' MinHashes are not worked out.
        """
        near = set()
        for place in np.flatnonzero(self.marked[found >> np.uint64(48)]).tolist():
            for k, band in self.leading.get(int(found[place]), ()):
                size, factor = self.templates[k].size, self.factors[band]
                for w in {place // size, max(place // size - 1, 0)}:
                    values = found[w * size:(w + 2) * size] * factor
                    if values.min() == values[place - w * size]:
                        near.add((k, w))
        return near

    def _matches(self, found: np.ndarray, k: int, w: int) -> Iterator[tuple[int, int, int, float]]:
        """Notices of a template that begin in a window: matched shingles, first and last place, and containment.

        From every shingle of the template that could begin a notice, the
        shortest stretch with all the template's shingles within reach is tried.
        """
        t = self.templates[k]
        reach = math.ceil(t.size / self.containment)
        part = found[w * t.size:(w + 2) * t.size + reach]
        places = np.flatnonzero(np.isin(part, t.shingles))
        for i, start in enumerate(places.tolist()):
            near = places[i:np.searchsorted(places, start + reach)]
            held, first = np.unique(part[near], return_index=True)
            if held.size >= self.containment * t.shingles.size and 2 * np.isin(t.versions, held).sum() >= t.versions.size:
                yield held.size, w * t.size + start, w * t.size + int(near[first.max()]), held.size / t.shingles.size

    def scan(self, text: str | None) -> list[dict]:
        found = shingles(_words(text), WIDTH)
        matches = {(-held, last - first, first, k, last, share) for k, w in self._near(found)
                   for held, first, last, share in self._matches(found, k, w)}
        # Each place has one notice: the one that explains most of its words, then the shortest and first.
        best, taken = [], np.zeros(found.size + WIDTH, bool)
        for _, _, first, k, last, share in sorted(matches):
            if not taken[first:last + WIDTH].any():
                taken[first:last + WIDTH] = True
                best.append({"license_id": self.templates[k].license_id, "first_word": first, "end_word": last + WIDTH,
                             "containment": share})
        return sorted(best, key=lambda m: m["first_word"])


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = 0.8,
                  certainty: float = 0.9999) -> DataFrame:
    """Every licence notice in the whole text of every document (doc_id, text).

    A notice counts if it has at least the share ``containment`` of a
    template's runs of three words, and half of those with a version number;
    where notices overlap, the one with most words of its template counts; ``certainty`` is the least probability that
    such a notice is looked at.  Returns one row per notice: doc_id,
    license_id, first_word, end_word (words with a letter or digit, from 0;
    the end is not included) and containment.  A document may have several.  Null and empty texts
    have none; repeated rows have their notices once each.  An empty table gives
    an empty result.
    """
    scanner = _Scanner(templates, containment, certainty)
    schema = pa.schema([("doc_id", pa.int64()), ("license_id", pa.string()), ("first_word", pa.int32()),
                        ("end_word", pa.int32()), ("containment", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": i.as_py(), **m} for i, t in zip(batch.column("doc_id"), batch.column("text"), strict=True)
                    for m in scanner.scan(t.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license_id string, first_word int, end_word int, containment double")
