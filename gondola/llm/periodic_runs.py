"""Stretches of words that repeat with a fixed period, as in looping output or pasted tables, and texts without them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.words import span_hashes, word_spans

# A run has at least so many words, and at least so many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
# Texts are searched together up to so many words, to spread the fixed cost of each step.
WORDS_TOGETHER = 1 << 17
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class WaveletTree:
    """Order statistics of any range of a sequence of whole numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(int(values.size - 1).bit_length(), 1))):
            high = (values >> bit & 1).astype(bool)
            zeros = np.zeros(values.size + 1, np.int32)
            np.cumsum(~high, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~high], values[high]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range [low, high) are below its limit."""
        found = np.zeros(low.size, np.int64)
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = (limit >> bit & 1).astype(bool)
            found += np.where(one, high0 - low0, 0)
            low = np.where(one, zeros[-1] + low - low0, low0)
            high = np.where(one, zeros[-1] + high - high0, high0)
        return found

    def pick(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value at ``place``, counted from 0, among the sorted values of each range [low, high)."""
        value = np.zeros(low.size, np.int64)
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = place >= high0 - low0
            place = np.where(one, place - (high0 - low0), place)
            low = np.where(one, zeros[-1] + low - low0, low0)
            high = np.where(one, zeros[-1] + high - high0, high0)
            value |= one.astype(np.int64) << bit
        return value


def _blocks_and_suffixes(codes: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffix array by prefix doubling, and the dyadic blocks that occur twice or more.

    For each block size of 2 words or more there are the places of its blocks
    and the range of the suffix array that starts with each one.  The array is
    sorted as deep as the largest block, half the longest text.
    """
    n = codes.size
    order = np.argsort(codes, kind="stable")
    first = np.flatnonzero(np.diff(codes[order], prepend=-1))
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    sizes = np.diff(first, append=n)
    rank[order] = np.repeat(first, sizes)
    blocks, width, places = [], 1, np.arange(n)
    while 4 * width <= longest:
        places = places[np.repeat(sizes > 1, sizes)]
        if not places.size:
            break
        suffixes = order[places]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)] + 1
        turn = np.argsort(key)
        key, suffixes = key[turn], suffixes[turn]
        order[places] = suffixes
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(starts, append=key.size)
        rank[suffixes] = np.repeat(places[starts], sizes)
        width *= 2
        member = np.repeat(sizes, sizes)
        wanted = (member > 1) & (suffixes % width == 0)
        blocks.append((width, suffixes[wanted], rank[suffixes[wanted]], member[wanted]))
    return order, blocks


def _reach(codes: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """Go from each place by ``step`` while the word there equals the one a period later; the first place that doesn't."""
    at = at.copy()
    open_ = np.arange(at.size)
    for _ in range(8):
        open_ = open_[codes[at[open_]] == codes[at[open_] + period[open_]]]
        at[open_] += step
    for i in open_:
        place, gap, size = int(at[i]), int(period[i]), 64
        while True:
            if step > 0:
                far = codes[place + gap:place + gap + size]
                differ = np.flatnonzero(codes[place:place + far.size] != far)
            else:
                near = codes[max(place - size + 1, 0):place + 1]
                differ = np.flatnonzero((near != codes[place + 1 - near.size + gap:place + 1 + gap])[::-1])
            if differ.size:
                break
            place, size = place + step * size, size * 2
        at[i] = place + step * differ[0]
    return at


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts given as word hashes, in this order.

    A run repeats with its smallest period and can't be made longer.  It holds
    a whole block of a grid of blocks longer than the period and up to twice as
    long, and the block's next or previous occurrence lies one period away.
    So for each block the nearest occurrences in the windows beside it, found
    as range successors in a wavelet tree over the suffix array, give all
    candidates; comparing words shows how far each one goes.
    """
    sizes = np.array([t.size for t in texts])
    # A word of its own before, between and after the texts ends every match.
    begins = np.cumsum(sizes + 1) - sizes
    codes = np.empty(int(sizes.sum()) + sizes.size + 1, np.int64)
    if not sizes.sum():
        return np.zeros((0, 4), np.int64)
    known, inner = np.unique(np.concatenate(texts), return_inverse=True)
    marks = np.concatenate([[0], begins + sizes])
    inside = np.ones(codes.size, bool)
    inside[marks] = False
    codes[inside], codes[marks] = inner, known.size + np.arange(marks.size)
    order, blocks = _blocks_and_suffixes(codes, int(sizes.max()))
    if not any(places.size for _, places, _, _ in blocks):
        return np.zeros((0, 4), np.int64)
    width = np.concatenate([np.full(places.size, w) for w, places, _, _ in blocks])
    place, low, count = (np.concatenate([b[k] for b in blocks]) for k in (1, 2, 3))
    tree = WaveletTree(order)
    before = tree.count_below(low, low + count, place)
    starts, gaps, widths = [], [], []
    for side, there in ((1, before + 1 < count), (-1, before > 0)):
        other = tree.pick(low[there], (low + count)[there], before[there] + side)
        gap = np.abs(other - place[there])
        near = (gap < width[there]) & (2 * gap >= width[there])
        starts.append(np.minimum(other, place[there])[near])
        gaps.append(gap[near])
        widths.append(width[there][near])
    start, gap, width = (np.concatenate(x) for x in (starts, gaps, widths))
    # Candidates of one period that touch are one stretch.
    turn = np.lexsort((start, gap))
    start, gap, end = start[turn], gap[turn], (start + width)[turn]
    new = np.ones(start.size, bool)
    new[1:] = (gap[1:] != gap[:-1]) | (start[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:], start.size) - 1 if start.size else np.zeros(0, np.int64)
    start, end, gap = start[new], end[last], gap[new]
    start, end = _reach(codes, start, gap, -1) + 1, _reach(codes, end - 1, gap, 1)
    length = end - start + gap
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * gap)
    start, length, gap = start[long_enough], length[long_enough], gap[long_enough]
    text = np.searchsorted(begins, start, "right") - 1
    return np.unique(np.stack([text, start - begins[text], length, gap], axis=1), axis=0)


def _without_repeats(text: bytes, runs: np.ndarray) -> bytes:
    """The words of the text joined by one space, without those after the first period of a run."""
    words = text.split()
    if len(runs):
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, runs[:, 1] + runs[:, 3], 1)
        np.add.at(cover, runs[:, 1] + runs[:, 2], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
    return b" ".join(words)


def _word_hashes(text: bytes | None) -> np.ndarray:
    data = np.frombuffer(text or b"", np.uint8)
    return span_hashes(data, *word_spans(data))


def _runs_by_text(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Runs of every text, searching short texts together."""
    found, first, held = [], 0, 0
    for i, words in enumerate(texts):
        held += words.size
        if held >= WORDS_TOGETHER or i == len(texts) - 1:
            runs = find_runs(texts[first:i + 1])
            found += np.split(runs, np.searchsorted(runs[:, 0], np.arange(1, i + 1 - first)))
            first, held = i + 1, 0
    return found


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        found = _runs_by_text([_word_hashes(t) for t in texts])
        left = [None if t is None else _without_repeats(t, runs) for t, runs in zip(texts, found, strict=True)]
        flat = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
        ends = np.concatenate([[0], np.cumsum([len(runs) for runs in found])])
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(flat[:, k]) for k in (1, 2, 3)], ["start", "length", "period"]))
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns["text"] = pa.array(left, pa.binary()).cast(batch.schema.field("text").type)
        yield pa.RecordBatch.from_pydict(columns | {"runs": runs})


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Cut every run of words that repeats with a fixed period down to its first period.

    ``docs`` has text and any other columns.  Returns the same rows with
    ``runs``, an array of start (word number from 0), length and period in
    words by start and period, and with the remaining words, joined by one
    space, as text.  A run has the smallest period with which it repeats, at
    least 6 words and at least 4 times its period, and no neighbouring word
    continues it; runs may overlap.  A null text stays null and has no runs, as
    has a text without words.  A column named runs is replaced.  An empty table
    gives an empty result.
    """
    docs = docs.drop("runs")
    return docs.mapInArrow(_collapse, docs.withColumn("runs", F.array().cast(RUNS)).schema)


def report_runs(docs: DataFrame) -> DataFrame:
    """One row per document with its longest run, and digests of all runs and of the text that is left.

    Of runs of equal length the first, then the one with the smaller period is
    shown; without a run its columns are null.  exponent_milli is how often the
    period fits in, in thousandths.
    """
    found = collapse_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))

    def digest(text: Column) -> Column:
        return F.sha2(F.coalesce(text, F.lit("")), 256)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256"))
