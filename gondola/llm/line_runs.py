"""Removal of repeated passages: a suffix array over the lines of the corpus shows runs of lines seen before."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage
from gondola.llm.words import span_hashes, text_bytes, word_spans

_DOC = ["doc", "copy"]


def _line_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number, first byte, end byte (without outer white space) and words of every line that has a word."""
    starts, ends = word_spans(data)
    line_of = np.searchsorted(np.flatnonzero(data == 10), starts)
    first = np.flatnonzero(np.diff(line_of, prepend=-1))
    last = np.append(first[1:], starts.size) - 1 if first.size else first
    return line_of[first], starts[first], ends[last], last - first + 1


def _read_lines(min_words: int):
    """Rows of lines with the least number of lines that reach ``min_words`` words from there on, and back to there."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for i, text in enumerate(batch.column("text")):
                data = text_bytes(text.as_py())
                _, starts, ends, words = _line_spans(data)
                total = np.concatenate([[0], np.cumsum(words)])
                place = np.arange(starts.size)
                ahead = np.searchsorted(total, total[:-1] + min_words) - place
                behind = place + 2 - np.searchsorted(total, total[1:] - min_words, "right")
                ahead[place + ahead > starts.size] = 0
                behind[total[1:] < min_words] = 0
                parts.append((np.full(starts.size, i), place, span_hashes(data, starts, ends).view(np.int64),
                              ends - starts, ahead, behind))
            if parts:
                row, place, line, size, ahead, behind = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(row)), batch.column("copy").take(pa.array(row)),
                     pa.array(place.astype(np.int32)), pa.array(line), pa.array(size.astype(np.int32)),
                     pa.array(ahead.astype(np.int32)), pa.array(behind.astype(np.int32))],
                    names=["doc", "copy", "place", "line", "size", "ahead", "behind"])

    return read


def _rank(lines: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the rank of ``keys`` in their sorted order to all rows whose keys occur twice or more; drop the others.

    Only distinct keys are sorted, so a key of very many rows weighs no more
    than another.  Ranks have gaps.
    """
    ranked = cut_lineage(lines.groupBy(*keys).count().where("count > 1").drop("count")
                         .repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn(name, F.monotonically_increasing_id()))
    return lines.join(ranked, keys)


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines with ``min_words`` words or more that also stand earlier in the corpus.

    ``docs`` has doc (not null), copy and text, one row per document.  Returns
    doc, copy, place (of the first line, counting lines with words from 0) and
    length in lines.  Overlapping rows together make up the longest runs.
    Earlier means a smaller doc, then copy, then place.

    Lines are ranked, then runs of 2, 4, 8 ... lines by the ranks of their two
    halves: the suffix array, sorted as deep as the longest run that must be
    told apart.  Suffixes that share the lines needed to reach ``min_words``
    words form one interval of it; every member but the earliest repeats.
    Runs are tried both from their first line on and back from their last, so
    that together they reach both ends of a longer run.
    """
    lines = docs.mapInArrow(_read_lines(min_words), "doc long, copy long, place int, line long, size int, "
                            "ahead int, behind int")
    lines = cut_lineage(_rank(lines, ["line", "size"], "rank0").drop("line", "size"))
    deepest = lines.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 0
    levels = [lines.select(*_DOC, "place", "rank0").withColumnRenamed("rank0", "rank")]
    while 2 ** len(levels) <= deepest:
        half = 2 ** (len(levels) - 1)
        along = Window.partitionBy(*_DOC).orderBy("place").rangeBetween(half, half)
        pairs = (levels[-1].withColumn("next", F.max("rank").over(along)).where("next is not null")
                 .withColumnRenamed("rank", "front"))
        levels.append(cut_lineage(_rank(pairs, ["front", "next"], "rank").select(*_DOC, "place", "rank")))
    ranks = levels[0].withColumn("level", F.lit(0))
    for k, level in enumerate(levels[1:], 1):
        ranks = ranks.union(level.withColumn("level", F.lit(k)))
    runs = (lines.where("ahead > 0").select(*_DOC, "place", F.col("ahead").alias("length"))
            .union(lines.where("behind > 0").select(*_DOC, F.expr("place - behind + 1"), "behind"))
            .distinct().withColumn("level", F.floor(F.log2(F.col("length") + F.lit(0.5))).cast("int")))
    # A run of any length is named by the two overlapping power-of-two runs at its ends.
    tail = ranks.withColumnsRenamed({"place": "end_place", "rank": "tail"})
    named = (runs.withColumn("end_place", F.expr("place + length - cast(power(2, level) as int)"))
             .join(ranks, [*_DOC, "place", "level"]).join(tail, [*_DOC, "end_place", "level"])
             .select(*_DOC, "place", "length", F.col("rank").alias("head"), "tail"))
    named = cut_lineage(named)
    first = named.groupBy("length", "head", "tail").agg(F.min(F.struct(*_DOC, "place")).alias("first"),
                                                        F.count("*").alias("n")).where("n > 1")
    return (named.join(first, ["length", "head", "tail"])
            .where(F.struct(*_DOC, "place") != F.col("first")).select(*_DOC, "place", "length"))


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column("text"), batch.column("_runs"), strict=True):
            text, runs = text.as_py(), runs.as_py()
            gone = set()
            if runs:
                numbers = _line_spans(text_bytes(text))[0]
                for run in runs:
                    gone.update(numbers[run["place"]:run["place"] + run["length"]].tolist())
                kept = [line for i, line in enumerate(text.split("\n")) if i not in gone]
                text = "\n".join(kept) if any(line.strip(" \t\n\x0b\f\r") for line in kept) else ""
            texts.append(text)
            removed.append(len(gone))
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_runs"}
        columns["text"] = pa.array(texts, batch.schema.field("text").type)
        yield pa.RecordBatch.from_pydict(columns | {"lines_removed": pa.array(removed, pa.int32())})


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete from every text the runs of lines that repeat an earlier passage of ``min_words`` words or more.

    ``docs`` has doc_id, text and any other columns.  Returns the same rows
    with the remaining text and lines_removed.  The first copy of a passage,
    by doc_id, stays.  Lines are compared without outer white space, and
    lines without words are skipped.  A text of which no word is left is
    empty.  Rows with the same doc_id and text count as one document and are
    treated alike.  Null texts stay null; a null doc_id sorts before others.
    """
    docs = docs.drop("lines_removed", "_runs")
    keys = [F.coalesce("doc_id", F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("copy")]
    texts = docs.where("text is not null").select(*keys, "text")
    runs = (repeated_runs(texts, min_words).distinct().groupBy(*_DOC)
            .agg(F.collect_list(F.struct("place", "length")).alias("_runs"))
            .withColumnsRenamed({"doc": "_doc", "copy": "_copy"}))
    joined = docs.join(runs, (keys[0] == F.col("_doc")) & (keys[1] == F.col("_copy")), "left").drop("_doc", "_copy")
    schema = docs.withColumn("lines_removed", F.lit(0)).schema
    return joined.mapInArrow(_without_runs, schema)
