"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds blocks of documents.  A block's signatures are stored slice by
slice: one bitmap over its documents for every bit.  The slices of a query's
terms show which documents may hold them, and how often at most, which gives
upper bounds of the scores.  Only documents whose bound reaches the best
scores found so far are scored from their texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.llm.common import shared_folder
from gondola.llm.text_features import LOWER
from gondola.llm.words import mix, span_hashes

# Letters and digits; all letters beyond ASCII count.
_IN_TERM = np.ones(256, np.int8)
_IN_TERM[:128] = [chr(c).isalnum() for c in range(128)]
# A block takes documents up to these limits, one at least.
BLOCK_DOCS, BLOCK_BYTES = 512, 1 << 20
# Documents that are sorted by length and dealt to blocks together.
ROWS_SORTED = 2048
# Blocks are read some at a time; row groups of this size keep what a task holds small.
ROW_GROUP_BYTES = 1 << 24
# Signature bits per entry and the bits set for each: about one entry in a hundred seems present by chance.
BITS_PER_ENTRY, HASHES = 12, 3
# A term has an entry for each of these numbers of occurrences that it reaches, and scores at most as if it had the last number before the next.
LEVELS = (1, 2, 4, 8)
# Text of the queries that one pass over the index answers, and their terms that are looked up together.
QUERY_BYTES, TERMS_TOGETHER = 1 << 22, 2048
INDEX = ("doc_id array<bigint>, n_terms array<bigint>, width bigint, slices binary, words binary, in_docs binary, "
         "texts array<binary>")


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of the texts, and the number of its text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    edges = np.diff(_IN_TERM[data], prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return span_hashes(LOWER[data], starts, ends), np.searchsorted(begins, starts, "right") - 1


def _bits(words: np.ndarray, level: int, width: int) -> np.ndarray:
    """[HASHES, words] slices that hold the entries of words at a level."""
    key = mix(words + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = mix(key + np.uint64(1)) | np.uint64(1)
    return np.stack([(key + np.uint64(k) * step) % np.uint64(width) for k in range(HASHES)]).astype(np.int64)


def _build_block(ids: list[int | None], texts: list[bytes]) -> dict | None:
    hashes, row = _terms(texts)
    n_terms = np.bincount(row, minlength=len(texts))
    full = np.flatnonzero(n_terms)
    if not full.size:
        return None
    row = np.searchsorted(full, row)
    words, word = np.unique(hashes, return_inverse=True)
    pairs, times = np.unique(row * words.size + word, return_counts=True)
    row, word = np.divmod(pairs, words.size)
    reached = [times >= least for least in LEVELS]
    width = BITS_PER_ENTRY * int(np.bincount(row, np.sum(reached, axis=0)).max())
    slices = np.zeros((width, full.size), bool)
    for level, there in enumerate(reached):
        slices[_bits(words[word[there]], level, width), row[there]] = True
    return {"doc_id": [ids[i] for i in full], "n_terms": n_terms[full], "width": width,
            "slices": np.packbits(slices, axis=1).tobytes(), "words": words.tobytes(),
            "in_docs": np.bincount(word).astype(np.int64).tobytes(), "texts": [texts[i] for i in full]}


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.list_(pa.int64())), ("n_terms", pa.list_(pa.int64())), ("width", pa.int64()),
                        ("slices", pa.binary()), ("words", pa.binary()), ("in_docs", pa.binary()),
                        ("texts", pa.list_(pa.binary()))])
    for part in (batch.slice(first, ROWS_SORTED) for batch in batches for first in range(0, batch.num_rows, ROWS_SORTED)):
        ids, texts = part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()
        # Longest first: texts of like length share a signature width, and long ones set high marks early.
        order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i]))
        while order:
            size, taken = 0, 0
            while taken < min(len(order), BLOCK_DOCS) and (not taken or size + len(texts[order[taken]]) <= BLOCK_BYTES):
                size += len(texts[order[taken]])
                taken += 1
            block = _build_block([ids[i] for i in order[:taken]], [texts[i] for i in order[:taken]])
            order = order[taken:]
            if block:
                yield pa.RecordBatch.from_pylist([block], schema)


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) to a new folder and open it; texts without terms are left out."""
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_build, INDEX).write.option(
        "parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return docs.sparkSession.read.schema(INDEX).parquet(folder)


class _Group:
    """Some queries whose terms are looked up together."""

    def __init__(self, queries: list[tuple[int, Counter]], weights: dict[int, int]):
        self.queries = np.array([number for number, _ in queries])
        self.words = np.array(sorted({w for _, terms in queries for w in terms}), np.uint64)
        terms = [(w, n * weights[w]) for _, counts in queries for w, n in counts.items()]
        self.term = np.searchsorted(self.words, np.array([w for w, _ in terms], np.uint64))
        self.weight = np.array([w for _, w in terms], np.int64)[:, None]
        self.starts = np.cumsum([0] + [len(counts) for _, counts in queries[:-1]])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """[queries, documents] weighted sums over each query's terms of ``values`` [words, documents]."""
        return np.add.reduceat(values[self.term] * self.weight, self.starts, axis=0)


def _part(times: np.ndarray | int, m: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds to the score, per unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * m)


def _bounds(group: _Group, slices: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores of the block's documents for every query of the group."""
    there, below = None, 0
    values = np.zeros((group.words.size, m.size), np.int64)
    for level in range(len(LEVELS)):
        hit = np.bitwise_and.reduce(slices[_bits(group.words, level, len(slices))], axis=0)
        there = hit if there is None else there & hit
        if not there.any():
            break
        most = _part(LEVELS[level + 1] - 1, m) if level + 1 < len(LEVELS) else np.full(m.size, 1_000_000)
        values += np.unpackbits(there, axis=1, count=m.size) * (most - below)
        below = most
    return group.totals(values)


def _occurrences(group: _Group, hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """[words, texts] how often each word of the group stands in each text."""
    word = np.minimum(np.searchsorted(group.words, hashes), group.words.size - 1)
    same = group.words[word] == hashes
    return np.bincount(word[same] * rows + row[same], minlength=group.words.size * rows).reshape(-1, rows)


def _scan(groups: list[_Group], n_queries: int, n_docs: int, n_terms: int, top: int):
    """Best documents of a partition for every query."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n_queries
        least = np.ones(n_queries, np.int64)
        for batch in batches:
            for block in range(batch.num_rows):
                ids = batch.column("doc_id")[block].values.fill_null(-2**63).to_numpy(zero_copy_only=False)
                m = 75 + 25 * batch.column("n_terms")[block].values.to_numpy() * n_docs // n_terms
                slices = np.frombuffer(batch.column("slices")[block].as_buffer(), np.uint8).reshape(
                    batch.column("width")[block].as_py(), -1)
                open_ = [_bounds(g, slices, m) >= least[g.queries][:, None] for g in groups]
                rows = np.flatnonzero(np.any([o.any(axis=0) for o in open_], axis=0))
                if not rows.size:
                    continue
                texts = batch.column("texts")[block].values.take(pa.array(rows)).to_pylist()
                hashes, row = _terms(texts)
                for group, may in zip(groups, open_, strict=True):
                    scores = group.totals(_part(_occurrences(group, hashes, row, rows.size), m[rows]))
                    reached = may[:, rows] & (scores >= least[group.queries][:, None])
                    for k in np.flatnonzero(reached.any(axis=1)):
                        query = group.queries[k]
                        found = np.concatenate([best[query][0], scores[k][reached[k]]])
                        docs = np.concatenate([best[query][1], ids[rows[reached[k]]]])
                        order = np.lexsort((docs, -found))[:top]
                        best[query] = found[order], docs[order]
                        if order.size == top:
                            least[query] = found[order[-1]]
        for query, (scores, docs) in enumerate(best):
            if scores.size:
                yield pa.RecordBatch.from_pydict({"query": pa.array(np.full(scores.size, query, np.int32)),
                                                  "doc_id": pa.array(docs, mask=docs == -2**63), "score": pa.array(scores)})

    return scan


def _documents_with(words: np.ndarray):
    """Number of documents of every block that hold each of the sorted words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words.size, np.int64)
        for batch in batches:
            for known, in_docs in zip(batch.column("words"), batch.column("in_docs"), strict=True):
                known = np.frombuffer(known.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(known, words), known.size - 1)
                total += np.where(known[place] == words, np.frombuffer(in_docs.as_buffer(), np.int64)[place], 0)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": pa.array(there), "n": pa.array(total[there])})

    return count


def _answer(index: DataFrame, rows: list, schema, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Results of some queries, by one pass over the dictionaries of the index and one over its signatures."""
    spark = index.sparkSession
    hashes, number = _terms([(r["text"] or "").encode() for r in rows])
    words = np.unique(hashes)
    counted = index.select("words", "in_docs").mapInArrow(_documents_with(words), "word long, n long")
    # One row for each of the queries' words at most.
    weights = {int(words[r["word"]]): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1)))
               for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    terms = [Counter() for _ in rows]
    for query, word in zip(number.tolist(), hashes.tolist(), strict=True):
        if word in weights:
            terms[query][word] += 1
    groups, held, size = [], [], 0
    for query, counts in enumerate(terms):
        if counts:
            held.append((query, counts))
            size += len(counts)
        if held and (size >= TERMS_TOGETHER or query == len(terms) - 1):
            groups.append(_Group(held, weights))
            held, size = [], 0
    items = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], schema)
    found = index.select("doc_id", "n_terms", "width", "slices", "texts") if groups else index.limit(0)
    best = found.mapInArrow(_scan(groups, len(rows), n_docs, n_terms, top), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))


def search(index: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of an index with the highest scores above 0 for every query (item_id, text).

    Returns item_id, rank from 1, doc_id and score; equal scores are ranked by
    doc_id, a null one first.  With N documents that have a term, L terms in
    all of them, n in one, df documents with a term and tf its occurrences in
    one, a term weighs floor(1000 ln((2N + 2) / (2df + 1))) and adds its weight
    times 10^9 tf div (1000 tf + 12 m), where m = 75 + 25 n N div L, as often as
    the query repeats it.  Terms are runs of letters and digits, whatever the
    case of A to Z.  Queries without a known term have no rows, equal query
    rows count once, and different ones that share an item_id are ranked each
    by itself.  Queries are answered in blocks, each in one pass.
    """
    queries = queries.select("item_id", "text").distinct()
    totals = index.agg(F.sum(F.size("n_terms")).alias("docs"), F.sum(F.aggregate(
        "n_terms", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms")).first()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    schema = queries.select(F.lit(0).alias("query"), "item_id").schema
    answers = None
    for part in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        found = _answer(index, rows, schema, totals["docs"] or 0, totals["terms"] or 0, top)
        answers = found if answers is None else answers.union(found)
    return answers


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """Index ``docs`` in the shared folder and search them; see ``search``."""
    return search(build_index(docs, f"{shared_folder(docs.sparkSession, 'search')}/index"), queries, top)
