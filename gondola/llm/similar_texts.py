"""Similarity join of texts on word shingles by chosen paths of shared tokens."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage, smallest_labels, text_key, whole_groups
from gondola.llm.components import connected_components
from gondola.llm.words import mix, shingles, word_hashes

TOKENS = 128
SMALL_BUCKET = 100
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 4_000_000
# Links that a task holds before it reduces them to one for each member.
FOLD_LINKS = 200_000
_FACTORS = (mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1))[:, None]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    return np.unique(shingles(word_hashes(text), width))


def sample_tokens(found: np.ndarray) -> np.ndarray:
    """Stand-in of fixed size for a set: TOKENS MinHash values, equal in a place as often as the sets are similar."""
    lowest = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, found.size, 1024):
        np.minimum(lowest, (found[None, start:start + 1024] * _FACTORS).min(1), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def survival(depth: int, similarity: float) -> float:
    """Least probability that two sets this similar still share a bucket after ``depth`` splits.

    A bucket is split on one token in three cases of four and on two in the fourth.
    """
    kept = 1.0
    for _ in range(depth):
        lost = 1 - similarity * kept
        kept = 1 - (0.75 * lost + 0.25 * lost**2)
    return kept


def _split_places(path: Column) -> Column:
    """The token places on which a bucket is split, the same for all its members."""
    first = F.pmod(F.xxhash64(path, F.lit(1)), F.lit(TOKENS)).cast("int")
    second = F.pmod(first + 1 + F.pmod(F.xxhash64(path, F.lit(2)), F.lit(TOKENS - 1)).cast("int"), F.lit(TOKENS))
    return F.when(F.pmod(F.xxhash64(path, F.lit(3)), F.lit(4)) == 0, F.array(first, second)).otherwise(F.array(first))


def _in_blocks(rows: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal the members of large groups into blocks and every pair of blocks into a task group of its own.

    Adds task_group and block, and crossing if the group compares two blocks.
    """
    own = F.pmod(F.xxhash64(F.col(member), F.lit("block")), F.col("_blocks")).cast("int")
    return (rows.withColumn("_blocks", blocks.cast("int")).withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("task_group", F.xxhash64(F.col(group), F.least("block", "_other"), F.greatest("block", "_other")))
            .withColumn("crossing", F.col("block") != F.col("_other"))
            .drop("_blocks", "_other"))


def _to_first(n: int, left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The same groups with one link from each member to the group's first."""
    label = smallest_labels(n, np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def _similar_in_buckets(limit: float):
    """Links from each member of a bucket to the first member that it hangs together with, by sampled tokens."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task_group"):
            table = table.combine_chunks()
            bucket = table["task_group"].to_numpy()
            tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
            left, right = [], []
            rows = np.arange(bucket.size)
            for step in range(1, bucket.size):
                rows = rows[rows + step < bucket.size]
                rows = rows[bucket[rows] == bucket[rows + step]]
                if not rows.size:
                    break
                near = rows[(tokens[rows] == tokens[rows + step]).mean(1) >= limit]
                left.append(near)
                right.append(near + step)
                if sum(map(len, left)) > FOLD_LINKS:
                    moved, first = _to_first(bucket.size, left, right)
                    left, right = [moved], [first]
            if left:
                moved, first = _to_first(bucket.size, left, right)
                yield from pa.table({"a": table["key"].take(pa.array(moved)),
                                     "b": table["key"].take(pa.array(first))}).to_batches()

    return compare


def candidate_links(signatures: DataFrame, similarity: float, recall: float, depth: int = 5) -> DataFrame:
    """Links a, b between texts that look similar: every similar pair hangs together with probability ``recall``.

    ``signatures`` has key and tokens.  In each of several runs, all texts
    form one bucket.  A bucket of more than SMALL_BUCKET members is split
    by the values of one or two of their tokens, and smaller ones are compared
    pair by pair.  Buckets still large after ``depth`` splits, whose members
    are alike or share very common passages, are compared in blocks.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - survival(depth, similarity)))
    paths = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long")))
    open_ = signatures.select("key", "tokens", paths.alias("path"))
    ready = []
    for level in range(1, depth + 1):
        split = (open_.withColumn("_place", F.explode(_split_places(F.col("path"))))
                 .select("key", F.xxhash64("path", "_place", F.get("tokens", F.col("_place"))).alias("path")))
        split = cut_lineage(split) if level > 1 else split
        sizes = split.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        rows = cut_lineage(split.join(sizes, "path"))
        ready.append(rows if level == depth else rows.where(F.col("n") <= SMALL_BUCKET))
        large = rows.where(F.col("n") > SMALL_BUCKET)
        if level == depth or large.isEmpty():
            break
        open_ = large.select("key", "path").join(signatures, "key")
    rows = ready[0]
    for more in ready[1:]:
        rows = rows.union(more)
    dealt = _in_blocks(rows, "path", "key", F.ceil(F.col("n") / BLOCK_ROWS)).select("task_group", "key")
    limit = similarity - 4 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    return (dealt.join(signatures, "key").repartition("task_group").sortWithinPartitions("task_group")
            .mapInArrow(_similar_in_buckets(limit), "a binary, b binary"))


def _exact_links(similarity: float):
    """Number of similar texts of each member, copies counted, and the first member it hangs together with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task_group"):
            group = table["task_group"].to_numpy()
            starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1 if group[0] > 0 else group[0] + 1))
            keys, copies = table["key"].to_pylist(), table["copies"].to_numpy()
            block, crossing = table["block"].to_numpy(), table["crossing"].to_numpy(zero_copy_only=False)
            sets = table["found"].to_pylist()
            out: list[tuple] = []
            for start, end in zip(starts, [*starts[1:], group.size], strict=True):
                own = [np.frombuffer(s, np.uint64) for s in sets[start:end]]
                near = similar_pairs(own, similarity)
                if crossing[start]:
                    near &= block[start:end, None] != block[None, start:end]
                links = [int(copies[start:end][row].sum()) for row in near]
                label = first_linked(near)
                out += [(keys[start + i], keys[start + label[i]], links[i]) for i in np.flatnonzero(links)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names=["a", "b", "links"])

    return compare


def first_linked(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row that links lead to."""
    label = np.full(len(near), -1)
    for i in range(len(near)):
        reached = np.array([i]) if label[i] < 0 else np.zeros(0, int)
        while reached.size:
            label[reached] = i
            reached = np.flatnonzero(near[reached].any(0) & (label < 0))
    return label


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of the pairs with at least this Jaccard similarity, by counting shared elements."""
    n = len(sets)
    sizes = np.array([s.size for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], column[shared]
    common = np.zeros((n, n), np.float32)
    if column.size:
        column = np.unique(column, return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        width = max(1, 4_000_000 // n)
        for first in range(0, int(column[-1]) + 1, width):
            low, high = np.searchsorted(column, [first, first + width])
            part = np.zeros((n, min(width, int(column[-1]) + 1 - first)), np.float32)
            part[owner[low:high], column[low:high] - first] = 1
            common += part @ part.T
    near = np.zeros((n, n), bool)
    for i, row in enumerate(common):
        near[i] = row >= similarity * (sizes[i] + sizes - row.astype(np.float64)) - 1e-9
    np.fill_diagonal(near, False)
    return near


def similar_classes(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999) -> DataFrame:
    """Class and number of similar documents of every document (doc_id, text).

    Two documents are linked if the sets of their runs of ``width`` words have
    at least the Jaccard similarity; texts of fewer words count as one run.
    Returns one row per row of ``docs``: doc_id, class_id (the smallest doc_id
    that links lead to, its own without links) and n_links (linked documents,
    exact copies and repeated rows included).

    Equal texts are compared once.  Chosen paths bring similar texts together,
    and all texts that hang together are then compared by their full sets.
    Null texts and texts without words have no links.
    """
    worded = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    members = docs.select("doc_id", F.when(worded, text_key(F.col("text"))).alias("key"))
    texts = (members.where("key is not null").groupBy("key")
             .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    texts = cut_lineage(texts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, flat = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, TOKENS), np.int32)
            for i, text in enumerate(batch.column("text")):
                found = shingle_set(text.as_py(), width)
                sizes[i], flat[i] = found.size, sample_tokens(found)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * TOKENS
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes), tokens],
                                             names=["key", "n_shingles", "tokens"])

    keyed = docs.where(worded).select("doc_id", "text", text_key(F.col("text")).alias("key"))
    signatures = cut_lineage(keyed.select("key", "text").mapInArrow(
        sign, "key binary, n_shingles long, tokens array<int>").dropDuplicates(["key"]))
    together = connected_components(candidate_links(signatures, similarity, recall))
    groups = together.union(together.select("root", "root").distinct())
    sized = groups.join(signatures.select("key", "n_shingles"), F.col("node") == F.col("key"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    groups = cut_lineage(groups.join(sized.groupBy("root").agg(blocks.alias("blocks")), "root")
                         .join(texts.withColumnRenamed("key", "node"), "node"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            found = pa.array([shingle_set(t.as_py(), width).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "root", "copies", "blocks")), found],
                                             names=["key", "root", "copies", "blocks", "found"])

    first = groups.select(F.col("node").alias("key"), F.col("first_id").alias("_first"), "root", "copies", "blocks")
    compared = (keyed.join(first, "key").where(F.col("doc_id").eqNullSafe(F.col("_first")))
                .select("key", "root", "copies", "blocks", "text").dropDuplicates(["key"])
                .mapInArrow(read_sets, "key binary, root binary, copies long, blocks long, found binary"))
    exact = cut_lineage(
        _in_blocks(compared, "root", "key", F.col("blocks")).select("task_group", "key", "copies", "block", "crossing",
                                                                    "found")
        .repartition("task_group").sortWithinPartitions("task_group")
        .mapInArrow(_exact_links(similarity), "a binary, b binary, links long"))
    classes = connected_components(exact.select("a", "b"))
    linked = exact.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    rooted = (texts.join(classes.withColumnRenamed("node", "key"), "key", "left").join(linked, "key", "left")
              .select("key", "first_id", "copies", "links", F.coalesce("root", "key").alias("root")))
    rooted = cut_lineage(rooted)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = rooted.join(smallest, "root").select(
        "key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return members.join(found, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
