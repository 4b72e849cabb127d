"""Approximate nearest neighbours by a forest of hash prefixes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage

TREES = 16
BITS = 30
BLOCK_ROWS = 4096
SAMPLE_QUERIES = 64


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(rows, -1).astype(np.float64)


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, the same for equal vectors wherever they stand."""
    return (vectors * query).sum(axis=1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vec_id, without null, zero, or non-finite vectors and those of an unusual length."""
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    lengths = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (lengths["n"] if lengths else 0)).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))


def add_hashes(vectors: DataFrame) -> DataFrame:
    """Add ``hashes``, a string of BITS bits for every tree, as numbers.

    A bit tells on which side of a random plane the vector lies.  All vectors
    get one more component that makes them equally long, so that long ones,
    whose inner products are large, tend to share hashes.  The order by angle
    is near that by inner product, not equal to it; candidates are ranked by
    their exact products.
    """
    longest = vectors.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 1.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("embedding"), batch.num_rows)
            if planes is None:
                planes = np.random.default_rng(7).standard_normal((x.shape[1] + 1, TREES * BITS))
            rest = np.sqrt(np.maximum(longest - (x * x).sum(1), 0))
            bits = (x @ planes[:-1] + rest[:, None] * planes[-1] > 0).reshape(-1, TREES, BITS)
            values = bits @ (1 << np.arange(BITS - 1, -1, -1))
            yield batch.append_column("hashes", pa.array(list(values.astype(np.int64)), pa.list_(pa.int64())))

    return vectors.mapInArrow(add, "vec_id long, embedding array<double>, hashes array<long>")


def _by_tree(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(*columns, F.posexplode("hashes").alias("tree", "hash"))


def _prefix(code: Column, level: Column | int) -> Column:
    return F.floor(code / F.pow(F.lit(2.0), F.lit(BITS) - level)).cast("long")


def _populations(hashed: DataFrame, deepest: int) -> DataFrame:
    """Number of vectors below every node of every tree down to the deepest level."""
    leaves = _by_tree(hashed).groupBy("tree", _prefix(F.col("hash"), deepest).alias("leaf")).count()
    levels = leaves.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    up = F.floor(F.col("leaf") / F.pow(F.lit(2.0), deepest - F.col("level"))).cast("long")
    return levels.groupBy("tree", "level", up.alias("prefix")).agg(F.sum("count").alias("n"))


def _candidates_by_level(queries: DataFrame, nodes: DataFrame, deepest: int) -> DataFrame:
    """For each query and level, how many candidates all trees together have at its prefixes of that length."""
    asked = (_by_tree(queries, "vec_id").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
             .withColumn("prefix", _prefix(F.col("hash"), F.col("level"))))
    return asked.join(nodes, ["tree", "level", "prefix"]).groupBy("vec_id", "level").agg(F.sum("n").alias("n"))


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _enough_candidates(hashed: DataFrame, queries: DataFrame, nodes: DataFrame, deepest: int, k: int,
                       recall: float) -> float:
    """The least number of candidates at which SAMPLE_QUERIES queries find the share ``recall`` of their neighbours."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).collect()
    ids = np.array([r["vec_id"] for r in sample])
    wanted = np.array([r["embedding"] for r in sample])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = _matrix(batch.column("embedding"), batch.num_rows), batch.column("vec_id").to_numpy()
            for q, vector in zip(ids, wanted, strict=True):
                score = np.where(own == q, -np.inf, x @ vector) if own.size else np.zeros(0)
                best = _top(score, own, k)
                best = best[score[best] > -np.inf]
                if best.size:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(best.size, q)), pa.array(own[best]), pa.array(score[best]),
                         batch.column("hashes").take(pa.array(best))], names=["query_id", "vec_id", "score", "hashes"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (hashed.mapInArrow(nearest, "query_id long, vec_id long, score double, hashes array<long>")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect())
    hashes = {r["vec_id"]: np.array(r["hashes"]) for r in sample}
    shared: dict[int, list[int]] = {int(q): [] for q in ids}
    for r in true:
        apart = int((hashes[r["query_id"]] ^ np.array(r["hashes"])).min())
        shared[r["query_id"]].append(BITS - apart.bit_length())
    counts: dict[int, dict[int, int]] = {int(q): {} for q in ids}
    for r in _candidates_by_level(queries.where(F.col("vec_id").isin(ids.tolist())), nodes, deepest).collect():
        counts[r["vec_id"]][r["level"]] = r["n"]
    for enough in sorted({n for by_level in counts.values() for n in by_level.values()}):
        found = total = 0
        for q, by_level in counts.items():
            level = max((x for x, n in by_level.items() if n >= enough), default=0)
            found += sum(s >= level for s in shared[q])
            total += len(shared[q])
        if found >= recall * total:
            return enough
    return math.inf


def _search_blocks(k: int):
    """The best k of a block for each of its queries, among the vectors that share the query's prefix."""

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if vectors.num_rows and queries.num_rows:
            order = np.argsort(vectors["hash"].to_numpy(), kind="stable")
            codes, ids = vectors["hash"].to_numpy()[order], vectors["vec_id"].to_numpy()[order]
            x, q = _matrix(vectors["embedding"], order.size)[order], _matrix(queries["ask_embedding"], queries.num_rows)
            asked = queries["ask_vec_id"].to_numpy()
            free = BITS - queries["ask_level"].to_numpy().astype(np.int64)
            low = (queries["ask_hash"].to_numpy() >> free) << free
            starts, ends = np.searchsorted(codes, low), np.searchsorted(codes, low + (1 << free))
            for first in range(0, asked.size, 256):
                scores = q[first:first + 256] @ x.T
                for i, row in enumerate(scores, first):
                    part, own = row[starts[i]:ends[i]], ids[starts[i]:ends[i]]
                    part = np.where(own == asked[i], -np.inf, part)
                    # Rounding of the matrix product must not decide between equal vectors.
                    edge = np.partition(part, -k)[-k] - 1e-9 * (1 + abs(row).max()) if part.size > k else -np.inf
                    near = np.flatnonzero((part >= edge) & (part > -np.inf))
                    exact = _products(x[starts[i] + near], q[i])
                    best = _top(exact, own[near], k)
                    out.append((np.full(best.size, asked[i]), own[near][best], exact[best]))
        parts = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The k nearest vectors by inner product of all vectors that ``is_query`` selects, among all others.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, ties by the smaller vec_id; fewer than k rows if there
    are fewer other vectors.  Vectors that are null, zero, of an unusual length
    or with null or non-finite components take no part, nor do rows without
    vec_id.  Rows that repeat a vec_id count once, with the smallest embedding.

    Every tree keeps the vectors sorted by a long hash.  A query starts at its
    longest matching prefixes and goes up in all trees at once until it has
    enough candidates.  How many are enough is measured on a few queries
    compared with all vectors, so that the share ``recall`` of their
    neighbours is found; every vector is indexed.  The sorted arrays lie in
    blocks by prefix, and a prefix with very many vectors in several.
    """
    hashed = cut_lineage(add_hashes(cut_lineage(usable_vectors(vectors))))
    queries = hashed.where(is_query)
    total = hashed.count()
    deepest = min(BITS, max(0, math.ceil(math.log2(max(total, 1) / k))))
    nodes = cut_lineage(_populations(hashed, deepest))
    # With so many candidates in all trees together, one tree alone has k others.
    enough = max(_enough_candidates(hashed, queries, nodes, deepest, k, recall), TREES * (k + 1))
    levels = _candidates_by_level(queries, nodes, deepest).groupBy("vec_id").agg(
        F.coalesce(F.max(F.when(F.col("n") >= F.lit(float(enough)), F.col("level"))), F.lit(0)).alias("level"))
    base = min(deepest, max(0, math.floor(math.log2(max(total, 1) / BLOCK_ROWS))))
    blocks = (nodes.where(F.col("level") == base)
              .select("tree", "prefix", F.ceil(F.col("n") / (2 * BLOCK_ROWS)).alias("parts")))
    stored = (_by_tree(hashed, "vec_id", "embedding").withColumn("prefix", _prefix(F.col("hash"), base))
              .join(blocks, ["tree", "prefix"])
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))))
    wide = F.pow(F.lit(2.0), F.greatest(base - F.col("level"), F.lit(0))).cast("long")
    first = F.floor(_prefix(F.col("hash"), base) / wide) * wide
    asked = (_by_tree(queries.join(levels, "vec_id"), "vec_id", "embedding", "level")
             .withColumn("prefix", F.explode(F.sequence(first, first + wide - 1)))
             .join(blocks, ["tree", "prefix"])
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    place = ["tree", "prefix", "part"]
    asked = asked.select(*[F.col(c).alias(f"ask_{c}") for c in (*place, "vec_id", "embedding", "hash", "level")])
    found = (stored.select(*place, "vec_id", "embedding", "hash").groupBy(*place)
             .cogroup(asked.groupBy("ask_tree", "ask_prefix", "ask_part"))
             .applyInArrow(_search_blocks(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
