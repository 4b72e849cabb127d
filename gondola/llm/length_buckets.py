"""Packing into padded batches: length buckets with the least padding, then batches under a token budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets for which padding every sequence to its bound adds least.

    Dynamic programming over the sorted distinct ``lengths``: the best split
    of the first j lengths into k buckets extends the best one into k - 1.
    """
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(float), counts[order].astype(float)
    n = lengths.size
    rows = np.concatenate([[0.0], np.cumsum(counts)])
    tokens = np.concatenate([[0.0], np.cumsum(counts * lengths)])
    best = np.full(n + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        update, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        update[0] = 0
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = int(np.argmin(cost))
            update[j] = cost[cut[j]]
        best = update
        choices.append(cut)
    bounds, j = [], n
    for cut in reversed(choices):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = cut[j]
    return bounds[::-1]


def pack_by_length(docs: DataFrame, length: str = "n_tokens", max_length: int = 2048, buckets: int = 12,
                   batch_tokens: int = 65_536) -> DataFrame:
    """Deal all tokens of ``docs`` (doc_id and a length column) into padded batches.

    A document longer than ``max_length`` becomes several pieces, all full but
    the last.  Returns one row per piece: doc_id, piece (from 0), first_token,
    n_tokens, padded_length (the bound of its bucket), batch (a number within
    the bucket, from 0) and slot (place in the batch, from 0).  A batch holds
    ``batch_tokens`` tokens after padding at most, and only the last batch of
    a bucket may have free slots.

    A null or zero length gives one row without padded_length, batch and slot.
    Repeated rows are packed once each.
    """
    if batch_tokens < max_length:
        raise ValueError("batch_tokens must hold a sequence of max_length tokens")
    n = F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(0))
    pieces = (docs.select("doc_id", n.alias("_n"))
              .withColumn("_last", F.greatest(F.ceil(F.col("_n") / max_length) - 1, F.lit(0)).cast("long"))
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), "_last")))
              .withColumn("first_token", F.col("piece") * max_length)
              .withColumn("n_tokens", F.least(F.lit(max_length).cast("long"), F.col("_n") - F.col("first_token")))
              .drop("_n", "_last"))
    # Which partition a row came from is kept with it, so that rows can be numbered in parallel.
    pieces = cut_lineage(pieces.withColumn("_part", F.spark_partition_id()))
    # One row per distinct length, of which there are at most max_length.
    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().collect()
    bounds = best_bounds(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    bound = F.coalesce(*[F.when(F.col("n_tokens") <= b, F.lit(b)) for b in bounds], F.lit(None))
    pieces = pieces.withColumn("padded_length", F.when(F.col("n_tokens") > 0, bound).cast("int"))
    before = Window.partitionBy("padded_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieces.groupBy("padded_length", "_part").count()
               .select("padded_length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    own = Window.partitionBy("padded_length", "_part").orderBy("doc_id", "piece")
    number = F.col("_before") + F.col("_row") - 1
    room = F.floor(F.lit(batch_tokens) / F.col("padded_length"))
    return (pieces.withColumn("_row", F.row_number().over(own))
            .join(offsets.withColumnsRenamed({"padded_length": "_bound", "_part": "_from"}),
                  F.col("padded_length").eqNullSafe(F.col("_bound")) & (F.col("_part") == F.col("_from")))
            .select("doc_id", "piece", "first_token", "n_tokens", "padded_length",
                    F.floor(number / room).alias("batch"), (number % room).cast("long").alias("slot")))
