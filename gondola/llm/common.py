"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.session import checkpoint_root
from gondola.sources.storage import open_store

WORD_GAP = "[ \\t-\\r]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    store, path = open_store(folder)
    store.create_dir(path)
    return folder


def words_of(text: Column) -> Column:
    """Words between ASCII white space, as an array; empty for a null text."""
    return F.filter(F.coalesce(F.split(text, WORD_GAP), F.array().cast("array<string>")), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    inner = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, WORD_GAP))).cast("long")


def text_key(text: Column) -> Column:
    """16-byte identity of a text; a null text counts as an empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup the sorted batches of a partition so that no value of ``key`` is cut in two.

    Each table holds one or more complete groups; rows of a group must follow
    each other.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        if held and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if keys[0] != last:
            cut = _start_of_last(keys)
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _start_of_last(keys: pa.Array) -> int:
    """First position of the last group, by binary search over the sorted-together keys."""
    last, low, high = keys[-1], 0, len(keys) - 1
    step = 1
    while high - step > 0 and keys[high - step] == last:
        step *= 2
    low = max(0, high - step)
    while low < high:
        middle = (low + high) // 2
        if keys[middle] == last:
            high = middle
        else:
            low = middle + 1
    return high


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connected components of ``n`` nodes under links a-b, as the smallest node of each."""
    label = np.arange(n)
    while a.size:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            break
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label
