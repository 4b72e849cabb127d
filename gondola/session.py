"""Session helpers: shared working folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from gondola.sources.storage import open_store, shown_path

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions and converts
# joins whose build side turns out small to broadcast joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> dict[str, str]:
    """Set each recommended SQL setting the session was not given; returns the ones set here."""
    given = {key for key, _ in spark.sql("SET").collect()}
    applied = {k: v for k, v in RECOMMENDED_CONF.items() if k not in given}
    for key, value in applied.items():
        spark.conf.set(key, value)
    return applied


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since it names storage that
    every executor sees.  In local mode, where one machine is the whole
    cluster, a fresh folder is created and set when the setting is missing.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if base:
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir() or base
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="gondola-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint root, unique to this call: a mounted path or a URI."""
    folder = f"{shown_path(checkpoint_root(spark))}/{purpose}-{uuid.uuid4().hex[:12]}"
    store, path = open_store(folder)
    store.create_dir(path)
    return folder
