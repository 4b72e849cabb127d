"""Training corpus from raw documents: filter, remove repeats, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm import jobs
from gondola.llm.common import read_table, shared_folder, text_key, word_count
from gondola.llm.length_buckets import pack_by_length
from gondola.llm.line_runs import remove_repeated_runs
from gondola.llm.similar_texts import similar_classes
from gondola.llm.source_mixing import mix_to_targets
from gondola.llm.weak_labels import score_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return score_quality(docs).where("keep").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of earlier documents; documents of which nothing is left go."""
    left = remove_repeated_runs(docs).where("lines_removed = 0 or text <> ''")
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every class of near duplicates.

    Documents are told apart by doc_id and text, so different texts stay even
    if they share a doc_id or have none.
    """
    identity = F.struct(F.col("doc_id").isNull(), "doc_id", text_key(F.col("text")))
    kept = similar_classes(docs.select(identity.alias("doc_id"), "text")).where("doc_id = class_id").select(
        F.col("doc_id").alias("_kept")).distinct()
    named = docs.withColumn("_identity", identity)
    return named.join(kept, F.col("_identity") == F.col("_kept"), "left_semi").dropDuplicates(["_identity"]).drop("_identity")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fewer documents of domains above their target share; clean documents all stay, none is repeated."""
    mixed = mix_to_targets(docs, jobs.domain_labels(spark, sf_dir), jobs.DOMAIN_TARGETS, whole=("clean",), max_rate=1.0)
    return mixed.where("copies > 0").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Padded batches of all remaining documents, with words as tokens."""
    return pack_by_length(docs.select("doc_id", word_count(F.col("text")).alias("n_tokens")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_domains),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
