"""Standing jobs over the corpus tables; each is a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm.adaptive_rules import apply_adaptive_rules
from gondola.llm.capture_index import archive_and_read_back
from gondola.llm.common import read_table, shared_folder, word_count
from gondola.llm.hash_forest import nearest_neighbours
from gondola.llm.length_buckets import pack_by_length
from gondola.llm.license_scan import scan_licenses
from gondola.llm.line_runs import remove_repeated_runs
from gondola.llm.page_wrappers import extract_articles
from gondola.llm.secret_tagger import report_secrets
from gondola.llm.signature_search import search_documents
from gondola.llm.similar_texts import similar_classes
from gondola.llm.source_mixing import mix_to_targets
from gondola.llm.weak_labels import score_quality

# Shares of the corpus by tokens; clean documents are never thinned out and toxic ones all go.
DOMAIN_TARGETS = {"clean": 0.99, "poor": 0.01, "toxic": 0.0}


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether to keep it."""
    return score_quality(read_table(spark, tables_dir, "documents")).select("doc_id", "quality_score", "keep")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages, then read every record back through the capture index."""
    pages = read_table(spark, tables_dir, "pages")
    return archive_and_read_back(pages, shared_folder(spark, "archive")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def adaptive_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document and the verdict by its language's and source's own limits."""
    return apply_adaptive_rules(read_table(spark, tables_dir, "documents"))


def domain_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain of each labelled document: toxic, else poor, else clean."""
    return read_table(spark, tables_dir, "labels").select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(
        F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean").alias("domain"))


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling rate of every document for the target shares of the domains."""
    mixed = mix_to_targets(read_table(spark, tables_dir, "documents"), domain_labels(spark, tables_dir), DOMAIN_TARGETS,
                           whole=("clean",))
    return mixed.select("doc_id", "n_tokens", "posteriors", "rate", "copies")


def padded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into padded batches, with words as tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_by_length(docs.select("doc_id", word_count(F.col("text")).alias("n_tokens")))


def texts_without_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_repeated_runs(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return similar_classes(read_table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_articles(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return report_secrets(read_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
