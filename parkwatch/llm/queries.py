"""The text operators with their production settings, over whole tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwatch.llm import (centroids, decontaminate, host_rules, line_dedup, mixing, near_copies, phrases, quality,
                           repeated_text, token_counts, toxicity, url_rules)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage."""
    return repeated_text.repeat_report(table(spark, tables_dir, "documents"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document."""
    return near_copies.near_copy_groups(table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in each document."""
    return decontaminate.contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of each document."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), keep=["doc_id"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of each document."""
    return toxicity.judge_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document, its own verdict and that of its host."""
    return host_rules.judge_documents(table(spark, tables_dir, "documents"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to pass over each document so that the languages meet their shares."""
    return mixing.language_rates(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of each document."""
    return quality.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines removed from each document because many documents have them."""
    return line_dedup.line_report(table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, and its distance to the centroid."""
    return centroids.cluster_report(table(spark, tables_dir, "embeddings"))
