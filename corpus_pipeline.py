"""From raw documents to a training corpus, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept;
``tables_dir`` also holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwatch.llm import decontaminate, mixing, near_copies, quality, repeated_text
from parkwatch.llm.queries import table
from parkwatch.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, table(spark, tables_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return near_copies.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds word for word."""
    return repeated_text.drop_repeats(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def weigh_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds ``rate``, the passes over each document that bring the languages to their shares."""
    return mixing.add_rates(docs, table(spark, tables_dir, "labels"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("language mix", weigh_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each result is written to the shared folder and reread."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
