"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000  # labelled documents that a classifier is fitted on


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never learned from: CRC-32 of the id's text mod 4 is 2."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELLED,
                       text: str = "text") -> DataFrame:
    """``doc_id, text, label`` of at most ``max_rows`` labelled documents outside the held-out quarter.

    The rows come in the order of a hash of their id, so the same ones are drawn each time.
    Null labels are left out. The sample is small by its bound, so it is sent to the texts.
    """
    drawn = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))) \
        .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return documents.select("doc_id", F.col(text).alias("text")).join(F.broadcast(drawn), "doc_id")
