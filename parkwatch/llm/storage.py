"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.session import new_work_dir
from parkwatch.llm.words import quoted


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: computed once, its lineage
    cut, readable by every executor, and of known size when Spark plans joins with it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_unique_ids(documents: DataFrame) -> bool:
    """Whether every row has a doc_id of its own."""
    return documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("doc_id is null or n > 1").isEmpty()


def keyed_rows(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents as ``row_id, text, rest``, where ``rest`` packs their other columns.

    Row ids are unique numbers that sort like ``doc_id``, nulls last: doc_id itself if it can
    serve. Otherwise rows of one doc_id come in the order of a hash of their text, and the
    result is stored, as a second run could number equal rows in another order.
    """
    rest = F.struct(*[F.col(quoted(c)) for c in documents.columns if c != text]).alias("rest")
    rows = documents.select(F.col(quoted(text)).cast("string").alias("text"), rest)
    if has_unique_ids(documents):
        return rows.select(F.col("rest.doc_id").cast("long").alias("row_id"), "text", "rest")
    rows = rows.orderBy(F.asc_nulls_last("rest.doc_id"), F.xxhash64("text"))
    return stored(rows.select(F.monotonically_increasing_id().alias("row_id"), "text", "rest"), "rows")


def unpacked(rows: DataFrame, columns: list[str], text: str = "text", more: tuple[str, ...] = ()) -> DataFrame:
    """``keyed_rows`` as documents again: their ``columns``, then ``more`` columns of ``rows``."""
    return rows.select(*[F.col("text").alias(c) if c == text else F.col("rest")[c].alias(c) for c in columns], *more)
