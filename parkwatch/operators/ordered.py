"""Exact running aggregates over an order, computed in parallel.

A window ordered over a whole table (or over one heavy key) runs in one task. Instead the
rows are split into ordered pieces (range partitions, or days of one key); each piece
computes its local running values, and a small table with one row per piece supplies the
values carried in from the pieces before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PID = "_range_pid"


def range_partitioned(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order_col`` with the partition id as a column,
    checkpointed so ids are stable across later passes."""
    from parkwatch.session import shared_dir

    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, order_col).withColumn(
        PID, F.spark_partition_id()
    ).checkpoint(eager=True)


def chunked_running_sum(df: DataFrame, keys, chunk_col: str, order_cols, value_col: str,
                        out: str) -> DataFrame:
    """Add ``out``: the running (inclusive) sum of ``value_col`` per ``keys`` in
    ``order_cols`` order, computed per (keys, chunk) with a carried-in offset.

    ``chunk_col`` must not decrease along the order (e.g. the day of the ordering time).
    Each window then spans one chunk of one key, so a key holding a large share of the rows
    is spread over as many tasks as it has chunks; the offsets come from a window over the
    per-chunk totals, one row per key and chunk.
    """
    keys, order_cols = list(keys), list(order_cols)
    local_w = Window.partitionBy(*keys, chunk_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0)
    local = df.withColumn("_local_sum", F.sum(value_col).over(local_w))
    totals = df.groupBy(*keys, chunk_col).agg(F.sum(value_col).alias("_chunk_sum"))
    carry_w = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, chunk_col, F.coalesce(
        F.sum("_chunk_sum").over(carry_w), F.lit(0)).alias("_offset"))
    return local.join(offsets, [*keys, chunk_col]).withColumn(
        out, F.col("_offset") + F.col("_local_sum")).drop("_offset", "_local_sum")


def previous_across_chunks(df: DataFrame, keys, chunk_col: str, order_cols,
                           value_col: str, out: str) -> DataFrame:
    """Add ``out``: ``value_col`` of the previous row per ``keys`` in ``order_cols``
    order (NULL for the first), computed per (keys, chunk); the first row of a chunk takes
    the last value of the key's previous chunk."""
    keys, order_cols = list(keys), list(order_cols)
    local_w = Window.partitionBy(*keys, chunk_col).orderBy(*order_cols)
    local = df.withColumns({
        "_prev": F.lag(value_col).over(local_w),
        "_first": F.row_number().over(local_w) == 1,
    })
    last = df.groupBy(*keys, chunk_col).agg(
        F.max(F.struct(*order_cols, F.col(value_col).alias("_v")))["_v"].alias("_last"))
    carry_w = Window.partitionBy(*keys).orderBy(chunk_col)
    carry = last.select(*keys, chunk_col, F.lag("_last").over(carry_w).alias("_carry"))
    j = local.join(carry, [*keys, chunk_col])
    return j.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
                        ).drop("_prev", "_first", "_carry")


def nearest_across_chunks(df: DataFrame, keys, chunk_col: str, order_cols, value_col: str,
                          before: str, after: str) -> DataFrame:
    """Add ``before`` and ``after``: the last non-null ``value_col`` of an earlier row per
    ``keys`` in ``order_cols`` order, and the first of a later row (NULL if there is none).

    Computed per (keys, chunk) like the other functions here; where a chunk has no such
    value, that of the nearest chunk which has one is carried in.
    """
    keys, order_cols = list(keys), list(order_cols)
    value, order = F.col(value_col), F.struct(*order_cols)
    chunk = Window.partitionBy(*keys, chunk_col)
    # Both directions look back over sorted rows: a frame that reaches forward to the end
    # would be evaluated anew for every row.
    back = chunk.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    ahead = chunk.orderBy(*[F.desc(c) for c in order_cols]).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(before, F.last(value, ignorenulls=True).over(back)) \
        .withColumn(after, F.last(value, ignorenulls=True).over(ahead))
    known = F.when(value.isNotNull(), F.struct(order.alias("at"), value.alias("value")))
    ends = df.groupBy(*keys, chunk_col).agg(F.min(known)["value"].alias("_first"), F.max(known)["value"].alias("_last"))
    past = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    future = Window.partitionBy(*keys).orderBy(F.desc(chunk_col)).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, chunk_col, F.last("_last", ignorenulls=True).over(past).alias("_before"),
                          F.last("_first", ignorenulls=True).over(future).alias("_after"))
    return local.join(carried, [*keys, chunk_col]).withColumns({
        before: F.coalesce(before, "_before"), after: F.coalesce(after, "_after")}).drop("_before", "_after")
