"""Batch ingest: captures to histories, audits and a status line per run and feed.

The captures are read once. Each run's row is decoded, validated and labelled in place and
reduced to a compact run table (no bodies, except those of rejected feeds) that is written
to the job's folder. That write cuts the lineage: every output is then produced from the
compact table, and a lost executor never forces the bodies to be parsed again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parkwatch.operators import audit, feeds
from parkwatch.functions.clock import ntz_literal
from parkwatch.operators.forecast import current_forecast
from parkwatch.session import new_work_dir, shared_dir
from parkwatch.sources import sinks
from parkwatch.sources.schemas import PARKING_COLUMNS, TRAFFIC_COLUMNS, TRAFFIC_HISTORY

RUNS = "runs"
PARKING = "parking_history"
TRAFFIC = "traffic_history"
COVERAGE = "coverage_audit"
UNKNOWN = "unknown_regions"
REJECTED = "rejected_feeds"
STATUS = "run_status"
INGEST_ID = "ingest_id"
LOCAL_OFFSET = dt.timedelta(hours=10)  # local time is UTC+10 all year


def compact_runs(captures: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per-run results of the whole ingest, without the (large) accepted bodies."""
    d = audit.with_coverage(feeds.labelled_runs(captures, fallback))
    return d.select(
        "run_id", "site", "captured_at", "retrieved_at",
        "parking_accepted", "parking_reason", "traffic_accepted", "traffic_reason",
        "map_source", "total_occupied", "total_vacant", "elements", "missing", "extra",
        "mismatch",
        F.when(F.col("traffic_accepted"), feeds.traffic_rows_array(F.col("t.traffic.days")))
        .alias("forecast"),
        F.when(~F.col("parking_accepted"), F.col("parking_body")).alias("bad_parking_body"),
        F.when(~F.col("traffic_accepted"), F.col("traffic_body")).alias("bad_traffic_body"),
    )


def parking_rows(runs: DataFrame) -> DataFrame:
    d = runs.filter("parking_accepted").select(
        "run_id", "site", "retrieved_at", "total_occupied", "total_vacant", F.inline("elements")
    )
    return d.select("run_id", *PARKING_COLUMNS)


def traffic_rows(runs: DataFrame) -> DataFrame:
    d = runs.filter("traffic_accepted").select(
        "run_id", "site", "retrieved_at", F.inline("forecast")
    )
    return d.select("run_id", *TRAFFIC_COLUMNS)


def status_rows(runs: DataFrame) -> DataFrame:
    """Two rows per run, one per feed: accepted, rows produced, reason, map source."""
    p_rows = F.when(F.col("parking_accepted"), F.size("elements")).otherwise(0)
    t_rows = F.when(F.col("traffic_accepted"), F.size("forecast")).otherwise(0)
    return runs.select(
        "run_id", "site",
        F.inline(F.array(
            F.struct(F.lit("parking").alias("feed"), F.col("parking_accepted").alias("accepted"),
                     p_rows.cast("bigint").alias("rows"), F.col("parking_reason").alias("reason"),
                     F.col("map_source").alias("map_source")),
            F.struct(F.lit("traffic").alias("feed"), F.col("traffic_accepted").alias("accepted"),
                     t_rows.cast("bigint").alias("rows"), F.col("traffic_reason").alias("reason"),
                     F.lit(None).cast("string").alias("map_source")),
        )),
    )


def ingest_captures(spark: SparkSession, captures: DataFrame, fallback: DataFrame,
                    out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run the whole ingest over ``captures`` and write every output under ``out_dir``.

    Appends to ``parking_history`` and ``traffic_history`` (created when new). The compact
    run table, coverage audit, unknown-region report, rejected bodies with their reason and
    status table of this ingest go to new ``ingest_id=<id>`` folders of their tables, so
    earlier ingests' outputs are never replaced. Returns the status rows: one per run and
    feed.
    """
    tag = f"{INGEST_ID}={uuid.uuid4().hex}"

    def own(table):
        return os.path.join(out_dir, table, tag)

    compact_runs(captures, fallback).write.parquet(own(RUNS))
    runs = spark.read.parquet(own(RUNS))

    sinks.append_rows(parking_rows(runs).drop("run_id"), os.path.join(out_dir, PARKING), fmt)
    sinks.append_rows(traffic_rows(runs).drop("run_id"), os.path.join(out_dir, TRAFFIC), fmt)
    runs.filter(F.col("mismatch")).select(
        "run_id", "site", "retrieved_at", "missing", "extra"
    ).write.parquet(own(COVERAGE))
    runs.filter("parking_accepted").select(
        "run_id", "site", "retrieved_at", "map_source", F.inline("elements")
    ).filter(F.col("car_park") == "?").select(
        "run_id", "pos", "site", "retrieved_at", "region_id", "map_source"
    ).write.parquet(own(UNKNOWN))
    rejected = runs.select(
        "run_id", "site", "captured_at",
        F.inline(F.array(
            F.struct(F.lit("parking").alias("feed"), F.col("parking_reason").alias("reason"),
                     F.col("bad_parking_body").alias("body")),
            F.struct(F.lit("traffic").alias("feed"), F.col("traffic_reason").alias("reason"),
                     F.col("bad_traffic_body").alias("body")),
        )),
    ).filter(F.col("reason").isNotNull())
    rejected.write.parquet(own(REJECTED))
    status_rows(runs).write.parquet(own(STATUS))
    return spark.read.parquet(own(STATUS))


def append_history(spark: SparkSession, existing: DataFrame, new_rows: DataFrame,
                   target: str, fmt: str = "parquet") -> DataFrame:
    """Seed ``target`` with ``existing`` rows when it does not exist yet, append
    ``new_rows`` and return the table as stored afterwards."""
    columns = existing.columns
    if not exists(spark, target):
        sinks.append_rows(existing, target, fmt)
    sinks.append_rows(new_rows.select(*columns), target, fmt)
    reader = spark.read.schema(existing.schema)
    if fmt == "csv":
        return reader.options(**sinks.CSV_READ).csv(target)
    return reader.parquet(target)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _dates(first: str, last: str):
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def replace_date_range(spark: SparkSession, table: str, new_rows: DataFrame, first: str,
                       last: str, date_col: str = "retrieved_date") -> None:
    """Replace the partitions of dates ``first``..``last`` of a date-partitioned table with
    ``new_rows`` (which must hold only dates in that range). Dates in the range with stored
    rows but no new row become empty; dates outside it are untouched."""
    rows_path = new_work_dir(spark, "new-rows")
    new_rows.write.parquet(rows_path)  # computed once: written to the table, and asked for its dates
    new_rows = spark.read.schema(new_rows.schema).parquet(rows_path)
    sinks.write_partitioned_by_date(new_rows, table, date_col, replace=True)
    stored = spark.read.schema(new_rows.schema).parquet(table)
    in_range = F.col(date_col).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    # both sides are bounded by the number of dates in the range
    stored_dates = {r[0] for r in stored.filter(in_range).select(date_col).distinct().collect()}
    new_dates = {r[0] for r in new_rows.select(date_col).distinct().collect()}
    sinks.clear_partitions(new_rows, table, date_col, sorted(stored_dates - new_dates))


def captured_between(captures: DataFrame, first: str, last: str) -> DataFrame:
    """Captures of the local dates ``first``..``last``, by plain bounds that reach the scan."""
    lo = dt.datetime.fromisoformat(first) - LOCAL_OFFSET
    hi = dt.datetime.fromisoformat(last) + dt.timedelta(days=1) - LOCAL_OFFSET
    return captures.filter((F.col("captured_at") >= ntz_literal(lo)) & (F.col("captured_at") < ntz_literal(hi)))


def reprocess_date_range(spark: SparkSession, captures: DataFrame, fallback: DataFrame,
                         parking_table: str, traffic_table: str, first: str,
                         last: str) -> DataFrame:
    """Rebuild both date-partitioned histories for local dates ``first``..``last`` from the
    captures of those dates; other dates stay as stored. Rerunning gives the same tables.
    Returns the parking table afterwards (without the partition column)."""
    captures = captured_between(captures, first, last)
    day = F.to_date("retrieved_at")
    new_parking = feeds.ingest_parking(captures, fallback).drop("run_id").withColumn("retrieved_date", day)
    new_traffic = feeds.ingest_traffic(captures).drop("run_id").withColumn("retrieved_date", day)
    replace_date_range(spark, parking_table, new_parking, first, last)
    replace_date_range(spark, traffic_table, new_traffic, first, last)
    return spark.read.schema(new_parking.schema).parquet(parking_table).select(*PARKING_COLUMNS)


def seed_partitioned(history: DataFrame, table: str) -> None:
    """Store a history as a table partitioned by local retrieval date."""
    sinks.write_partitioned_by_date(
        history.withColumn("retrieved_date", F.to_date("retrieved_at")), table, replace=True
    )


LATEST_COLUMNS = ["site", "datestamp", "hour", "retrieved_at", "occupancy", "alert_level"]


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """A stored latest-forecast table in its declared schema; it may hold no file yet."""
    fields = {f.name: f for f in TRAFFIC_HISTORY.fields}
    return spark.read.schema(StructType([fields[c] for c in LATEST_COLUMNS])).parquet(table) \
        .select(*LATEST_COLUMNS)


def replace_by_key(spark: SparkSession, table: str, changed: DataFrame, keys: list[str], date_col: str) -> None:
    """Put the ``changed`` rows in the place of the stored rows with the same ``keys``.

    The table is partitioned by ``date_col``, a function of the keys; only the dates that
    ``changed`` touches are read and rewritten. The table is created if need be.
    """
    shared_dir(spark)
    changed = changed.checkpoint(eager=True)
    if exists(spark, table):
        dates = [r[0] for r in changed.select(date_col).distinct().collect()]  # bounded by the calendar
        touched = F.col(date_col).isin([d for d in dates if d is not None])
        if None in dates:
            touched = touched | F.col(date_col).isNull()
        old = spark.read.schema(changed.schema).parquet(table).where(touched).alias("old")
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
        # the checkpoint cuts the lineage to the stored files before their partitions are overwritten
        changed = old.join(changed.alias("new"), same, "left_anti").select("old.*").unionByName(changed).checkpoint(eager=True)
    sinks.write_partitioned_by_date(changed, table, date_col, replace=True)


def merge_latest_forecast(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Merge forecast rows into a stored latest-forecast table (partitioned by datestamp).

    Per (site, datestamp, hour) the stored row is replaced only by a version retrieved
    later (ties as in ``latest_forecast``); new keys are inserted, others stay. Only the
    datestamp partitions the source touches are read and rewritten. Rerunning changes
    nothing. The table is created if need be.
    """
    shared_dir(spark)
    src = current_forecast(source).select(*LATEST_COLUMNS).checkpoint(eager=True)
    if not exists(spark, table):
        sinks.write_partitioned_by_date(src, table, "datestamp", replace=True)
        return read_latest(spark, table)
    dates = [r[0] for r in src.select("datestamp").distinct().collect()]  # bounded by the calendar
    old = read_latest(spark, table).filter(F.col("datestamp").isin(dates))
    # the checkpoint cuts the lineage to the stored files before their partitions are overwritten
    merged = current_forecast(old.unionByName(src)).select(*LATEST_COLUMNS).checkpoint(eager=True)
    sinks.write_partitioned_by_date(merged, table, "datestamp", replace=True)
    return read_latest(spark, table)
