"""The streaming forms equal their batch forms, across batch splits and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from compare import diff_rows
from parkwatch.operators.forecast import latest_forecast, red_hours
from parkwatch.sources.tables import read_table


def split_by_landing(tables_dir, out_dir, parts):
    """Write the captures as ``parts`` files in landed_at order (one stream batch each)."""
    t = pq.read_table(os.path.join(tables_dir, "captures.parquet")).sort_by("landed_at")
    os.makedirs(out_dir)
    n = t.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(out_dir, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(out_dir, f"part-{i:03d}.parquet"), (1_700_000_000 + i,) * 2)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_captures_stored_as_a_folder_are_streamed(spark, tables_root, scratch):
    """Spark writes large tables as a folder of part files under the table's name."""
    import shutil

    from parkwatch import jobs

    d = os.path.join(tables_root, "sf0.001")
    spark.read.parquet(os.path.join(d, "captures.parquet")).repartition(3).write.parquet(
        os.path.join(scratch, "captures.parquet"))
    shutil.copy(os.path.join(d, "region_fallback.parquet"), scratch)
    assert diff_rows(rows(jobs.ingest_captures_stream(spark, scratch)),
                     rows(jobs.ingest_captures_stream(spark, d))) == ""
    assert diff_rows(rows(jobs.streaming_red_hours(spark, scratch)),
                     rows(jobs.streaming_red_hours(spark, d))) == ""


STREAMED = ["ingest_captures_stream", "streaming_red_hours", "streaming_occupancy_windows", "streaming_coverage_audit",
            "streaming_latest_forecast", "watermarked_occupancy_windows"]


def test_streams_over_an_empty_table_give_empty_results(spark, scratch):
    from parkwatch import jobs
    from test_history_rules import write_tables

    write_tables(scratch)
    for name in STREAMED:
        assert rows(getattr(jobs, name)(spark, scratch)) == [], name
