"""Appending, CSV export round trip, date partitions, reprocessing and merging."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import diff_rows
from fixtures import ALL_FIVE, capture, captures_df, fallback_df, parking
from parkwatch.operators import feeds
from parkwatch.operators.forecast import latest_forecast
from parkwatch.plans import ingest as plans
from parkwatch.sources.schemas import PARKING_COLUMNS, PARKING_HISTORY
from parkwatch.sources.tables import read_parking_history, read_table


def test_append_twice_keeps_both_copies_and_header_on_empty(spark, scratch):
    cap = captures_df(spark, [capture(1, parking(ALL_FIVE))])
    rows = feeds.ingest_parking(cap, fallback_df(spark)).drop("run_id")
    empty = spark.createDataFrame([], PARKING_HISTORY)
    target = os.path.join(scratch, "parking_csv")
    stored = plans.append_history(spark, empty, empty, target, fmt="csv")
    assert stored.count() == 0
    headers = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert headers, "a new text table gets a header file even with no rows"
    with open(os.path.join(target, headers[0])) as fh:
        assert fh.readline().strip() == ",".join(PARKING_COLUMNS)
    plans.append_history(spark, empty, rows, target, fmt="csv")
    stored = plans.append_history(spark, empty, rows, target, fmt="csv")
    assert stored.count() == 10
    assert stored.dropDuplicates().count() == 5


def test_partition_rerun_replaces_only_its_dates(spark, tables_root, scratch):
    hist = read_table(spark, os.path.join(tables_root, "sf0.01"), "traffic_history")
    table = os.path.join(scratch, "traffic")
    plans.seed_partitioned(hist, table)
    one_day = hist.filter(F.to_date("retrieved_at") == F.lit("2024-03-01").cast("date"))
    plans.seed_partitioned(one_day.limit(3), table)
    stored = spark.read.parquet(table)
    assert stored.filter("retrieved_date = DATE'2024-03-01'").count() == min(3, one_day.count())
    assert stored.filter("retrieved_date <> DATE'2024-03-01'").count() == hist.filter(
        F.to_date("retrieved_at") != F.lit("2024-03-01").cast("date")).count()


def test_reprocess_date_range_is_idempotent(spark, tables_root, scratch):
    d = os.path.join(tables_root, "sf0.01")
    captures, fb = read_table(spark, d, "captures"), read_table(spark, d, "region_fallback")
    hist = read_table(spark, d, "parking_history")
    ptable, ttable = os.path.join(scratch, "p"), os.path.join(scratch, "t")
    plans.seed_partitioned(hist, ptable)
    plans.seed_partitioned(read_table(spark, d, "traffic_history"), ttable)
    first, last = "2024-01-01", "2024-12-31"
    out1 = [tuple(r) for r in plans.reprocess_date_range(
        spark, captures, fb, ptable, ttable, first, last).collect()]
    out2 = [tuple(r) for r in plans.reprocess_date_range(
        spark, captures, fb, ptable, ttable, first, last).collect()]
    assert diff_rows(out1, out2) == ""
    inside = feeds.ingest_parking(captures, fb).drop("run_id").filter(
        F.to_date("retrieved_at").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    outside = hist.filter(~F.to_date("retrieved_at").between(
        F.lit(first).cast("date"), F.lit(last).cast("date")))
    expected = [tuple(r) for r in inside.unionByName(outside).collect()]
    assert diff_rows(out1, expected) == ""


def test_ingest_captures_writes_every_output(spark, tables_root, scratch):
    d = os.path.join(tables_root, "odd")
    captures, fb = read_table(spark, d, "captures"), read_table(spark, d, "region_fallback")
    status = plans.ingest_captures(spark, captures, fb, scratch)
    assert status.count() == 2 * captures.count()
    assert status.groupBy("run_id").count().filter("count <> 2").count() == 0
    bad = status.filter(~F.col("accepted"))
    assert bad.filter(F.col("reason").isNull() | (F.col("rows") != 0)).count() == 0
    assert status.filter(F.col("accepted") & F.col("reason").isNotNull()).count() == 0
    assert status.filter((F.col("feed") == "traffic") & F.col("map_source").isNotNull()).count() == 0
    assert status.filter((F.col("feed") == "parking") & F.col("accepted")
                         & ~F.col("map_source").isin("page", "fallback")).count() == 0

    def stored(name):
        df = spark.read.parquet(os.path.join(scratch, name))
        return [tuple(r) for r in df.drop(plans.INGEST_ID).collect()]

    parking = feeds.ingest_parking(captures, fb)
    assert diff_rows(stored(plans.PARKING),
                     [tuple(r) for r in parking.drop("run_id").collect()]) == ""
    assert diff_rows(stored(plans.TRAFFIC),
                     [tuple(r) for r in feeds.ingest_traffic(captures).drop("run_id").collect()]) == ""
    per_run = {r.run_id: r.rows for r in status.filter("feed = 'parking'").collect()}
    counted = {r.run_id: r["count"] for r in parking.groupBy("run_id").count().collect()}
    assert all(per_run[k] == v for k, v in counted.items())
    assert sum(per_run.values()) == parking.count()
    from parkwatch.operators import audit, regions
    labelled = feeds.labelled_runs(captures, fb)
    assert diff_rows(stored(plans.COVERAGE),
                     [tuple(r) for r in audit.coverage_audit(labelled).collect()]) == ""
    assert diff_rows(stored(plans.UNKNOWN),
                     [tuple(r) for r in regions.unknown_regions(labelled).collect()]) == ""
    rejected = spark.read.parquet(os.path.join(scratch, plans.REJECTED))
    assert rejected.count() == bad.count()
    # a second ingest into the same folder appends and keeps the first one's outputs
    plans.ingest_captures(spark, captures, fb, scratch)
    assert spark.read.parquet(os.path.join(scratch, plans.STATUS)).count() == 2 * status.count()
    assert spark.read.parquet(os.path.join(scratch, plans.PARKING)).count() == 2 * parking.count()


def test_unreadable_values_become_null(spark, scratch):
    path = os.path.join(scratch, "p")
    # made-up rows whose counts were stored as text, some of it not a number
    spark.createDataFrame(
        [("S1", "2024-01-01 10:00:00", "A", "12", "x", "1", None)],
        "site string, retrieved_at string, car_park string, occupied string, vacant string, "
        "total_occupied string, total_vacant string").write.parquet(path)
    df = read_parking_history(spark, path)
    assert df.schema == PARKING_HISTORY
    import datetime as dt
    assert [tuple(r) for r in df.collect()] == [
        ("S1", dt.datetime(2024, 1, 1, 10), "A", 12, None, 1, None)]
    csv = os.path.join(scratch, "c")
    os.makedirs(csv)
    with open(os.path.join(csv, "part.csv"), "w") as fh:
        fh.write(",".join(PARKING_COLUMNS) + "\n")
        fh.write("S1,2024-01-01 10:00:00,A,12,x,1,\n")
    got = read_parking_history(spark, csv, fmt="csv").collect()
    assert [tuple(r) for r in got] == [("S1", dt.datetime(2024, 1, 1, 10), "A", 12, None, 1, None)]


def test_reprocess_reads_only_the_captures_of_its_dates(spark, tables_root):
    captures = read_table(spark, os.path.join(tables_root, "sf0.01"), "captures")
    some = plans.captured_between(captures, "2024-03-04", "2024-05-20")
    text = spark._jvm.PythonSQLUtils.explainString(some._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(captured_at" in text and "LessThan(captured_at" in text
    day = F.to_date(F.col("captured_at") + F.expr("interval 10 hours"))
    assert some.count() == captures.filter(day.between("2024-03-04", "2024-05-20")).count() > 0
