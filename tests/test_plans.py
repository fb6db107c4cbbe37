"""Shape of the physical plans: the properties the jobs rely on to scale.

Checked on the static plan (adaptive execution off), with the operators applied to the
tables as read, so a change that adds a shuffle or defeats pruning shows up here.
"""

import os
import re

import pytest

from parkwatch.operators import feeds, forecast, occupancy
from parkwatch.sources.tables import read_table


@pytest.fixture()
def static_plans(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", old)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def shuffles(text):
    return re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)[^\n]*", text)


def test_ingest_has_no_shuffle_on_the_capture_side(spark, tables_root, static_plans):
    d = os.path.join(tables_root, "sf0.01")
    captures, fb = read_table(spark, d, "captures"), read_table(spark, d, "region_fallback")
    text = plan(feeds.ingest_parking(captures, fb))
    # the only shuffle groups the small fallback table by site; it is then broadcast
    assert [s for s in shuffles(text)] == ["hashpartitioning"]
    assert "hashpartitioning(site" in text and "BroadcastExchange" in text
    assert "SortMergeJoin" not in text and "BatchEvalPython" not in text
    text = plan(feeds.ingest_traffic(captures))
    assert shuffles(text) == []
    read = re.findall(r"ReadSchema: (struct<[^\n]*)", text)[0]
    assert "page_body" not in read and "parking_body" not in read


def test_forecast_versions_share_one_shuffle(spark, tables_root, static_plans):
    traffic = read_table(spark, os.path.join(tables_root, "sf0.01"), "traffic_history")
    assert len(shuffles(plan(forecast.latest_forecast(traffic)))) == 1
    assert len(shuffles(plan(forecast.forecast_revisions(traffic)))) == 1


def test_current_forecast_is_combined_before_the_shuffle(spark, tables_root, static_plans):
    traffic = read_table(spark, os.path.join(tables_root, "sf0.01"), "traffic_history")
    for job in (forecast.alert_level_rollup, forecast.weekly_red_hours, forecast.red_streaks,
                forecast.top_busy_hours, forecast.peak_forecast_hour):
        text = plan(job(traffic))
        first = text[text.rindex("Exchange"):]  # the lowest exchange reads the scan's side
        assert "partial_max" in first, job.__name__


def test_dedupe_and_group_share_one_shuffle(spark, tables_root, static_plans):
    parking = read_table(spark, os.path.join(tables_root, "sf0.01"), "parking_history")
    # duplicates go by the whole row, so that no weekday and hour of a busy site is one task
    text = plan(occupancy.hourly_occupancy_profile(parking))
    assert len(shuffles(text)) == 2 and "partial_avg" in text
    assert len(shuffles(plan(occupancy.rolling_occupancy(parking)))) == 1


def test_filters_and_columns_reach_the_scan(spark, tables_root, static_plans):
    traffic = read_table(spark, os.path.join(tables_root, "sf0.01"), "traffic_history")
    text = formatted(forecast.red_hours_this_week(traffic, "2024-06-15 12:00:00"))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", text)[0]
    assert "LessThanOrEqual(retrieved_at" in pushed
    assert "GreaterThanOrEqual(datestamp" in pushed and "LessThanOrEqual(hour,23)" in pushed
    read = re.findall(r"ReadSchema: (struct<[^\n]*)", text)[0]
    assert "occupancy" not in read


def test_sequence_windows_are_split_by_day(spark, tables_root, static_plans):
    parking = read_table(spark, os.path.join(tables_root, "sf0.01"), "parking_history")
    text = plan(occupancy.full_episodes(parking))
    keys = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\]", text)
    # the running count over observations is partitioned by car park and day; the only
    # window by car park alone runs over the per-day totals
    assert any(re.search(r"car_park#\d+, day#", k) for k in keys)
    assert len(shuffles(text)) <= 4


def test_forecast_errors_shuffle_the_forecasts_once(spark, tables_root, static_plans):
    d = os.path.join(tables_root, "sf0.01")
    observed = occupancy.observed_ratios(read_table(spark, d, "parking_history"))
    text = plan(forecast.forecast_accuracy_by_lead(read_table(spark, d, "traffic_history"), observed))
    versions = [s for s in re.findall(r"Exchange (hashpartitioning\([^\n]*)", text) if "datestamp" in s]
    assert len([s for s in versions if "REPARTITION_BY_COL" in s]) == 1
    assert "Scan parquet" in text and text.count("ReadSchema") == 2
    # no hash table of all versions: they are sorted once, for the choice of versions and the join
    assert not re.search(r"HashAggregate\(keys=\[site#\d+, datestamp#\d+, hour#\d+, retrieved_at#\d+", text)
    assert len(re.findall(r"Sort \[site#\d+ [^\n]*hour#\d+ ASC[^\n]*retrieved_at", text)) == 1


def test_compacted_forecasts_take_one_shuffle(spark, tables_root, static_plans):
    traffic = read_table(spark, os.path.join(tables_root, "sf0.01"), "traffic_history")
    assert len(shuffles(plan(forecast.compact_forecast(traffic)))) == 1
