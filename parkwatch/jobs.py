"""Named jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` with their declared schemas and returns the job's result
as a DataFrame (nothing is collected). Jobs that write tables put them in a fresh folder
under the session's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they stored, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from parkwatch.operators import audit, feeds, forecast, occupancy, quality, regions, relabel, sampling
from parkwatch.plans import ingest as plans
from parkwatch.session import new_work_dir, shared_dir
from parkwatch.sources import sinks
from parkwatch.sources.schemas import PARKING_COLUMNS, TRAFFIC_COLUMNS, TRAFFIC_HISTORY
from parkwatch.sources.tables import read_parking_history as _scan_parking
from parkwatch.sources.tables import read_table, table_path
from parkwatch.sources.tables import read_traffic_history as _scan_traffic
from parkwatch.streaming import ingest_stream as streams


def _t(spark, d, name):
    return read_table(spark, d, name)


def _labelled(spark, d):
    return feeds.labelled_runs(_t(spark, d, "captures"), _t(spark, d, "region_fallback"))


# ---- ingest -------------------------------------------------------------------------

def ingest_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch ingest; returns one status row per run and feed."""
    out = new_work_dir(spark, "ingest_captures")
    return plans.ingest_captures(
        spark, _t(spark, tables_dir, "captures"), _t(spark, tables_dir, "region_fallback"), out
    )


def ingest_parking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parking history rows (with run_id) built from every accepted parking body."""
    return feeds.ingest_parking(_t(spark, tables_dir, "captures"),
                                _t(spark, tables_dir, "region_fallback"))


def ingest_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast history rows (with run_id) built from every accepted forecast body."""
    return feeds.ingest_traffic(_t(spark, tables_dir, "captures"))


def ingest_captures_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the captures table through the incremental ingest; returns the parking
    history it built."""
    out = new_work_dir(spark, "ingest_stream")
    stream = streams.read_captures_stream(spark, table_path(tables_dir, "captures"))
    streams.ingest_stream(spark, stream, _t(spark, tables_dir, "region_fallback"),
                          os.path.join(out, "tables"), os.path.join(out, "checkpoint"))
    return streams.stream_parking_history(spark, os.path.join(out, "tables"))


# ---- sources and sinks ----------------------------------------------------------------

def read_parking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored parking history, scanned with its declared schema."""
    return _scan_parking(spark, table_path(tables_dir, "parking_history"))


def read_traffic_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored forecast history, scanned with its declared schema."""
    return _scan_traffic(spark, table_path(tables_dir, "traffic_history"))


def append_parking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the parking rows of the captures to a copy of the stored history.

    Returns the table after the append.
    """
    target = os.path.join(new_work_dir(spark, "append_parking"), "parking_history")
    new_rows = feeds.ingest_parking(_t(spark, tables_dir, "captures"),
                                    _t(spark, tables_dir, "region_fallback")).drop("run_id")
    return plans.append_history(spark, _t(spark, tables_dir, "parking_history"), new_rows,
                                target)


def append_traffic_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the forecast rows of the captures to a copy of the stored history.

    Returns the table after the append.
    """
    target = os.path.join(new_work_dir(spark, "append_traffic"), "traffic_history")
    new_rows = feeds.ingest_traffic(_t(spark, tables_dir, "captures")).drop("run_id")
    return plans.append_history(spark, _t(spark, tables_dir, "traffic_history"), new_rows,
                                target)


def export_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the parking history as CSV in the published format; returns the text written."""
    target = os.path.join(new_work_dir(spark, "export_csv"), "parking_history_csv")
    return sinks.export_parking_csv(_t(spark, tables_dir, "parking_history"), target)


def partition_history_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the forecast history partitioned by local retrieval date; returns the stored rows."""
    target = os.path.join(new_work_dir(spark, "partitioned"), "traffic_history")
    plans.seed_partitioned(_t(spark, tables_dir, "traffic_history"), target)
    schema = StructType(list(TRAFFIC_HISTORY.fields) + [StructField("retrieved_date", DateType())])
    return spark.read.schema(schema).parquet(target)


def dedupe_parking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the parking history without rows appended twice; returns what was written."""
    target = os.path.join(new_work_dir(spark, "dedupe_parking"), "parking_history")
    quality.dedupe_history(_t(spark, tables_dir, "parking_history")).write.parquet(target)
    return spark.read.parquet(target).select(*PARKING_COLUMNS)


def dedupe_traffic_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the forecast history without rows appended twice; returns what was written."""
    target = os.path.join(new_work_dir(spark, "dedupe_traffic"), "traffic_history")
    quality.dedupe_history(_t(spark, tables_dir, "traffic_history")).write.parquet(target)
    return spark.read.parquet(target).select(*TRAFFIC_COLUMNS)


def reprocess_date_range(spark: SparkSession, tables_dir: str, first: str = "2024-03-01",
                         last: str = "2024-03-07") -> DataFrame:
    """Rebuilds both histories for local dates first..last from the captures.

    Returns the parking table afterwards.
    """
    work = new_work_dir(spark, "reprocess")
    parking_table = os.path.join(work, "parking_history")
    traffic_table = os.path.join(work, "traffic_history")
    plans.seed_partitioned(_t(spark, tables_dir, "parking_history"), parking_table)
    plans.seed_partitioned(_t(spark, tables_dir, "traffic_history"), traffic_table)
    return plans.reprocess_date_range(
        spark, _t(spark, tables_dir, "captures"), _t(spark, tables_dir, "region_fallback"),
        parking_table, traffic_table, first, last,
    )


def upsert_latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the captures' forecasts into a stored current-forecast table; returns the table."""
    shared_dir(spark)
    table = os.path.join(new_work_dir(spark, "latest_forecast"), "latest_forecast")
    stored = forecast.latest_forecast(_t(spark, tables_dir, "traffic_history")).select(
        *plans.LATEST_COLUMNS)
    sinks.write_partitioned_by_date(stored, table, "datestamp", replace=True)
    source = feeds.ingest_traffic(_t(spark, tables_dir, "captures")).drop("run_id")
    return plans.merge_latest_forecast(spark, table, source)


def repair_unknown_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parking history with letters recovered from the site's other pages for unknown ids;
    returns what was written."""
    work = new_work_dir(spark, "repair_labels")
    runs = _written(relabel.runs_to_repair(_labelled(spark, tables_dir)), os.path.join(work, "runs"))
    return _written(relabel.repaired_labels(runs), os.path.join(work, "parking_history"))


def refresh_fallback_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the stored fallback map by the newest complete page of each site; returns the new map."""
    table = os.path.join(new_work_dir(spark, "region_fallback"), "region_fallback")
    stored = sinks.replace_table(_t(spark, tables_dir, "region_fallback"), table)
    return sinks.replace_table(regions.refreshed_fallback(_t(spark, tables_dir, "captures"), stored), table)


def compact_forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the forecast history as changes with their validity, by forecast day; returns the stored rows."""
    table = os.path.join(new_work_dir(spark, "compact_forecast"), "forecast_changes")
    changes = forecast.compact_forecast(_t(spark, tables_dir, "traffic_history"))
    sinks.write_partitioned_by_date(changes, table, "datestamp")
    return spark.read.schema(changes.schema).parquet(table).select(*changes.columns)


def recover_forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast history with every hour's true time, good hours of rejected feeds included; returns
    what was written."""
    path = os.path.join(new_work_dir(spark, "recover_forecast"), "traffic_history")
    return _written(feeds.recovered_forecasts(_t(spark, tables_dir, "captures")), path)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---- per-run steps --------------------------------------------------------------------

def stamp_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local retrieval time and forecast start date of every capture."""
    return feeds.stamp_runs(_t(spark, tables_dir, "captures"))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body states, totals and array sizes of every capture."""
    return feeds.decode_payloads(_t(spark, tables_dir, "captures"))


def validate_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and rejection reason per capture and feed; rejected bodies are kept in the
    stored table for inspection and replay."""
    path = os.path.join(new_work_dir(spark, "validate_feeds"), "feed_verdicts")
    verdicts = feeds.feed_verdicts(_t(spark, tables_dir, "captures"))
    verdicts.write.parquet(path)
    return spark.read.schema(verdicts.schema).parquet(path).select("run_id", "feed", "accepted", "reason")


def flatten_parking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car-park elements of accepted parking bodies, before labelling."""
    return feeds.flatten_parking(_t(spark, tables_dir, "captures"))


def flatten_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hours of accepted forecast bodies, with their positions."""
    return feeds.flatten_traffic(_t(spark, tables_dir, "captures"))


def extract_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region id/name pairs found in every directions page."""
    return regions.extract_regions(_t(spark, tables_dir, "captures"))


def first_region_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first letter each page gives each region id."""
    return regions.first_region_label(_t(spark, tables_dir, "captures"))


def resolve_region_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted parking run's id-to-letter map and its source."""
    return regions.resolve_region_map(_labelled(spark, tables_dir))


def label_car_parks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The letter given to every flattened car-park element."""
    return feeds.label_car_parks(_t(spark, tables_dir, "captures"),
                                 _t(spark, tables_dir, "region_fallback"))


def unknown_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car-park elements whose region id is missing from their run's map."""
    return regions.unknown_regions(_labelled(spark, tables_dir))


def coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted parking runs whose car-park letters differ from A, B, C, E, F."""
    return audit.coverage_audit(_labelled(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status line per capture: verdicts, rows, map source, unknown ids, coverage."""
    return audit.run_summary(_labelled(spark, tables_dir))


def name_car_parks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parking history rows with the display name of their car park."""
    return occupancy.name_car_parks(_t(spark, tables_dir, "parking_history"),
                                    _t(spark, tables_dir, "car_park_names"))


# ---- capture audits -------------------------------------------------------------------

def rejected_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, rejected feeds and missing bodies per site, local date and feed."""
    return audit.rejected_feed_report(_t(spark, tables_dir, "captures"))


def rejected_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed bodies with their reason, one row per run and rejected feed."""
    return feeds.rejected_bodies(_t(spark, tables_dir, "captures"))


def fallback_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted parking runs per site and day that had to use the fallback map."""
    return audit.fallback_usage(_labelled(spark, tables_dir))


def totals_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published site totals beside the sums of the car-park elements, per run."""
    return audit.totals_mismatch(_t(spark, tables_dir, "captures"))


def duplicate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-hour slots in which a site was captured more than once."""
    return audit.duplicate_runs(_t(spark, tables_dir, "captures"))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of half-hour slots without any capture, per site."""
    return audit.coverage_gaps(_t(spark, tables_dir, "captures"))


def late_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures that reached storage more than an hour after being taken."""
    return audit.late_captures(_t(spark, tables_dir, "captures"))


def feed_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between capture and landing per site and day: extremes and exact percentiles."""
    return audit.feed_latency_profile(_t(spark, tables_dir, "captures"))


def frozen_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a site's parking feed kept repeating one snapshot."""
    return audit.frozen_snapshots(_t(spark, tables_dir, "captures"))


def payload_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON keys in the feeds that the declared schemas do not name."""
    return audit.payload_key_drift(_t(spark, tables_dir, "captures"))


def site_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health line per site from the run status lines."""
    return audit.site_day_summary(audit.run_summary(_labelled(spark, tables_dir)))


def region_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of the letter each region id was given."""
    return regions.region_label_history(_t(spark, tables_dir, "captures"))


def car_park_region_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a car-park letter's region ids changed in a site's pages, and whether the fallback map knows."""
    return regions.car_park_region_changes(_t(spark, tables_dir, "captures"), _t(spark, tables_dir, "region_fallback"))


def region_name_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name the pages gave each region id, with first and last sighting."""
    return regions.region_name_catalog(_t(spark, tables_dir, "captures"))


def unknown_region_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region ids that could not be labelled, per site, with where they are known."""
    captures = _t(spark, tables_dir, "captures")
    fallback = _t(spark, tables_dir, "region_fallback")
    return regions.unknown_region_catalog(feeds.labelled_runs(captures, fallback), captures,
                                          fallback)


def approx_distinct_region_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct region ids reported per site."""
    return sampling.approx_distinct_region_ids(
        feeds.parking_elements(_t(spark, tables_dir, "captures")))


def sample_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible one-in-a-hundred sample of the captures."""
    return sampling.sample_runs(_t(spark, tables_dir, "captures"))


# ---- parking history analyses ---------------------------------------------------------

def busiest_car_parks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean occupied spaces per site and car park, busiest first."""
    return occupancy.busiest_car_parks(_t(spark, tables_dir, "parking_history"))


def busiest_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest car park of each site at each local hour of day."""
    return occupancy.busiest_by_hour(_t(spark, tables_dir, "parking_history"))


def occupancy_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of spaces in use at every parking observation."""
    return occupancy.occupancy_rate(_t(spark, tables_dir, "parking_history"))


def hourly_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical occupancy per car park, weekday and hour."""
    return occupancy.hourly_occupancy_profile(_t(spark, tables_dir, "parking_history"))


def daily_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car park's daily peak occupancy and when it was first reached."""
    return occupancy.daily_peak_occupancy(_t(spark, tables_dir, "parking_history"))


def rolling_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hour trailing mean of occupied spaces at every observation."""
    return occupancy.rolling_occupancy(_t(spark, tables_dir, "parking_history"))


def full_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which a car park was full."""
    return occupancy.full_episodes(_t(spark, tables_dir, "parking_history"))


def capacity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apparent capacity of each car park and how stable it is."""
    return occupancy.capacity_profile(_t(spark, tables_dir, "parking_history"))


def occupancy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean occupied by site, month and car park with subtotals."""
    return occupancy.occupancy_rollup(_t(spark, tables_dir, "parking_history"))


def occupancy_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose occupancy rate is far from usual for their weekday and hour."""
    return occupancy.occupancy_anomalies(_t(spark, tables_dir, "parking_history"))


def approx_occupancy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of occupied spaces per car park."""
    return occupancy.approx_occupancy_quantiles(_t(spark, tables_dir, "parking_history"))


def half_hourly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every car park on an unbroken half-hour grid."""
    return occupancy.half_hourly_occupancy(_t(spark, tables_dir, "parking_history"))


def alternatives_when_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space in a site's other car parks at the moments when one was full."""
    return occupancy.alternatives_when_full(_t(spark, tables_dir, "parking_history"))


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy of every site and week, and its change over the hours observed in both weeks."""
    return occupancy.weekly_trend(occupancy.observed_ratios(_t(spark, tables_dir, "parking_history")))


def site_totals_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published site totals once per site and retrieval time, with the site's rate."""
    return occupancy.site_totals_series(_t(spark, tables_dir, "parking_history"))


def history_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each data-quality check on both histories."""
    return quality.history_quality_report(_t(spark, tables_dir, "parking_history"),
                                          _t(spark, tables_dir, "traffic_history"))


# ---- forecast history analyses --------------------------------------------------------

def red_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RED forecast rows per site and forecast day over every retrieval."""
    return forecast.red_hours(_t(spark, tables_dir, "traffic_history"))


def red_hours_this_week(spark: SparkSession, tables_dir: str,
                        as_of: str = "2024-06-15 12:00:00") -> DataFrame:
    """RED hours per day of the week from as_of, by the forecast current at as_of."""
    return forecast.red_hours_this_week(_t(spark, tables_dir, "traffic_history"), as_of)


def latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current forecast of every site, day and hour, with its number of versions."""
    return forecast.latest_forecast(_t(spark, tables_dir, "traffic_history"))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how far each forecast hour was revised."""
    return forecast.forecast_revisions(_t(spark, tables_dir, "traffic_history"))


def forecast_lead_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of forecasts from the final forecast, by lead time."""
    return forecast.forecast_lead_drift(_t(spark, tables_dir, "traffic_history"))


def forecast_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current forecast ratio of each hour beside the occupancy observed then."""
    return forecast.forecast_vs_observed(
        _t(spark, tables_dir, "traffic_history"),
        occupancy.observed_ratios(_t(spark, tables_dir, "parking_history")),
    )


def forecast_accuracy_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the forecasts against the occupancy later observed, by site and days ahead."""
    return forecast.forecast_accuracy_by_lead(
        _t(spark, tables_dir, "traffic_history"),
        occupancy.observed_ratios(_t(spark, tables_dir, "parking_history")),
    )


def known_a_day_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parking observation beside what was known of it a day earlier."""
    return forecast.known_a_day_before(_t(spark, tables_dir, "traffic_history"),
                                       occupancy.known_rates(_t(spark, tables_dir, "parking_history")))


def notice_before_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether and how long before the forecast had warned of each time a car park filled up."""
    return forecast.notice_before_full(_t(spark, tables_dir, "traffic_history"),
                                       occupancy.full_episodes(_t(spark, tables_dir, "parking_history")))


def peak_forecast_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour of each site and day in the current forecast."""
    return forecast.peak_forecast_hour(_t(spark, tables_dir, "traffic_history"))


def alert_level_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current forecast hours by site and alert level, with all subtotals."""
    return forecast.alert_level_rollup(_t(spark, tables_dir, "traffic_history"))


def red_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of RED hours in each site's current forecast."""
    return forecast.red_streaks(_t(spark, tables_dir, "traffic_history"))


def weekly_red_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current forecast hours and RED hours per site and week."""
    return forecast.weekly_red_hours(_t(spark, tables_dir, "traffic_history"))


def top_busy_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest hours of each site's current forecast."""
    return forecast.top_busy_hours(_t(spark, tables_dir, "traffic_history"))


def alert_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy range under each alert level text."""
    return forecast.alert_consistency(_t(spark, tables_dir, "traffic_history"))


# ---- streaming ------------------------------------------------------------------------

def _stream_setup(spark, tables_dir, name):
    out = new_work_dir(spark, name)
    stream = streams.read_captures_stream(spark, table_path(tables_dir, "captures"))
    return out, stream


def streaming_red_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RED forecast rows per site and day, kept current by a stream over the captures."""
    out, stream = _stream_setup(spark, tables_dir, "stream_red_hours")
    streams.running_red_hours(spark, stream, out, os.path.join(out, "checkpoint"))
    schema = StructType().add("site", "string").add("datestamp", "date").add("red_hours", "long")
    return streams.latest_published(spark, out, "red_hours", ["site", "datestamp"],
                                    ["red_hours"], schema)


def streaming_occupancy_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly occupancy per car park, kept current by a stream over the captures.

    Late captures still update their window.
    """
    out, stream = _stream_setup(spark, tables_dir, "stream_windows")
    streams.running_occupancy_windows(spark, stream, _t(spark, tables_dir, "region_fallback"),
                                      out, os.path.join(out, "checkpoint"))
    schema = (StructType().add("site", "string").add("car_park", "string")
              .add("window_start", "timestamp_ntz").add("rows", "long")
              .add("avg_occupied", "double"))
    return streams.latest_published(spark, out, "occupancy_windows",
                                    ["site", "car_park", "window_start"],
                                    ["rows", "avg_occupied"], schema)


def watermarked_occupancy_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly occupancy windows from a stream that closes windows after a lateness limit.

    The captures are replayed month by month in the order in which they landed, so those
    that landed long after their hour find its window closed.
    """
    out = new_work_dir(spark, "stream_watermarked")
    path, landing = os.path.join(out, "windows"), os.path.join(out, "landing")
    schema = (StructType().add("site", "string").add("car_park", "string")
              .add("window_start", "timestamp_ntz").add("window_end", "timestamp_ntz")
              .add("rows", "long").add("avg_occupied", "double"))
    streams.create_sink(spark, path, schema)
    for month in streams.replay_by_landing(_t(spark, tables_dir, "captures").drop("traffic_body"), landing):
        streams.watermarked_occupancy_windows(
            spark, streams.read_captures_stream(spark, month),
            _t(spark, tables_dir, "region_fallback"), path, os.path.join(out, "checkpoint"))
    return spark.read.schema(schema).parquet(path)


def streaming_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage warnings appended by a stream over the captures."""
    out, stream = _stream_setup(spark, tables_dir, "stream_coverage")
    path = os.path.join(out, "coverage_audit")
    letters = ArrayType(StringType())
    schema = (StructType().add("run_id", "long").add("site", "string").add("retrieved_at", "timestamp_ntz")
              .add("missing", letters).add("extra", letters))
    streams.create_sink(spark, path, schema)
    streams.coverage_warnings(spark, stream, _t(spark, tables_dir, "region_fallback"), path,
                              os.path.join(out, "checkpoint"))
    return spark.read.schema(schema).parquet(path)


def streaming_latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-forecast table merged batch by batch from a stream over the captures."""
    shared_dir(spark)
    out, stream = _stream_setup(spark, tables_dir, "stream_latest")
    table = os.path.join(out, "latest_forecast")
    streams.latest_forecast_table(spark, stream, table, os.path.join(out, "checkpoint"))
    return plans.read_latest(spark, table)


# ---- models ---------------------------------------------------------------------------

def alert_threshold_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy cut points that best separate GREEN, YELLOW and RED."""
    from parkwatch.operators import models
    return models.alert_threshold_model(_t(spark, tables_dir, "traffic_history"))


def daily_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-days grouped into typical daily occupancy shapes (k-means)."""
    from parkwatch.operators import models
    return models.daily_profile_clusters(_t(spark, tables_dir, "parking_history"))


def occupancy_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day hourly occupancy-rate forecasts per car park (gradient-boosted trees)."""
    from parkwatch.operators import models
    return models.occupancy_forecast_model(_t(spark, tables_dir, "parking_history"))
