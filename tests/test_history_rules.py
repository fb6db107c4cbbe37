"""Window, island and tie rules of the history analyses, on small made-up tables.

Each case writes the tables as Parquet files, runs the job, and checks the result both
against values worked out by hand and against the reference SQL run on the same files.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from compare import diff_rows, duckdb_rows
from parkwatch import jobs
from parkwatch.operators import reference_sql

T = dt.datetime

ARROW = {
    "captures": pa.schema([("run_id", pa.int64()), ("site", pa.string()),
                           ("captured_at", pa.timestamp("us")), ("landed_at", pa.timestamp("us")),
                           ("parking_body", pa.string()), ("traffic_body", pa.string()),
                           ("page_body", pa.string())]),
    "parking_history": pa.schema([("site", pa.string()), ("retrieved_at", pa.timestamp("us")),
                                  ("car_park", pa.string()), ("occupied", pa.int64()),
                                  ("vacant", pa.int64()), ("total_occupied", pa.int64()),
                                  ("total_vacant", pa.int64())]),
    "traffic_history": pa.schema([("site", pa.string()), ("retrieved_at", pa.timestamp("us")),
                                  ("datestamp", pa.date32()), ("hour", pa.int32()),
                                  ("occupancy", pa.float64()), ("alert_level", pa.string())]),
    "region_fallback": pa.schema([("site", pa.string()), ("region_id", pa.string()),
                                  ("car_park", pa.string())]),
    "car_park_names": pa.schema([("car_park", pa.string()), ("name", pa.string())]),
}


def write_tables(folder, **tables):
    for name, schema in ARROW.items():
        rows = tables.get(name, [])
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)],
                                schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def run(spark, folder, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    _, expected = duckdb_rows(folder, reference_sql(name))
    assert diff_rows(got, expected) == ""
    return sorted(got, key=str)


def p(site, ts, cp, occ, vac):
    return (site, ts, cp, occ, vac, 0, 0)


def test_full_episodes(spark, scratch):
    rows = [
        p("S", T(2024, 1, 1, 8), "A", 100, 0),    # starts full
        p("S", T(2024, 1, 1, 9), "A", 90, 10),    # space: closes the first episode
        p("S", T(2024, 1, 1, 10), "A", 100, 0),
        p("S", T(2024, 1, 1, 10), "A", 99, 1),    # same time: full if any row is full
        p("S", T(2024, 1, 1, 11), "A", 101, -1),
        p("S", T(2024, 1, 1, 11), "A", 101, None),  # null vacant is ignored
        p("S", T(2024, 1, 1, 12), "A", 50, 50),
        p("S", T(2024, 1, 1, 13), "A", 100, 0),   # still full at the end: open episode
        p("S", T(2024, 1, 1, 8), "B", 1, 5),
    ]
    got = run(spark, write_tables(scratch, parking_history=rows), "full_episodes")
    assert got == sorted([
        ("S", "A", T(2024, 1, 1, 8), T(2024, 1, 1, 9), 1),
        ("S", "A", T(2024, 1, 1, 10), T(2024, 1, 1, 12), 2),
        ("S", "A", T(2024, 1, 1, 13), None, 1),
    ], key=str)


def test_rolling_window_excludes_its_start_and_crosses_midnight(spark, scratch):
    rows = [
        p("S", T(2024, 1, 1, 22, 0), "A", 10, 0),
        p("S", T(2024, 1, 1, 23, 30), "A", 20, 0),
        p("S", T(2024, 1, 1, 23, 30), "A", 20, 0),   # exact duplicate counts once
        p("S", T(2024, 1, 2, 0, 0), "A", 30, 0),
        p("S", T(2024, 1, 2, 0, 0), "A", 31, 1),     # equal time, different row
        p("S", T(2024, 1, 2, 1, 30), "A", None, 0),
        p("S", T(2024, 1, 2, 5, 0), "A", None, 0),
    ]
    got = run(spark, write_tables(scratch, parking_history=rows), "rolling_occupancy")
    by_time = {r[2]: (r[3], r[4]) for r in got}
    # 22:00 lies exactly two hours back: outside; 23:30 of the day before: inside
    assert by_time[T(2024, 1, 2, 0, 0)] == ((20 + 30 + 31) / 3, 3)
    assert by_time[T(2024, 1, 2, 1, 30)] == ((30 + 31) / 2, 2)
    assert by_time[T(2024, 1, 1, 23, 30)] == ((10 + 20) / 2, 2)
    assert by_time[T(2024, 1, 2, 5, 0)] == (None, 0)


def test_anomalies_use_population_deviation(spark, scratch):
    # eleven Mondays at 09:00: ten at rate 0.5, one at 0.9 -> z = 3.16
    rows = [p("S", T(2024, 1, 1, 9) + dt.timedelta(days=7 * i), "A", 50, 50) for i in range(10)]
    rows.append(p("S", T(2024, 1, 1, 9) + dt.timedelta(days=70), "A", 90, 10))
    rows.append(p("S", T(2024, 1, 2, 9), "A", 50, 50))   # a group with zero deviation
    got = run(spark, write_tables(scratch, parking_history=rows), "occupancy_anomalies")
    assert len(got) == 1 and got[0][3] == 0.9 and abs(got[0][6] - 3.1623) < 1e-3


def t(site, ts, day, hour, occ, alert):
    return (site, ts, day, hour, occ, alert)


def test_red_streaks_cross_midnight_and_ties(spark, scratch):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    r = T(2024, 2, 28, 8)
    rows = [t("S", r, d1, 22, 0.9, "RED"), t("S", r, d1, 23, 0.9, "RED"),
            t("S", r, d2, 0, 0.9, "RED"), t("S", r, d2, 2, 0.9, "RED"),
            t("S", r, d2, 3, 0.5, "red"),              # lower case is not RED
            t("S", r, d2, 4, 0.9, "RED"), t("S", r, d2, 4, 0.9, "GREEN"),  # tie: greatest text
            t("S", r, d2, 24, 0.9, "RED")]            # hour 24 is outside the current hours
    folder = write_tables(scratch, traffic_history=rows)
    assert run(spark, folder, "red_streaks") == sorted([
        ("S", T(2024, 3, 1, 22), T(2024, 3, 2, 1), 3),
        ("S", T(2024, 3, 2, 2), T(2024, 3, 2, 3), 1),
        ("S", T(2024, 3, 2, 4), T(2024, 3, 2, 5), 1),
    ], key=str)
    run(spark, folder, "latest_forecast")
    run(spark, folder, "forecast_revisions")
    run(spark, folder, "peak_forecast_hour")
    run(spark, folder, "weekly_red_hours")
    run(spark, folder, "alert_level_rollup")


def c(run_id, site, ts, page=None, body="x"):
    return (run_id, site, ts, ts, body, body, page)


def pair(i, n):
    return f'"parking_region_id":"{i}","parking_region_name":"{n}"'


def test_gaps_duplicates_and_label_history(spark, scratch):
    rows = [
        c(1, "S", T(2024, 1, 1, 0, 1), pair("r1", "A - x")),
        c(2, "S", T(2024, 1, 1, 0, 29), pair("r1", "A - x")),        # same slot, same bodies
        c(3, "S", T(2024, 1, 1, 2, 5), pair("r1", "B - y") + pair("r1", "A - z")),
        c(4, "S", T(2024, 1, 1, 2, 35), None, body=None),             # no page: no label
        c(5, "S", T(2024, 1, 1, 2, 40), pair("r1", "A - x"), body=None),  # nulls vs nulls
        c(6, "S", T(2024, 1, 1, 2, 50), pair("r1", "A - x"), body=None),
    ]
    folder = write_tables(scratch, captures=rows)
    gaps = run(spark, folder, "coverage_gaps")
    assert gaps == [("S", T(2024, 1, 1, 10, 30), T(2024, 1, 1, 12, 0), 3)]
    dups = run(spark, folder, "duplicate_runs")
    assert [(d[1], tuple(d[3]), d[4]) for d in dups] == [
        (T(2024, 1, 1, 10, 0), (1, 2), True), (T(2024, 1, 1, 12, 30), (4, 5, 6), False)]
    hist = run(spark, folder, "region_label_history")
    assert [(h[2], h[3], h[4], h[5]) for h in hist] == [
        ("A", T(2024, 1, 1, 0, 1), T(2024, 1, 1, 2, 5), 2),
        ("A", T(2024, 1, 1, 2, 40), None, 2),
        ("B", T(2024, 1, 1, 2, 5), T(2024, 1, 1, 2, 40), 1),
    ]
    run(spark, folder, "region_name_catalog")
    run(spark, folder, "first_region_label")


def test_sequences_continue_across_days(spark, scratch):
    parking = [
        p("S", T(2024, 1, 1, 23, 30), "A", 100, 0),
        p("S", T(2024, 1, 2, 0, 30), "A", 100, 0),    # the episode continues past midnight
        p("S", T(2024, 1, 2, 1, 0), "A", 90, 10),
        p("S", T(2024, 1, 3, 23, 0), "A", 100, 0),
        p("S", T(2024, 1, 5, 8, 0), "A", 100, 0),     # a full day later, still full
    ]
    captures = [
        c(1, "S", T(2024, 1, 1, 10), pair("r1", "A - x")),
        c(2, "S", T(2024, 1, 1, 12), pair("r1", "A - x")),
        c(3, "S", T(2024, 1, 2, 10), pair("r1", "A - x")),   # same letter on the next day
        c(4, "S", T(2024, 1, 2, 12), pair("r1", "B - x")),
        c(5, "S", T(2024, 1, 4, 10), pair("r1", "B - x")),   # a day without mention between
        c(6, "S", T(2024, 1, 4, 11), pair("r1", "A - x")),
    ]
    folder = write_tables(scratch, parking_history=parking, captures=captures)
    assert run(spark, folder, "full_episodes") == sorted([
        ("S", "A", T(2024, 1, 1, 23, 30), T(2024, 1, 2, 1, 0), 2),
        ("S", "A", T(2024, 1, 3, 23, 0), None, 2),
    ], key=str)
    hist = run(spark, folder, "region_label_history")
    assert [(h[2], h[3], h[4], h[5]) for h in hist] == [
        ("A", T(2024, 1, 1, 10), T(2024, 1, 2, 12), 3),
        ("A", T(2024, 1, 4, 11), None, 1),
        ("B", T(2024, 1, 2, 12), T(2024, 1, 4, 11), 2),
    ]


def test_odd_json_bodies_match_sql(spark, scratch):
    import json

    def body(*elements, **top):
        return json.dumps({"totalOccupied": top.get("t", 5), "totalVacant": 1,
                           "occupancy": list(elements)})

    ok = {"timestamp": "2024-01-01T05:00", "occupancy": 0.5, "alertLevel": "RED"}
    traffic = json.dumps({"traffic": {"days": [{"datestamp": "2024-01-01", "hours": [ok]}]}})
    bodies = [
        body({"id": "r1", "occupied": "12", "vacant": 1.5}, t="7"),     # counts of other types
        body({"id": "r1", "occupied": 1, "vacant": 2}) + " trailing",  # text after the body
        body({"id": "r1", "occupied": 1, "vacant": 2}).replace('"', "'"),  # single quotes
        body({"id": None, "occupied": None, "vacant": None}, t=None),
        body(),
    ]
    rows = [(i, "S", T(2024, 1, 1, 1, i), T(2024, 1, 1, 1, i), b, traffic,
             '"parking_region_id":"r1","parking_region_name":"A - x"')
            for i, b in enumerate(bodies)]
    rows.append((99, "S", T(2024, 1, 1, 2), T(2024, 1, 1, 2), bodies[0],
                 json.dumps({"traffic": {"days": [{"datestamp": "2024-01-01", "hours": [
                     dict(ok, timestamp=1704085200)]}]}}), None))
    folder = write_tables(scratch, captures=rows, region_fallback=[("S", "r1", "B")])
    for name in ("ingest_parking", "ingest_traffic", "decode_payloads", "totals_mismatch",
                 "coverage_audit", "run_summary", "rejected_feed_report", "payload_key_drift"):
        run(spark, folder, name)
    parked = {r[0]: r for r in run(spark, folder, "ingest_parking")}
    assert parked[0][4:6] == (12, None) and parked[0][6] == 7
    assert 1 not in parked and 2 not in parked
    assert 99 not in {r[0] for r in run(spark, folder, "ingest_traffic")}
