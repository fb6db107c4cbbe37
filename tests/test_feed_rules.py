"""Edge cases of decoding, validation, labelling and flattening, on hand-built captures."""

import datetime as dt
import json

import pytest

from fixtures import (ALL_FIVE, FULL_PAGE, GOOD_TRAFFIC, capture, captures_df, day, element,
                      fallback_df, hour, page, parking, traffic)
from parkwatch.operators import audit, feeds, regions


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_one_run_end_to_end(spark):
    cap = captures_df(spark, [capture(
        1,
        parking([element("id-a", 120, 80), element("id-b", 200, 50)]),
        traffic([day("2024-01-02", [hour("2024-01-02T09:00:00+11:00", 0.41234567),
                                    hour("2024-01-02T13:00:00+11:00", 1.08, "RED")])]),
        page([("id-a", "A - North")]),
    )])
    fb = fallback_df(spark)
    got = rows_of(feeds.ingest_parking(cap, fb), "retrieved_at", "car_park", "occupied",
                  "vacant", "total_occupied", "total_vacant")
    t = dt.datetime(2024, 1, 2, 0, 30, 5)
    assert got == sorted([(t, "A", 120, 80, 500, 300), (t, "?", 200, 50, 500, 300)])
    got = rows_of(feeds.ingest_traffic(cap), "retrieved_at", "datestamp", "hour", "occupancy",
                  "alert_level")
    assert got == [(t, dt.date(2024, 1, 2), 9, 0.412346, "GREEN"),
                   (t, dt.date(2024, 1, 2), 13, 1.08, "RED")]
    cov = audit.coverage_audit(feeds.labelled_runs(cap, fb)).collect()
    assert [(r.missing, r.extra) for r in cov] == [(["B", "C", "E", "F"], ["?"])]


def test_fixed_offset_and_truncation(spark):
    cap = captures_df(spark, [
        capture(1, captured_at=dt.datetime(2024, 1, 1, 13, 30, 0)),
        capture(2, captured_at=dt.datetime(2024, 1, 1, 14, 30, 5, 900000)),
        capture(3, captured_at=dt.datetime(2024, 12, 31, 23, 59, 59, 999999)),
    ])
    got = rows_of(feeds.stamp_runs(cap), "run_id", "retrieved_at", "start_date")
    assert got == [
        (1, dt.datetime(2024, 1, 1, 23, 30, 0), dt.date(2024, 1, 1)),
        (2, dt.datetime(2024, 1, 2, 0, 30, 5), dt.date(2024, 1, 2)),
        (3, dt.datetime(2025, 1, 1, 9, 59, 59), dt.date(2025, 1, 1)),
    ]


def test_first_pair_wins_and_literal_matching(spark):
    body = page([("id-a", "A - x"), ("id-a", "B - y"), ("id-g", "G - x")])
    # a space after a colon and escaped quotes must not match
    body += '"parking_region_id": "id-s","parking_region_name":"C - z"'
    body += '\\"parking_region_id\\":\\"id-q\\",\\"parking_region_name\\":\\"C - q\\"'
    cap = captures_df(spark, [capture(1, parking([]), page_body=body)])
    assert rows_of(regions.extract_regions(cap), "pos", "region_id", "letter") == [
        (0, "id-a", "A"), (1, "id-a", "B")]
    assert rows_of(regions.first_region_label(cap), "region_id", "letter") == [("id-a", "A")]


@pytest.mark.parametrize("page_body", [None, "<html>no pairs</html>"])
def test_fallback_is_used_whole_when_page_has_no_pair(spark, page_body):
    cap = captures_df(spark, [capture(1, parking(ALL_FIVE), page_body=page_body)])
    fb = fallback_df(spark)
    m = regions.resolve_region_map(feeds.labelled_runs(cap, fb))
    assert rows_of(m, "region_id", "letter", "source") == [
        ("id-a", "A", "fallback"), ("id-b", "B", "fallback"), ("id-c", "C", "fallback"),
        ("id-e", "E", "fallback"), ("id-f", "F", "fallback")]
    assert rows_of(feeds.ingest_parking(cap, fb), "car_park") == [
        ("A",), ("B",), ("C",), ("E",), ("F",)]


def test_page_map_is_not_topped_up_and_d_is_kept(spark):
    cap = captures_df(spark, [capture(
        1, parking([element("id-a", 1, 1), element("id-b", 2, 2), element(None, 3, 3)]),
        page_body=page([("id-a", "A - x"), ("id-b", "D - Private")]))])
    fb = fallback_df(spark)
    labelled = feeds.labelled_runs(cap, fb)
    assert rows_of(feeds.label_car_parks(cap, fb), "pos", "car_park") == [
        (0, "A"), (1, "D"), (2, "?")]
    cov = audit.coverage_audit(labelled).collect()[0]
    assert (cov.missing, cov.extra) == (["B", "C", "E", "F"], ["?", "D"])
    unknown = regions.unknown_regions(labelled).collect()
    assert [(r.pos, r.region_id, r.map_source) for r in unknown] == [(2, None, "page")]


def test_repeated_letter_is_no_mismatch_and_empty_array_is(spark):
    cap = captures_df(spark, [
        capture(1, parking(ALL_FIVE + [element("id-a", 1, 1)])),
        capture(2, parking([])),
    ])
    fb = fallback_df(spark)
    assert feeds.ingest_parking(cap, fb).filter("run_id = 1").count() == 6
    cov = audit.coverage_audit(feeds.labelled_runs(cap, fb)).collect()
    assert [(r.run_id, r.missing, r.extra) for r in cov] == [
        (2, ["A", "B", "C", "E", "F"], [])]
    summary = {r.run_id: r for r in audit.run_summary(feeds.labelled_runs(cap, fb)).collect()}
    assert summary[2].parking_accepted and summary[2].parking_rows == 0
    assert summary[1].mismatch is False and summary[2].mismatch is True


def test_totals_are_copied_not_summed(spark):
    cap = captures_df(spark, [capture(1, parking(ALL_FIVE, total_occupied=7, total_vacant=None))])
    rows = feeds.ingest_parking(cap, fallback_df(spark)).collect()
    assert {(r.total_occupied, r.total_vacant) for r in rows} == {(7, None)}
    tm = audit.totals_mismatch(cap).collect()[0]
    assert (tm.sum_occupied, tm.diff_occupied, tm.diff_vacant) == (50, -43, None)


BAD_PARKING = {
    "null body": None,
    "empty body": "",
    "html": "<html>blocked</html>",
    "error object": '{"error": "x"}',
    "truncated": '{"totalOccupied": 1, "totalVacant": 2, "occupancy": [',
    "missing vacant key": parking([element("id-a", 1, 1), {"id": "id-b", "occupied": 2}]),
    "missing total": json.dumps({"totalVacant": 1, "occupancy": []}),
    "occupancy null": json.dumps({"totalOccupied": 1, "totalVacant": 1, "occupancy": None}),
    "occupancy not array": json.dumps({"totalOccupied": 1, "totalVacant": 1, "occupancy": {}}),
    "element not object": parking([element("id-a", 1, 1), 5]),
    "null element": parking([element("id-a", 1, 1), None]),
    "trailing text": parking(ALL_FIVE) + " xyz",
    "two objects": parking(ALL_FIVE) + parking(ALL_FIVE),
    "extra brace": parking(ALL_FIVE) + "}",
    "object list": parking(ALL_FIVE) + "," + parking(ALL_FIVE),
    "single quotes": parking(ALL_FIVE).replace('"', "'"),
}


@pytest.mark.parametrize("case", sorted(BAD_PARKING))
def test_bad_parking_feed_rejects_run_but_not_traffic(spark, case):
    cap = captures_df(spark, [capture(1, BAD_PARKING[case])])
    verdict = {r.feed: r for r in feeds.validate_feeds(cap).collect()}
    assert verdict["parking"].accepted is False and verdict["parking"].reason
    assert verdict["traffic"].accepted is True and verdict["traffic"].reason is None
    assert feeds.ingest_parking(cap, fallback_df(spark)).count() == 0
    assert feeds.ingest_traffic(cap).count() == 1


def test_decode_states(spark):
    cap = captures_df(spark, [
        capture(1, None), capture(2, ""), capture(3, "<html>x</html>"),
        capture(4, '{"error": "x"}'), capture(5, "[1, 2]"), capture(6, parking(ALL_FIVE)),
        capture(7, parking(ALL_FIVE) + " xyz"), capture(8, " " + parking(ALL_FIVE) + "\n"),
    ])
    got = rows_of(feeds.decode_payloads(cap), "run_id", "parking_state", "total_occupied",
                  "n_elements", "n_days", "n_hours")
    assert got == [(1, "missing", None, None, 1, 1), (2, "malformed", None, None, 1, 1),
                   (3, "malformed", None, None, 1, 1), (4, "ok", None, None, 1, 1),
                   (5, "malformed", None, None, 1, 1), (6, "ok", 500, 5, 1, 1),
                   (7, "malformed", None, None, 1, 1), (8, "ok", 500, 5, 1, 1)]


def test_counts_of_another_type_keep_the_row(spark):
    cap = captures_df(spark, [capture(1, parking(
        [element("id-a", "12", 1.5), element("id-b", "many", True)], total_occupied="7"))])
    rows = rows_of(feeds.flatten_parking(cap), "pos", "occupied", "vacant", "total_occupied")
    assert rows == [(0, 12, None, 7), (1, None, None, 7)]


def test_json_null_is_kept_missing_key_rejects(spark):
    cap = captures_df(spark, [
        capture(1, parking([element("id-a", None, None), element(None, 1, 2)],
                           total_occupied=None)),
        capture(2, parking([{"id": "id-a", "vacant": 1}])),
    ])
    rows = rows_of(feeds.flatten_parking(cap), "run_id", "pos", "region_id", "occupied",
                   "vacant", "total_occupied")
    assert rows == [(1, 0, "id-a", None, None, None), (1, 1, None, 1, 2, None)]


HOURS = {
    "2024-01-01T23:00:00Z": 23,
    "2024-01-01 09:00:00": 0,
    "2024-01-01T24:00": 24,
    "2024-01-01T9:00": None,
    "2024-01-01 09:00 AEST": None,
}


@pytest.mark.parametrize("text", sorted(HOURS))
def test_hour_is_cut_from_text(spark, text):
    cap = captures_df(spark, [capture(1, parking(ALL_FIVE),
                                      traffic([day("2024-01-01", [hour(text, 0.5)])]))])
    rows = feeds.ingest_traffic(cap).collect()
    if HOURS[text] is None:
        assert rows == []
        assert feeds.validate_feeds(cap).filter("feed = 'traffic'").first().accepted is False
    else:
        assert [r.hour for r in rows] == [HOURS[text]]


BAD_TRAFFIC = {
    "null occupancy": traffic([day("2024-01-01", [hour("2024-01-01T05:00", None)])]),
    "null timestamp": traffic([day("2024-01-01", [hour(None, 0.2)])]),
    "missing timestamp": traffic([day("2024-01-01", [{"occupancy": 0.2, "alertLevel": "RED"}])]),
    "missing alert": traffic([day("2024-01-01", [{"timestamp": "x", "occupancy": 0.2}])]),
    "numeric timestamp": traffic([day("2024-01-01", [hour(1704085200, 0.2)])]),
    "missing datestamp": traffic([{"hours": [hour("2024-01-01T05:00", 0.2)]}]),
    "hours null": traffic([{"datestamp": "2024-01-01", "hours": None}]),
    "days missing": json.dumps({"traffic": {}}),
    "traffic null": json.dumps({"traffic": None}),
    "not json": "<html>x</html>",
}


@pytest.mark.parametrize("case", sorted(BAD_TRAFFIC))
def test_bad_traffic_feed_rejects_whole_run(spark, case):
    good = hour("2024-01-01T04:00", 0.1)
    body = BAD_TRAFFIC[case]
    obj = json.loads(body) if body.startswith("{") else None
    if obj and obj.get("traffic") and obj["traffic"].get("days"):
        obj["traffic"]["days"].insert(0, day("2024-01-01", [good]))
        body = json.dumps(obj)
    cap = captures_df(spark, [capture(1, parking(ALL_FIVE), body)])
    assert feeds.ingest_traffic(cap).count() == 0
    verdict = {r.feed: r.accepted for r in feeds.validate_feeds(cap).collect()}
    assert verdict == {"parking": True, "traffic": False}


def test_json_null_datestamp_and_alert_are_kept(spark):
    cap = captures_df(spark, [capture(1, parking(ALL_FIVE), traffic([
        {"datestamp": None, "hours": [hour("2024-01-01T05:00", 0.25, None)]}]))])
    rows = feeds.flatten_traffic(cap).collect()
    assert [(r.day_pos, r.hour_pos, r.datestamp, r.hour, r.occupancy, r.alert_level)
            for r in rows] == [(0, 0, None, 5, 0.25, None)]


def test_unread_keys_are_ignored(spark):
    cap = captures_df(spark, [capture(
        1, parking([dict(element("id-a", 1, 2), levels=4)], extra={"x": [1]}),
        json.dumps({"traffic": {"startDate": "x", "days": [
            {"datestamp": "2024-01-01", "extra": 1,
             "hours": [dict(hour("2024-01-01T05:00", 0.2), note="n")]}]}}))])
    assert feeds.ingest_parking(cap, fallback_df(spark)).count() == 1
    assert feeds.ingest_traffic(cap).count() == 1
    from parkwatch.operators.audit import payload_key_drift
    got = rows_of(payload_key_drift(cap), "feed", "level", "json_key", "runs")
    assert got == [("parking", "parking_element", "levels", 1), ("parking", "parking_top", "extra", 1),
                   ("traffic", "day", "extra", 1), ("traffic", "hour", "note", 1),
                   ("traffic", "traffic_object", "startDate", 1)]


def test_repeated_runs_all_yield_rows(spark):
    body = parking(ALL_FIVE)
    cap = captures_df(spark, [capture(1, body), capture(2, body)])
    assert feeds.ingest_parking(cap, fallback_df(spark)).count() == 10


def test_text_after_a_body_is_malformed(spark):
    # Bodies deliberately broken for this test.
    good = parking(ALL_FIVE)
    bodies = [good, f"  {good} ", good + "]", good + "] junk", good + "]}", good + ",{}]", good + "},{}]",
              good + ',"a":1', good + good, good + ",{}] }"]
    df = captures_df(spark, [capture(i, b) for i, b in enumerate(bodies)])
    states = {r.run_id: r.parking_state for r in feeds.decode_payloads(df).collect()}
    assert [states[i] for i in range(len(bodies))] == ["ok"] * 2 + ["malformed"] * (len(bodies) - 2)


def test_arrays_with_other_elements_are_counted_and_hide_no_keys(spark):
    from parkwatch.operators import audit

    # Bodies with unknown keys, made up for this test.
    odd = '{"totalOccupied":1,"totalVacant":1,"occupancy":[7,{"id":"x","occupied":1,"vacant":1,"new":2}]}'
    null = odd.replace("7", "null")
    df = captures_df(spark, [capture(1, odd), capture(2, null)])
    assert {r.run_id: r.n_elements for r in feeds.decode_payloads(df).collect()} == {1: 2, 2: 2}
    drift = [(r.level, r.json_key, r.runs) for r in audit.payload_key_drift(df).collect() if r.feed == "parking"]
    assert drift == [("parking_element", "new", 2)]


def test_forecast_arrays_are_counted_whatever_they_hold(spark):
    # Bodies with entries of other types, made up for this test.
    one = '{"datestamp":"2024-01-01","hours":[{"timestamp":"T05","occupancy":0.1,"alertLevel":"RED"},9,null]}'
    bodies = [f'{{"traffic":{{"days":[{one},7]}}}}', f'{{"traffic":{{"days":[{one}]}}}}', '{"traffic":{"days":[]}}',
              '{"traffic":{"days":7}}', '{"traffic":{"days":[{"hours":null},{"hours":[]}]}}']
    df = captures_df(spark, [capture(i, traffic_body=b) for i, b in enumerate(bodies)])
    assert rows_of(feeds.decode_payloads(df), "run_id", "n_days", "n_hours") == [
        (0, 2, 3), (1, 1, 3), (2, 0, 0), (3, None, None), (4, 2, 0)]


def test_a_body_that_repeats_a_key_shows_all_its_keys(spark):
    from parkwatch.operators import audit

    # Keys made up for this test.
    body = '{"totalOccupied":1,"totalOccupied":2,"new":1,"occupancy":[{"id":"x","id":"y","other":1}]}'
    drift = audit.payload_key_drift(captures_df(spark, [capture(1, body)]))
    assert rows_of(drift, "level", "json_key", "runs") == [("parking_element", "other", 1), ("parking_top", "new", 1)]


def test_a_date_that_cannot_be_read_is_null_and_rejects_nothing(spark):
    df = captures_df(spark, [capture(1, traffic_body=traffic([
        day("soon", [hour("2024-01-01T05:00", 0.25)]), day("2024-01-02", [hour("2024-01-02T06:00", 0.5)])]))])
    assert {r.feed: r.accepted for r in feeds.validate_feeds(df).collect()}["traffic"] is True
    assert rows_of(feeds.ingest_traffic(df), "hour", "datestamp") == [(5, None), (6, dt.date(2024, 1, 2))]
