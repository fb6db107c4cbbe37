"""What was known when, stale feeds and recovered forecasts, on small made-up tables with results
worked out by hand; each is also compared with the reference SQL on the same files."""

import datetime as dt
import json

from fixtures import ALL_FIVE, capture, day, element, hour, parking, traffic
from test_history_rules import p, run, write_tables
from test_site_history import at, f

T, D = dt.datetime, dt.date


def test_weeks_compare_only_hours_seen_in_both(spark, scratch):
    write_tables(scratch, parking_history=[
        p("S", T(2024, 3, 4, 9), "A", 20, 80), p("S", T(2024, 3, 4, 9, 30), "A", 40, 60), p("S", T(2024, 3, 4, 9, 30), "A", 40, 60),
        p("S", T(2024, 3, 10, 23), "A", 90, 10),                                            # Sunday, not seen a week later
        p("S", T(2024, 3, 11, 9, 59), "A", 80, 20), p("S", T(2024, 3, 12, 9), "A", 10, 90),  # the second was not seen before
        p("S", T(2024, 3, 25, 9), "A", 50, 50), p("S", T(2024, 3, 25, 10), "A", 0, 0), p("S", T(2024, 3, 25, 10), "D", 1, 1)])
    got = sorted(run(spark, scratch, "weekly_trend"), key=lambda r: r[1])
    assert [(r[1], r[2], round(r[3], 9), r[4], r[5] and round(r[5], 9)) for r in got] == [
        (D(2024, 3, 4), 2, 0.6, 0, None), (D(2024, 3, 11), 2, 0.45, 1, 0.5), (D(2024, 3, 25), 1, 0.5, 0, None)]


def test_repeated_snapshots_form_stretches(spark, scratch):
    same, turned = parking(ALL_FIVE), parking(ALL_FIVE[::-1], unread=1)
    other, empty = parking([*ALL_FIVE, ALL_FIVE[0]]), parking([], None, None)
    bodies = [same, turned, "<html>", same, other, same, empty, empty, parking([element(None, None, 1)], None, None)]
    rows = [capture(90 - i, b, captured_at=at(1 + 3 * i)) for i, b in enumerate(bodies)]
    rows += [capture(7, same, captured_at=at(1), site="S2"), capture(6, same, captured_at=at(1), site="S2"),
             capture(5, same, captured_at=at(1), site="S3")]
    write_tables(scratch, captures=rows[::-1])
    assert run(spark, scratch, "frozen_snapshots") == [
        ("S1", 84, at(19), at(22), 2), ("S1", 90, at(1), at(10), 3), ("S2", 6, at(1), at(1), 2)]


def test_warnings_date_from_their_renewal(spark, scratch):
    full = T(2024, 3, 10, 9, 30, 59)
    write_tables(scratch, parking_history=[
        p("S", full, "A", 9, 0), p("S", full, "B", 9, 5), p("S", full, "D", 9, 0), p("S", full, "?", 9, 0),
        p("S", T(2024, 3, 10, 9, 50), "B", 9, 0), p("S", T(2024, 3, 10, 11), "C", 9, 0), p("S", T(2024, 3, 10, 12), "E", 9, 0)],
        traffic_history=[
            f(9, at(3), 0.9, "RED"), f(9, at(4), 0.5, None), f(9, at(5), 0.9, "RED"), f(9, at(5), 0.8, "GREEN"), f(9, at(5), 0.9, "RED"),
            f(9, at(6), 0.9, "RED"), f(9, full, 0.1), f(9, T(2024, 3, 10, 10, 1), 0.9, "RED"),
            f(12, at(5), 0.9, "RED"), f(12, at(6), 0.9, "red"), f(9, at(9), 0.1, site="S2")])
    assert run(spark, scratch, "notice_before_full") == [
        ("S", "A", full, 4, True, at(5), 5 * 1440 + 9 * 60 + 30),
        ("S", "B", T(2024, 3, 10, 9, 50), 5, False, None, None),
        ("S", "C", T(2024, 3, 10, 11), 0, None, None, None),
        ("S", "E", T(2024, 3, 10, 12), 2, False, None, None)]


def test_only_what_was_known_a_day_before_counts(spark, scratch):
    write_tables(scratch, parking_history=[
        p("S", T(2024, 3, 3, 9, 59), "A", 10, 90), p("S", T(2024, 3, 3, 9, 5), "A", 30, 70), p("S", T(2024, 3, 8, 9), "A", 40, 60),
        p("S", T(2024, 3, 9, 9), "A", 60, 40), p("S", T(2024, 3, 9, 9), "A", 50, 50), p("S", T(2024, 3, 9, 9, 0, 1), "A", 70, 30),
        p("S", T(2024, 3, 10, 9), "A", 80, 20), p("S", T(2024, 3, 10, 9), "A", 80, 20), p("S", T(2024, 3, 10, 9), "A", None, 20),
        p("S", T(2024, 3, 10, 9, 30), "B", 1, 1), p("S", T(2024, 3, 10, 9), "D", 1, 1)],
        traffic_history=[f(9, at(8), 0.1), f(9, at(9, 9), 0.2), f(9, at(9, 9), 0.3), f(9, T(2024, 3, 9, 9, 0, 1), 0.4), f(10, at(1), 0.9)])
    got = {(r[1], r[2]): r[3:] for r in run(spark, scratch, "known_a_day_before")}
    assert len(got) == 7
    assert got["A", T(2024, 3, 10, 9)] == (0.8, 0.3, 0.6, 0.2)
    assert got["B", T(2024, 3, 10, 9, 30)] == (0.5, 0.4, None, None)
    assert got["A", T(2024, 3, 9, 9)] == (0.6, None, 0.4, None)
    assert got["A", T(2024, 3, 3, 9, 59)] == (0.1, None, None, None)


def test_good_hours_of_rejected_forecasts_are_recovered(spark, scratch):
    good = [hour("2024-01-02T09:00:00+10:00", 0.5), hour("2024-01-02T24:00", 1, None)]
    odd = [hour("2024-01-02 9:00", 0.1234567), hour("2024-01-02  09:00", 1), hour("2024-02-30T09:00", 1), hour("2024-01-02T123", 1),
           hour("2024-01-02T25:00", 1), hour("09:00 AEST", 1), hour(5, 1), hour("2024-01-03T01", "0.5"), hour("2024-01-03T02", None),
           {"occupancy": 1, "timestamp": "2024-01-03T03"}, None, 7, []]
    write_tables(scratch, captures=[
        capture(1, traffic_body=traffic([day("2024-01-02", good)])),
        capture(2, traffic_body=traffic([day(None, odd), day("x", None), {"hours": {}}, 3, None, {"hours": good[:1]}])),
        capture(3, traffic_body=traffic([day("2024-01-02", [hour("2024-01-02 09:00", 1)])])),  # accepted, but read as hour 0
        capture(4, traffic_body=json.dumps({"traffic": {"days": {}}})), capture(5, traffic_body="<html>"), capture(6, traffic_body=None)])
    assert [(r[0], *r[3:]) for r in run(spark, scratch, "recover_forecast_history")] == [
        (1, D(2024, 1, 2), 9, 0.5, "GREEN", False), (1, D(2024, 1, 3), 0, 1.0, None, True),
        (2, D(2024, 1, 2), 9, 0.123457, "GREEN", True), (2, D(2024, 1, 2), 9, 0.5, "GREEN", True),
        (2, D(2024, 1, 3), 3, 1.0, None, True), (3, D(2024, 1, 2), 9, 1.0, "GREEN", True)]
