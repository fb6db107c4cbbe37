"""Labels, grids, validity and latency of the histories, on small made-up tables with results
worked out by hand; each is also compared with the reference SQL on the same files."""

import datetime as dt
import os

from fixtures import ALL_FIVE, FULL_PAGE, capture, element, page, parking
from parkwatch import jobs
from parkwatch.operators import forecast
from parkwatch.sources.tables import read_table
from test_history_rules import p, run, write_tables

T, D = dt.datetime, dt.date
MAP = [("S1", "id-a", "A"), ("S1", "id-b", "B"), ("S1", "id-c", "C"), ("S1", "id-e", "E"), ("S1", "id-f", "F")]


def at(day, hour=0):
    return T(2024, 3, day, hour)


def test_unknown_labels_come_from_the_nearest_page(spark, scratch):
    only = lambda letter, id_="new": page([(id_, f"{letter} - Deck"), ("id-a", "A - North")])
    body = parking([element("new", 1, 2), element("id-a", 3, 4), element(None, 5, 6), element("stale", 7, 8)])
    write_tables(scratch, region_fallback=[*MAP, ("S1", "stale", "F"), ("S2", "new", "B")], captures=[
        capture(5, body, page_body=page([("id-a", "A - North")]), captured_at=at(1)),   # before any page names it
        capture(4, body, page_body=only("B"), captured_at=at(3)),
        capture(3, body, page_body=None, captured_at=at(9)),                              # its fallback map lacks it
        capture(2, None, page_body=only("C"), captured_at=at(9)),                         # same time, smaller run_id
        capture(1, body, page_body=page([("id-a", "A - North")]), captured_at=at(20)),
        capture(6, body, page_body=page([("x", "A - North")]), captured_at=at(1), site="S2"),
    ])
    got = {(r[0], r[1]): r[4:6] for r in run(spark, scratch, "repair_unknown_labels")}
    assert len(got) == 20
    assert [got[n, 0] for n in (5, 4, 3, 1, 6)] == [("B", "page"), ("B", "run"), ("C", "page"), ("C", "page"), ("B", "fallback")]
    assert [got[n, 1] for n in (5, 4, 3, 1)] == [("A", "run")] * 4
    assert got[6, 1] == ("?", "none")  # another site's pages do not count
    assert {got[n, 2] for n in (5, 4, 3, 1, 6)} == {("?", "none")}
    assert [got[n, 3] for n in (5, 3, 6)] == [("F", "fallback"), ("F", "run"), ("?", "none")]


def test_the_repaired_history_keeps_every_row(spark, tables_root):
    tables = os.path.join(tables_root, "odd")
    repaired, before = jobs.repair_unknown_labels(spark, tables), jobs.label_car_parks(spark, tables)
    both = repaired.join(before.withColumnRenamed("car_park", "own"), ["run_id", "pos"])
    assert repaired.count() == before.count() == both.count()
    assert both.where("own <> '?' and (car_park <> own or label_source <> 'run')").isEmpty()


def test_grid_carries_values_over_gaps_of_days(spark, scratch):
    write_tables(scratch, parking_history=[
        p("S", T(2024, 1, 1, 23, 10), "A", 5, 5), p("S", T(2024, 1, 1, 23, 29, 59), "A", 7, -1),
        p("S", T(2024, 1, 1, 23, 29, 59), "A", 7, -2), p("S", T(2024, 1, 4, 0, 30), "A", 9, 1),
        p("S", T(2024, 1, 4, 0, 30), "A", 9, 1), p("S", T(2024, 1, 2), "A", None, 3), p("S", T(2024, 1, 2), "D", 1, 1),
        p("S", T(2024, 1, 2), "B", 1, 1)])
    got = sorted(r for r in run(spark, scratch, "half_hourly_occupancy") if r[1] == "A")
    slots = [T(2024, 1, 1, 23) + i * dt.timedelta(minutes=30) for i in range(100)]
    assert [r[2] for r in got] == slots and slots[-1] == T(2024, 1, 4, 0, 30)
    assert {r[3:] for r in got[:-1]} == {(7, -1, T(2024, 1, 1, 23, 29, 59))}
    assert got[-1][3:] == (9, 1, T(2024, 1, 4, 0, 30))


def f(hour, issued, occupancy, alert="GREEN", site="S", day=D(2024, 3, 10)):
    return (site, issued, day, hour, occupancy, alert)


def test_forecast_changes_and_their_validity(spark, scratch):
    write_tables(scratch, traffic_history=[
        f(9, at(1), 0.5), f(9, at(2), 0.5), f(9, at(2), 0.5), f(9, at(3), 0.5, "RED"), f(9, at(3), 0.4, "YELLOW"),
        f(9, at(5), 0.5, None), f(9, at(6), 0.5, None), f(9, at(7), 0.5), f(24, at(1), 1.5), f(9, at(1), 0.1, day=None)])
    got = run(spark, scratch, "compact_forecast_history")
    assert [r[3:] for r in sorted(got, key=lambda r: (r[2], r[3]))] == [
        (at(1), at(3), 0.5, "GREEN", 2), (at(3), at(5), 0.5, "RED", 1), (at(5), at(7), 0.5, None, 2),
        (at(7), None, 0.5, "GREEN", 1), (at(1), None, 1.5, "GREEN", 1)]


def test_past_forecasts_are_found_in_the_changes(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    changes = jobs.compact_forecast_history(spark, tables).cache()
    traffic = read_table(spark, tables, "traffic_history")
    times = [r[0] for r in traffic.select("retrieved_at").distinct().orderBy("retrieved_at").collect()]
    for moment in (times[0], times[len(times) // 3] + dt.timedelta(seconds=1), times[-1], times[0] - dt.timedelta(days=1)):
        then = forecast.latest_forecast(traffic.where(f"retrieved_at <= timestamp_ntz'{moment}'"))
        found = forecast.forecast_at(changes, str(moment))
        assert found.exceptAll(then.select(found.columns)).isEmpty() and found.count() == then.count()


def test_fallback_map_takes_the_newest_complete_page(spark, scratch):
    newer = page([("n-a", "A - x"), ("n-b", "B - x"), ("n-c", "C - x"), ("n-d", "D - x"), ("n-e", "E - x"), ("n-f", "F - x"),
                  ("n-f2", "F - y")])
    write_tables(scratch, region_fallback=[*MAP, ("S2", "old", "A"), ("S3", "kept", "B")], captures=[
        capture(1, page_body=FULL_PAGE, captured_at=at(9)), capture(2, None, page_body=newer, captured_at=at(9)),
        capture(3, page_body=page([("z", "A - x")]), captured_at=at(20)),               # incomplete
        capture(4, page_body=page([("z", "A - x")]), captured_at=at(20), site="S2"),
        capture(5, page_body=FULL_PAGE, captured_at=at(1), site="S4")])
    got = run(spark, scratch, "refresh_fallback_map")
    assert [r for r in got if r[0] == "S1"] == [("S1", f"n-{i}", i[0].upper(), 2) for i in ("a", "b", "c", "e", "f", "f2")]
    assert [r for r in got if r[0] in ("S2", "S3")] == [("S2", "old", "A", None), ("S3", "kept", "B", None)]
    assert {r[3] for r in got if r[0] == "S4"} == {5}


def test_delay_percentiles_are_delays_that_occur(spark, scratch):
    taken = T(2024, 3, 1, 13, 59, 59, 600000)

    def landed(n, seconds, at=taken, site="S1"):
        return capture(n, captured_at=at, landed_at=at + dt.timedelta(seconds=seconds), site=site)

    write_tables(scratch, captures=[
        landed(1, 60.5), landed(2, 10), landed(3, -0.5, T(2024, 3, 1, 14)), *[landed(10 + i, i, site="S2") for i in range(200)]])
    assert run(spark, scratch, "feed_latency_profile") == [
        ("S1", D(2024, 3, 1), 2, 10, 10, 60, 60, 60), ("S1", D(2024, 3, 2), 1, -1, -1, -1, -1, -1),
        ("S2", D(2024, 3, 1), 200, 0, 99, 179, 197, 199)]


def test_alternatives_count_both_ways_when_two_are_full(spark, scratch):
    write_tables(scratch, parking_history=[
        p("S", at(1), "A", 9, 0), p("S", at(1), "B", 9, -2), p("S", at(1), "C", 9, 4), p("S", at(1), "C", 9, 6),
        p("S", at(1), "D", 9, 50), p("S", at(2), "A", 9, 0), p("S", at(2), "A", 9, 7), p("S", at(2), "B", None, 3),
        p("S", at(3), "C", 9, 0), p("S", at(3), "A", 9, None)])
    assert run(spark, scratch, "alternatives_when_full") == [
        ("S", "A", "B", 2, 1, 0.5), ("S", "A", "C", 1, 1, 4.0), ("S", "B", "A", 1, 0, 0.0), ("S", "B", "C", 1, 1, 4.0)]


def test_region_changes_compare_whole_sets(spark, scratch):
    a, b, both = [("i1", "A - x")], [("i2", "A - x")], [("i2", "A - x"), ("i1", "A - y")]
    pages = [a, a, both, both[::-1], [("i1", "B - x")], b, a]
    write_tables(scratch, region_fallback=[("S1", "i1", "A"), ("S1", "i2", "B")],
                 captures=[capture(9 - i, page_body=page(x), captured_at=at(1 + i // 2, i % 2)) for i, x in enumerate(pages)])
    assert run(spark, scratch, "car_park_region_changes") == [
        ("S1", "A", 3, at(4), at(3, 1), ["i2"], ["i1"], True),
        ("S1", "A", 4, at(3, 1), at(2, 1), ["i1", "i2"], ["i2"], False),
        ("S1", "A", 7, at(2), at(1, 1), ["i1"], ["i1", "i2"], False)]


def test_forecast_errors_by_days_ahead(spark, scratch):
    write_tables(scratch, parking_history=[p("S", T(2024, 3, 10, 9, 10), "A", 30, 70), p("S", T(2024, 3, 10, 9, 40), "A", 50, 50),
                                           p("S", T(2024, 3, 10, 9, 40), "A", 50, 50), p("S", T(2024, 3, 10, 10), "D", 1, 1)],
                 traffic_history=[f(9, T(2024, 3, 10, 8, 59), 0.5), f(9, T(2024, 3, 10, 9), 9.0), f(9, at(9), 0.1), f(9, at(9), 0.2),
                                  f(9, at(9, 5), 0.6), f(10, at(9), 0.3), f(24, at(9), 0.3)])
    got = run(spark, scratch, "forecast_accuracy_by_lead")
    assert [(r[0], r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in got] == [("S", 0, 1, 0.1, 0.1), ("S", 1, 2, 0.0, 0.2)]
