"""Hand-built captures for the feed rules. All bodies and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from parkwatch.sources.schemas import CAPTURES, REGION_FALLBACK

SITE = "S1"
FALLBACK = [("id-a", "A"), ("id-b", "B"), ("id-c", "C"), ("id-e", "E"), ("id-f", "F")]


def parking(elements, total_occupied=500, total_vacant=300, **extra):
    body = {"totalOccupied": total_occupied, "totalVacant": total_vacant, "occupancy": elements}
    body.update(extra)
    return json.dumps(body)


def element(id_, occupied, vacant):
    return {"id": id_, "occupied": occupied, "vacant": vacant}


def traffic(days):
    return json.dumps({"traffic": {"days": days}})


def day(datestamp, hours):
    return {"datestamp": datestamp, "hours": hours}


def hour(ts, occupancy, alert="GREEN"):
    return {"timestamp": ts, "occupancy": occupancy, "alertLevel": alert}


def page(pairs):
    inner = ",".join(
        f'{{"parking_region_id":"{i}","parking_region_name":"{n}"}}' for i, n in pairs
    )
    return f'<html><script>{{"regions":[{inner}]}}</script></html>'


GOOD_TRAFFIC = traffic([day("2024-01-02", [hour("2024-01-02T09:00:00+10:00", 0.5)])])
FULL_PAGE = page([("id-a", "A - North"), ("id-b", "B - East"), ("id-c", "C - South"),
                  ("id-e", "E - West"), ("id-f", "F - Roof")])
ALL_FIVE = [element(i, 10, 5) for i, _ in FALLBACK]


def capture(run_id, parking_body=None, traffic_body=GOOD_TRAFFIC, page_body=FULL_PAGE,
            captured_at=dt.datetime(2024, 1, 1, 14, 30, 5, 900000), site=SITE, landed_at=None):
    return (run_id, site, captured_at, landed_at or captured_at + dt.timedelta(minutes=1),
            parking_body, traffic_body, page_body)


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURES)


def fallback_df(spark, site=SITE):
    return spark.createDataFrame([(site, i, c) for i, c in FALLBACK], REGION_FALLBACK)
