"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred: a scan of a large history must not sample it,
and a feed that changes shape upstream must not silently change a table's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

CAPTURES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("parking_body", T.StringType()),
        T.StructField("traffic_body", T.StringType()),
        T.StructField("page_body", T.StringType()),
    ]
)

PARKING_HISTORY = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("retrieved_at", T.TimestampNTZType()),
        T.StructField("car_park", T.StringType()),
        T.StructField("occupied", T.LongType()),
        T.StructField("vacant", T.LongType()),
        T.StructField("total_occupied", T.LongType()),
        T.StructField("total_vacant", T.LongType()),
    ]
)

TRAFFIC_HISTORY = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("retrieved_at", T.TimestampNTZType()),
        T.StructField("datestamp", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("occupancy", T.DoubleType()),
        T.StructField("alert_level", T.StringType()),
    ]
)

REGION_FALLBACK = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("car_park", T.StringType()),
    ]
)

CAR_PARK_NAMES = T.StructType(
    [
        T.StructField("car_park", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

TABLES = {
    "captures": CAPTURES,
    "parking_history": PARKING_HISTORY,
    "traffic_history": TRAFFIC_HISTORY,
    "region_fallback": REGION_FALLBACK,
    "car_park_names": CAR_PARK_NAMES,
}

# Payload schemas used with from_json. Fields whose "key missing" and "JSON null" cases are
# treated differently are VARIANT: a missing key decodes to SQL NULL, a JSON null to a
# variant null. Keys not named here are skipped by the parser. _corrupt_record receives the
# body when it is not JSON or does not fit the declared shape.
CORRUPT_FIELD = "_corrupt_record"

PARKING_PAYLOAD_DDL = (
    "totalOccupied VARIANT, totalVacant VARIANT, "
    "occupancy ARRAY<STRUCT<id: VARIANT, occupied: VARIANT, vacant: VARIANT>>"
)

TRAFFIC_PAYLOAD_DDL = (
    "traffic STRUCT<days: ARRAY<STRUCT<datestamp: VARIANT, "
    "hours: ARRAY<STRUCT<timestamp: VARIANT, occupancy: DOUBLE, alertLevel: VARIANT>>>>>"
)

# Keys each payload level is declared to carry; anything else is drift.
DECLARED_KEYS = {
    ("parking", "parking_top"): ("totalOccupied", "totalVacant", "occupancy"),
    ("parking", "parking_element"): ("id", "occupied", "vacant"),
    ("traffic", "traffic_top"): ("traffic",),
    ("traffic", "traffic_object"): ("days",),
    ("traffic", "day"): ("datestamp", "hours"),
    ("traffic", "hour"): ("timestamp", "occupancy", "alertLevel"),
}

PARKING_COLUMNS = [f.name for f in PARKING_HISTORY.fields]
TRAFFIC_COLUMNS = [f.name for f in TRAFFIC_HISTORY.fields]
