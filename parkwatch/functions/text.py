"""Text rules applied to feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal region pair embedded in the directions page: an id, then a name made of a letter
# A-F, " - " and at least one more character. No white space or escaped quotes may appear.
REGION_PAIR_PATTERN = (
    r'"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"'
)

# Letters of the public car parks every parking snapshot is expected to report.
EXPECTED_CAR_PARKS = ("A", "B", "C", "E", "F")

# Label given to a car-park element whose region id is not in its run's map.
UNKNOWN_CAR_PARK = "?"

# Alert levels a forecast hour may carry, as the feed writes them.
ALERT_LEVELS = ("GREEN", "YELLOW", "RED")


def hour_from_text(ts_text: Column) -> Column:
    """Hour of a forecast entry, cut from its timestamp text.

    If the text contains ``T`` anywhere, the hour is the integer between the first and second
    ``T`` of its first 13 characters; otherwise it is 0. The result is NULL when that piece
    is not an integer (``T9:00``, ``09:00 AEST``), which rejects the feed. Callers must
    also reject a NULL input, for which this gives NULL.
    """
    piece = F.try_element_at(F.split(F.substring(ts_text, 1, 13), "T"), F.lit(2))
    return (
        F.when(ts_text.isNull(), F.lit(None).cast("int"))
        .when(ts_text.contains("T"), piece.try_cast("int"))
        .otherwise(F.lit(0))
    )


def date_and_hour(ts_text: Column) -> tuple[Column, Column]:
    """The date and the hour that a timestamp text begins with, NULL where it does not.

    The date is followed by ``T`` or one space and an hour of one or two digits; what comes
    after the hour, an offset included, is ignored.
    """
    pattern = r"^(\d{4}-\d{2}-\d{2})[T ](\d{1,2})(?!\d)"
    return (F.regexp_extract(ts_text, pattern, 1).try_cast("date"), F.regexp_extract(ts_text, pattern, 2).try_cast("int"))
