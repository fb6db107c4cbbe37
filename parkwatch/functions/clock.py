"""Wall-clock helpers.

Feeds are stamped on a fixed UTC+10 clock, never a daylight-saving zone: in summer the
local zone is an hour ahead, which would move late-evening runs to the next date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset, in hours, of the wall clock that retrieval times are written in.
LOCAL_OFFSET_HOURS = 10

# Length of one polling slot, in minutes.
SLOT_MINUTES = 30


def shift_hours(ts: Column, hours: int) -> Column:
    """Add a whole number of hours to a timestamp without zone (exact, zone-independent)."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def whole_seconds(ts: Column) -> Column:
    """Cut fractional seconds off a TIMESTAMP_NTZ (truncation, not rounding).

    Built from the calendar fields so that the result does not depend on the session time
    zone, as a round trip through a zoned timestamp would.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def local_retrieval_time(captured_at: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """UTC capture time -> wall clock at the fixed offset, in whole seconds."""
    return whole_seconds(shift_hours(captured_at, offset_hours))


def slot_start(local_ts: Column, minutes: int = SLOT_MINUTES) -> Column:
    """Start of the polling slot (``:00`` or ``:30`` for 30 minutes) holding a local time."""
    return F.make_timestamp_ntz(
        F.year(local_ts),
        F.month(local_ts),
        F.dayofmonth(local_ts),
        F.hour(local_ts),
        F.floor(F.minute(local_ts) / minutes) * minutes,
        F.lit(0),
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ (no zone applied)."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts
    )


def hour_start(ts: Column) -> Column:
    """Start of the clock hour holding a TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def at_hour(day: Column, hour: Column) -> Column:
    """TIMESTAMP_NTZ of ``day`` plus ``hour`` hours (``hour`` may be 24)."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0)
    ) + F.make_dt_interval(F.lit(0), hour.cast("int"))


def as_instant(ts: Column) -> Column:
    """A TIMESTAMP_NTZ wall clock as the TIMESTAMP instant with the same UTC digits.

    Streaming watermarks and ``window`` need an instant; converting this way (through
    microseconds) keeps hour boundaries on the wall clock whatever the session zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def as_wall_clock(instant: Column) -> Column:
    """Inverse of ``as_instant``: the UTC digits of an instant as TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.unix_micros(instant)
    return epoch + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros / 1_000_000).cast("decimal(20,6)"))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ISO text, without any zone conversion."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
