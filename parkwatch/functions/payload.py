"""Decoding of the raw feed bodies and the per-run validity tests.

A body is decoded once with ``from_json`` and a declared schema; the parser skips keys the
schema does not name. Validity is decided on the decoded arrays with higher-order functions
(``exists``/``forall``) before anything is exploded, so one bad element rejects its run's
whole feed without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parkwatch.functions.text import hour_from_text
from parkwatch.sources.schemas import (
    CORRUPT_FIELD,
    PARKING_PAYLOAD_DDL,
    TRAFFIC_PAYLOAD_DDL,
)

# Strict JSON: Spark would otherwise accept single-quoted strings, which JSON does not allow.
_STRICT = {"allowSingleQuotes": "false"}
_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE", **_STRICT}

STATE_MISSING = "missing"
STATE_MALFORMED = "malformed"
STATE_OK = "ok"


def _decode(body: Column, ddl: str) -> Column:
    """``body`` read as the value of a field, which is an error when text follows the value."""
    return F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), f"body STRUCT<{ddl}>, {CORRUPT_FIELD} STRING",
                       _JSON_OPTIONS)


def decode_parking(body: Column) -> Column:
    """``body``: the decoded snapshot; ``_corrupt_record`` is set when it does not fit the schema."""
    return _decode(body, PARKING_PAYLOAD_DDL)


def decode_traffic(body: Column) -> Column:
    """``body``: the decoded forecast; ``_corrupt_record`` is set when it does not fit the schema."""
    return _decode(body, TRAFFIC_PAYLOAD_DDL)


def _first_of_two(body: Column) -> Column:
    """True when the text reads as one object of an array with another element after it.

    Spark's JSON readers stop after the first complete value, so ``{...} xyz`` or ``{...}]``
    would pass as objects. Read both as an array element and as a field's value, whatever
    follows the object is an error, or an element too few, in one of the two. The schema
    names no field of the body, so this only tokenizes the text.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), "ARRAY<STRUCT<>>", _STRICT)
    return F.coalesce((F.size(listed) == 2) & F.element_at(listed, 1).isNotNull(), F.lit(False))


def is_single_json_object(body: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed)."""
    field = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "body STRUCT<>", _STRICT)
    return _first_of_two(body) & F.coalesce(field["body"].isNotNull(), F.lit(False))


def body_state(body: Column, decoded: Column) -> Column:
    """'missing' for a NULL body, 'malformed' when it is not exactly one JSON object (empty,
    HTML, truncated, trailing text, an array or a scalar), else 'ok'."""
    return (
        F.when(body.isNull(), F.lit(STATE_MISSING))
        .when(decoded["body"].isNull() | ~_first_of_two(body), F.lit(STATE_MALFORMED))
        .otherwise(F.lit(STATE_OK))
    )


def array_texts(text: Column, path: str) -> Column:
    """The elements of a JSON array, each as its own text, whatever their types; NULL if there is
    no array. ``path`` names the fields down to the array, parted by dots."""
    names, schema = path.split("."), "ARRAY<STRING>"
    for name in reversed(names):
        schema = f"STRUCT<`{name}`: {schema}>"
    value = F.from_json(text, schema, _STRICT)
    for name in names:
        value = value[name]
    return value


def fields(text: Column, ddl: str) -> Column:
    """The named fields of one JSON object given as text; NULL fields where it is not an object."""
    return F.from_json(text, ddl, _STRICT)


def json_number(v: Column) -> Column:
    """The value of a VARIANT field that holds a JSON number, NULL for any other type."""
    return F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(v, "$", "double"))


def key_missing(v: Column) -> Column:
    """True when a VARIANT field's key was absent (a JSON null decodes to a variant null)."""
    return v.isNull()


def json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def variant_long(v: Column) -> Column:
    """A count as an integer: the JSON value's text read as a base-10 integer, NULL when it
    is not one (a decimal, text, a list). This is the value a history written as text and
    read with its declared schema ends up with; it does not reject the feed."""
    return variant_text(v).try_cast("bigint")


def variant_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _element_problem(e: Column) -> Column:
    return (
        F.when(e.isNull(), F.lit("null_element"))
        .when(key_missing(e["id"]), F.lit("element_missing_id"))
        .when(key_missing(e["occupied"]), F.lit("element_missing_occupied"))
        .when(key_missing(e["vacant"]), F.lit("element_missing_vacant"))
    )


def parking_reason(state: Column, decoded: Column) -> Column:
    """Why a run's parking feed is rejected, NULL when it is accepted."""
    p = decoded["body"]
    problems = F.filter(F.transform(p["occupancy"], _element_problem), lambda r: r.isNotNull())
    return (
        F.when(state == STATE_MISSING, F.lit("missing_body"))
        .when(state == STATE_MALFORMED, F.lit("malformed_json"))
        .when(key_missing(p["totalOccupied"]), F.lit("missing_totalOccupied"))
        .when(key_missing(p["totalVacant"]), F.lit("missing_totalVacant"))
        .when(p["occupancy"].isNull(), F.lit("occupancy_missing_or_not_array"))
        .when(decoded[CORRUPT_FIELD].isNotNull(), F.lit("body_does_not_fit_schema"))
        .otherwise(F.try_element_at(problems, F.lit(1)))
    )


def day_date(day: Column) -> Column:
    """The day being forecast; NULL when it is null or not a date, which rejects nothing."""
    return variant_text(day["datestamp"]).try_cast("date")


def hour_text(h: Column) -> Column:
    """The hour entry's timestamp text (NULL when missing, JSON null or not a string)."""
    ts = h["timestamp"]
    return F.when(F.schema_of_variant(ts) == "STRING", variant_text(ts))


def _hour_problem(h: Column) -> Column:
    ts = h["timestamp"]
    return (
        F.when(h.isNull(), F.lit("null_hour"))
        .when(ts.isNull() | json_null(ts), F.lit("hour_missing_timestamp"))
        .when(F.schema_of_variant(ts) != "STRING", F.lit("hour_timestamp_not_text"))
        .when(h["occupancy"].isNull(), F.lit("hour_missing_occupancy"))
        .when(key_missing(h["alertLevel"]), F.lit("hour_missing_alertLevel"))
        .when(hour_from_text(hour_text(h)).isNull(), F.lit("hour_text_not_integer"))
    )


def _day_problem(d: Column) -> Column:
    hour_problems = F.filter(F.transform(d["hours"], _hour_problem), lambda r: r.isNotNull())
    return (
        F.when(d.isNull(), F.lit("null_day"))
        .when(key_missing(d["datestamp"]), F.lit("day_missing_datestamp"))
        .when(d["hours"].isNull(), F.lit("hours_missing_or_not_array"))
        .otherwise(F.try_element_at(hour_problems, F.lit(1)))
    )


def traffic_reason(state: Column, decoded: Column) -> Column:
    """Why a run's traffic feed is rejected, NULL when it is accepted."""
    t = decoded["body"]
    days = t["traffic"]["days"]
    problems = F.filter(F.transform(days, _day_problem), lambda r: r.isNotNull())
    return (
        F.when(state == STATE_MISSING, F.lit("missing_body"))
        .when(state == STATE_MALFORMED, F.lit("malformed_json"))
        .when(t["traffic"].isNull(), F.lit("traffic_missing_or_not_object"))
        .when(days.isNull(), F.lit("days_missing_or_not_array"))
        .when(decoded[CORRUPT_FIELD].isNotNull(), F.lit("body_does_not_fit_schema"))
        .otherwise(F.try_element_at(problems, F.lit(1)))
    )
