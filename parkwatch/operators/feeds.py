"""From raw captures to typed feed rows.

Every step here is a per-run expression: decoding, validation, labelling and flattening all
read only the run's own row (plus the per-site fallback map, broadcast after a size check),
so the captures are never shuffled and the work scales with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.functions import payload as P
from parkwatch.functions.clock import LOCAL_OFFSET_HOURS, local_retrieval_time
from parkwatch.functions.numeric import round_half_even_exact
from parkwatch.functions.text import date_and_hour, hour_from_text
from parkwatch.operators.regions import with_run_map


def stamp_runs(captures: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Local retrieval time (fixed UTC+10, whole seconds) and forecast start date per run."""
    retrieved = local_retrieval_time(F.col("captured_at"), offset_hours)
    return captures.select(
        "run_id",
        "site",
        retrieved.alias("retrieved_at"),
        F.to_date(retrieved).alias("start_date"),
    )


def decoded_runs(captures: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Captures with both bodies decoded, their states and each feed's verdict.

    Columns: run_id, site, captured_at, retrieved_at, page_body, p, t, parking_state,
    traffic_state, parking_reason, traffic_reason, parking_accepted, traffic_accepted.
    Unused columns are pruned by the optimizer, so a traffic-only job never parses the
    parking body.
    """
    d = captures.select(
        "run_id",
        "site",
        "captured_at",
        local_retrieval_time(F.col("captured_at"), offset_hours).alias("retrieved_at"),
        "parking_body",
        "traffic_body",
        "page_body",
        P.decode_parking(F.col("parking_body")).alias("parking"),
        P.decode_traffic(F.col("traffic_body")).alias("forecast"),
    )
    d = d.withColumns(
        {
            "parking_state": P.body_state(F.col("parking_body"), F.col("parking")),
            "traffic_state": P.body_state(F.col("traffic_body"), F.col("forecast")),
        }
    )
    d = d.withColumns(
        {
            "parking_reason": P.parking_reason(F.col("parking_state"), F.col("parking")),
            "traffic_reason": P.traffic_reason(F.col("traffic_state"), F.col("forecast")),
            "p": F.col("parking.body"),
            "t": F.col("forecast.body"),
        }
    )
    return d.withColumns(
        {
            "parking_accepted": F.col("parking_reason").isNull(),
            "traffic_accepted": F.col("traffic_reason").isNull(),
        }
    )


def decode_payloads(captures: DataFrame) -> DataFrame:
    """One row per capture: body states, decoded totals and array sizes."""
    d = decoded_runs(captures)
    p_ok = F.col("parking_state") == P.STATE_OK
    t_ok = F.col("traffic_state") == P.STATE_OK
    occ = F.col("p.occupancy")
    days = F.col("t.traffic.days")
    # Arrays that hold anything but objects do not fit the schema; their entries are counted as text.
    fits = F.coalesce(F.forall(days, lambda day: day.isNotNull() & day["hours"].isNotNull()), F.lit(False))
    day_texts = P.array_texts(F.col("traffic_body"), "traffic.days")
    return d.select(
        "run_id",
        "parking_state",
        "traffic_state",
        F.when(p_ok, P.variant_long(F.col("p.totalOccupied"))).alias("total_occupied"),
        F.when(p_ok, P.variant_long(F.col("p.totalVacant"))).alias("total_vacant"),
        F.when(p_ok & occ.isNotNull(), F.size(occ)).when(
            p_ok, F.json_array_length(F.get_json_object("parking_body", "$.occupancy"))
        ).alias("n_elements"),
        F.when(t_ok & fits, F.size(days)).when(t_ok, F.size(day_texts)).alias("n_days"),
        F.when(t_ok & fits, F.aggregate(days, F.lit(0), lambda n, day: n + F.size(day["hours"]))).when(
            t_ok, F.aggregate(day_texts, F.lit(0), lambda n, day: n + F.coalesce(F.size(P.array_texts(day, "hours")), F.lit(0)))
        ).alias("n_hours"),
    )


def feed_verdicts(captures: DataFrame) -> DataFrame:
    """One row per run and feed: accepted, or the reason and the raw body when rejected."""
    d = decoded_runs(captures)

    def rejected(feed):
        return F.when(~F.col(f"{feed}_accepted"), F.col(f"{feed}_body")).alias("rejected_body")

    return d.select(
        "run_id", "site", "captured_at",
        F.inline(
            F.array(
                F.struct(
                    F.lit("parking").alias("feed"),
                    F.col("parking_accepted").alias("accepted"),
                    F.col("parking_reason").alias("reason"),
                    rejected("parking"),
                ),
                F.struct(
                    F.lit("traffic").alias("feed"),
                    F.col("traffic_accepted").alias("accepted"),
                    F.col("traffic_reason").alias("reason"),
                    rejected("traffic"),
                ),
            )
        ),
    )


def validate_feeds(captures: DataFrame) -> DataFrame:
    """One row per run and feed: accepted, and the reason when rejected."""
    return feed_verdicts(captures).select("run_id", "feed", "accepted", "reason")


def rejected_bodies(captures: DataFrame) -> DataFrame:
    """Rejected feeds with their raw body and reason, kept for inspection and replay."""
    d = decoded_runs(captures)

    def bad(feed):
        return F.when(~F.col(f"{feed}_accepted"), F.struct(
            F.lit(feed).alias("feed"), F.col(f"{feed}_reason").alias("reason"),
            F.col(f"{feed}_body").alias("body")))

    rows = F.filter(F.array(bad("parking"), bad("traffic")), lambda x: x.isNotNull())
    return d.select("run_id", "site", "captured_at", F.inline(rows))


def _element_row(e: Column, i: Column) -> Column:
    return F.struct(
        i.alias("pos"),
        P.variant_text(e["id"]).alias("region_id"),
        P.variant_long(e["occupied"]).alias("occupied"),
        P.variant_long(e["vacant"]).alias("vacant"),
    )


def only_if(accepted: Column, rows: Column) -> Column:
    """The rows of an accepted feed, NULL otherwise, for use inside a generator.

    Generating from NULL yields no row, so rejected runs drop out without a Filter; a Filter
    on the verdict would be pushed below the decode and evaluate it a second time.
    """
    return F.when(accepted, rows)


def select_where(df: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """``df.filter(condition).select(*columns)`` for conditions computed from the decoded
    bodies: the row is kept through a one-element generator, so the condition is not pushed
    below the decode and evaluated twice."""
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def parking_elements(captures: DataFrame) -> DataFrame:
    """Elements of every accepted parking body with the run's site, time and totals."""
    d = decoded_runs(captures)
    return d.select(
        "run_id",
        "site",
        "retrieved_at",
        P.variant_long(F.col("p.totalOccupied")).alias("total_occupied"),
        P.variant_long(F.col("p.totalVacant")).alias("total_vacant"),
        F.inline(only_if(F.col("parking_accepted"),
                         F.transform(F.col("p.occupancy"), _element_row))),
    )


def flatten_parking(captures: DataFrame) -> DataFrame:
    """One row per car-park element of every accepted parking body, before labelling."""
    return parking_elements(captures).select(
        "run_id", "pos", "retrieved_at", "region_id", "occupied", "vacant",
        "total_occupied", "total_vacant",
    )


def _hour_row(day_pos: Column, day: Column):
    def build(h: Column, hour_pos: Column) -> Column:
        return F.struct(
            day_pos.alias("day_pos"),
            hour_pos.alias("hour_pos"),
            P.day_date(day).alias("datestamp"),
            hour_from_text(P.hour_text(h)).alias("hour"),
            round_half_even_exact(h["occupancy"], 6).alias("occupancy"),
            P.variant_text(h["alertLevel"]).alias("alert_level"),
        )

    return build


def traffic_rows_array(days: Column) -> Column:
    """All forecast hours of a run as one array of row structs, days in order."""
    per_day = F.transform(days, lambda day, i: F.transform(day["hours"], _hour_row(i, day)))
    return F.flatten(per_day)


def _traffic_rows(captures: DataFrame) -> DataFrame:
    """Forecast rows of accepted bodies, flattened with two generators (code-generated)."""
    d = decoded_runs(captures)
    days = d.select(
        "run_id", "site", "retrieved_at",
        F.posexplode(only_if(F.col("traffic_accepted"), F.col("t.traffic.days"))).alias(
            "day_pos", "day"),
    )
    hours = days.select(
        "run_id", "site", "retrieved_at", "day_pos", P.day_date(F.col("day")).alias("datestamp"),
        F.posexplode("day.hours").alias("hour_pos", "h"),
    )
    return hours.select(
        "run_id", "site", "retrieved_at", "day_pos", "hour_pos", "datestamp",
        hour_from_text(P.hour_text(F.col("h"))).alias("hour"),
        round_half_even_exact(F.col("h.occupancy"), 6).alias("occupancy"),
        P.variant_text(F.col("h.alertLevel")).alias("alert_level"),
    )


def flatten_traffic(captures: DataFrame) -> DataFrame:
    """One row per forecast hour of every accepted traffic body, with its positions."""
    return _traffic_rows(captures).select(
        "run_id", "day_pos", "hour_pos", "retrieved_at", "datestamp", "hour", "occupancy",
        "alert_level",
    )


def ingest_traffic(captures: DataFrame) -> DataFrame:
    """Traffic history rows (with run_id) from every accepted forecast body."""
    return _traffic_rows(captures).select(
        "run_id", "site", "retrieved_at", "datestamp", "hour", "occupancy", "alert_level"
    )


def labelled_runs(captures: DataFrame, fallback: DataFrame) -> DataFrame:
    """Decoded runs with their resolved region map and labelled car-park elements.

    Adds map_source ('page' or 'fallback', NULL when parking is rejected) and ``elements``:
    array<struct<pos, region_id, car_park, occupied, vacant>> for accepted runs.
    """
    d = with_run_map(decoded_runs(captures), fallback)
    accepted = F.col("parking_accepted")

    def label(e: Column, i: Column) -> Column:
        row = _element_row(e, i)
        idx = F.array_position(F.col("map_ids"), row["region_id"])
        car_park = F.when(idx > 0, F.element_at(F.col("map_letters"), idx.cast("int")))
        return F.struct(
            row["pos"].alias("pos"),
            row["region_id"].alias("region_id"),
            F.coalesce(car_park, F.lit("?")).alias("car_park"),
            row["occupied"].alias("occupied"),
            row["vacant"].alias("vacant"),
        )

    return d.withColumns(
        {
            "map_source": F.when(accepted, F.col("map_source")),
            "elements": F.when(accepted, F.transform(F.col("p.occupancy"), label)),
            "total_occupied": F.when(accepted, P.variant_long(F.col("p.totalOccupied"))),
            "total_vacant": F.when(accepted, P.variant_long(F.col("p.totalVacant"))),
        }
    )


def ingest_parking(captures: DataFrame, fallback: DataFrame) -> DataFrame:
    """Parking history rows (with run_id): every element of every accepted parking body,
    labelled with the run's region map; unknown ids become '?'."""
    d = labelled_runs(captures, fallback)
    rows = d.select(
        "run_id", "site", "retrieved_at", "total_occupied", "total_vacant",
        F.inline("elements"),
    )
    return rows.select(
        "run_id", "site", "retrieved_at", "car_park", "occupied", "vacant",
        "total_occupied", "total_vacant",
    )


def label_car_parks(captures: DataFrame, fallback: DataFrame) -> DataFrame:
    """One row per flattened element: its region id and the letter from the run's map."""
    d = labelled_runs(captures, fallback)
    return d.select("run_id", F.inline("elements")).select(
        "run_id", "pos", "region_id", "car_park"
    )


def recovered_forecasts(captures: DataFrame) -> DataFrame:
    """Forecast rows with each hour's true time, also from feeds that one bad entry got rejected.

    An entry counts if its occupancy is a JSON number and its timestamp text begins with a date
    and an hour, which alone give ``datestamp`` and ``hour`` (24 is hour 0 of the next day).
    ``repaired`` marks the rows that the ingest lacks or dates otherwise. Days and hours are taken
    apart as texts, because one value of another type would void a typed array as a whole.
    """
    run = ["run_id", "site", "retrieved_at", "traffic_accepted"]
    days = decoded_runs(captures).select(*run, F.explode(F.when(
        F.col("traffic_state") == P.STATE_OK, P.array_texts(F.col("traffic_body"), "traffic.days"))).alias("day"))
    parsed = days.select(*run, P.fields(F.col("day"), "datestamp VARIANT, hours ARRAY<STRING>").alias("day"))
    entries = parsed.select(*run, P.day_date(F.col("day")).alias("fed_date"), F.explode("day.hours").alias("h"))
    h = F.col("h")
    read = entries.withColumn("h", P.fields(h, "timestamp VARIANT, occupancy VARIANT, alertLevel VARIANT")).select(
        *run, "fed_date", P.hour_text(h).alias("text"), P.json_number(h["occupancy"]).alias("ratio"),
        P.variant_text(h["alertLevel"]).alias("alert_level"))
    date, hour = date_and_hour(F.col("text"))
    timed = read.withColumns({"date": date, "read_hour": hour}).where("date is not null and read_hour <= 24 and ratio is not null")
    timed = timed.withColumns({"datestamp": F.date_add("date", F.when(F.col("read_hour") == 24, 1).otherwise(0)),
                               "hour": F.col("read_hour") % 24})
    as_fed = F.col("fed_date").eqNullSafe(F.col("datestamp")) & hour_from_text(F.col("text")).eqNullSafe(F.col("hour"))
    return timed.select("run_id", "site", "retrieved_at", "datestamp", "hour", round_half_even_exact(F.col("ratio"), 6).alias("occupancy"),
                        "alert_level", (~(F.col("traffic_accepted") & as_fed)).alias("repaired"))
