"""Audits of the capture stream: coverage, run status, rejected feeds, polling gaps.

Per-run audits (coverage, run summary, totals) are expressions on the run's own row and
need no shuffle; daily reports are one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions import payload as P
from parkwatch.functions.clock import (
    LOCAL_OFFSET_HOURS,
    SLOT_MINUTES,
    epoch_micros,
    shift_hours,
    slot_start,
)
from parkwatch.functions.text import EXPECTED_CAR_PARKS, UNKNOWN_CAR_PARK
from parkwatch.operators import ordered
from parkwatch.operators.feeds import decoded_runs, select_where
from parkwatch.sources.schemas import DECLARED_KEYS

SLOT_MICROS = SLOT_MINUTES * 60 * 1_000_000


def _expected():
    return F.array(*[F.lit(c) for c in EXPECTED_CAR_PARKS])


def with_coverage(labelled: DataFrame) -> DataFrame:
    """Add seen/missing/extra letter arrays and ``mismatch`` to labelled runs."""
    seen = F.array_distinct(F.transform("elements", lambda e: e["car_park"]))
    d = labelled.withColumn("seen", seen)
    d = d.withColumns(
        {
            "missing": F.array_sort(F.array_except(_expected(), F.col("seen"))),
            "extra": F.array_sort(F.array_except(F.col("seen"), _expected())),
        }
    )
    return d.withColumn(
        "mismatch",
        F.when(
            F.col("parking_accepted"),
            (F.size("missing") > 0) | (F.size("extra") > 0),
        ),
    )


def coverage_audit(labelled: DataFrame) -> DataFrame:
    """Accepted parking runs whose set of car-park letters differs from A, B, C, E, F."""
    d = with_coverage(labelled)
    return select_where(d, F.coalesce(F.col("mismatch"), F.lit(False)),
                        *[F.col(c) for c in ("run_id", "site", "retrieved_at", "missing", "extra")])


def traffic_row_count(days) -> F.Column:
    return F.aggregate(days, F.lit(0).cast("bigint"),
                       lambda acc, d: acc + F.coalesce(F.size(d["hours"]), F.lit(0)))


def run_summary(labelled: DataFrame) -> DataFrame:
    """One line per run: feed verdicts, rows produced, map source, unknown ids, coverage."""
    d = with_coverage(labelled)
    accepted = F.col("parking_accepted")
    return d.select(
        "run_id",
        "site",
        "retrieved_at",
        F.col("parking_accepted"),
        F.col("traffic_accepted"),
        F.when(accepted, F.size("elements")).otherwise(0).cast("bigint").alias("parking_rows"),
        F.when(F.col("traffic_accepted"), traffic_row_count(F.col("t.traffic.days")))
        .otherwise(0).cast("bigint").alias("traffic_rows"),
        F.when(accepted, F.col("map_source") == "fallback").alias("used_fallback"),
        F.when(
            accepted,
            F.size(F.filter("elements", lambda e: e["car_park"] == UNKNOWN_CAR_PARK)),
        ).otherwise(0).cast("bigint").alias("unknown_rows"),
        F.col("mismatch"),
    )


def site_day_summary(summary: DataFrame) -> DataFrame:
    """Daily health line per site from ``run_summary`` rows."""
    return summary.groupBy("site", F.to_date("retrieved_at").alias("local_date")).agg(
        F.count("*").alias("runs"),
        F.count(F.when(F.col("parking_accepted"), 1)).alias("parking_accepted"),
        F.count(F.when(F.col("traffic_accepted"), 1)).alias("traffic_accepted"),
        F.sum("parking_rows").cast("bigint").alias("parking_rows"),
        F.sum("traffic_rows").cast("bigint").alias("traffic_rows"),
        F.sum("unknown_rows").cast("bigint").alias("unknown_rows"),
        F.count(F.when(F.col("used_fallback"), 1)).alias("fallback_runs"),
        F.count(F.when(F.col("mismatch"), 1)).alias("mismatched_runs"),
    )


def local_date_of_capture(col="captured_at"):
    return F.to_date(shift_hours(F.col(col), LOCAL_OFFSET_HOURS))


def rejected_feed_report(captures: DataFrame) -> DataFrame:
    """Runs, rejected feeds and missing bodies per site, local date and feed."""
    d = decoded_runs(captures).select(
        "site",
        local_date_of_capture().alias("local_date"),
        F.inline(
            F.array(
                F.struct(F.lit("parking").alias("feed"), F.col("parking_accepted").alias("ok"),
                         (F.col("parking_state") == P.STATE_MISSING).alias("no_body")),
                F.struct(F.lit("traffic").alias("feed"), F.col("traffic_accepted").alias("ok"),
                         (F.col("traffic_state") == P.STATE_MISSING).alias("no_body")),
            )
        ),
    )
    return d.groupBy("site", "local_date", "feed").agg(
        F.count("*").alias("runs"),
        F.count(F.when(~F.col("ok"), 1)).alias("rejected"),
        F.count(F.when(~F.col("ok") & F.col("no_body"), 1)).alias("missing_body"),
    )


def fallback_usage(labelled: DataFrame) -> DataFrame:
    """Per site and local date: accepted parking runs, those that used the fallback map,
    and the rows those fallback runs labelled '?'."""
    ok = F.col("parking_accepted")
    fb = ok & (F.col("map_source") == "fallback")
    unknown = F.size(F.filter("elements", lambda e: e["car_park"] == UNKNOWN_CAR_PARK))
    g = labelled.groupBy("site", F.to_date("retrieved_at").alias("local_date")).agg(
        F.count(F.when(ok, 1)).alias("runs"),
        F.count(F.when(fb, 1)).alias("fallback_runs"),
        F.coalesce(F.sum(F.when(fb, unknown)), F.lit(0)).cast("bigint").alias("unknown_rows"),
    )
    return g.filter(F.col("runs") > 0)


def totals_mismatch(captures: DataFrame) -> DataFrame:
    """Published site totals beside the sums of the car-park elements, per accepted run."""
    d = decoded_runs(captures)

    def summed(field):
        return F.aggregate(
            F.col("p.occupancy"),
            F.lit(0).cast("bigint"),
            lambda acc, e: acc + F.coalesce(P.variant_long(e[field]), F.lit(0).cast("bigint")),
        )

    t_occ = P.variant_long(F.col("p.totalOccupied"))
    t_vac = P.variant_long(F.col("p.totalVacant"))
    d = select_where(
        d, F.col("parking_accepted"), F.col("run_id"), F.col("site"),
        t_occ.alias("total_occupied"), summed("occupied").alias("sum_occupied"),
        t_vac.alias("total_vacant"), summed("vacant").alias("sum_vacant"),
    )
    return d.select(
        "run_id", "site", "total_occupied", "sum_occupied",
        (F.col("total_occupied") - F.col("sum_occupied")).alias("diff_occupied"),
        "total_vacant", "sum_vacant",
        (F.col("total_vacant") - F.col("sum_vacant")).alias("diff_vacant"),
    )


def _slots(captures: DataFrame) -> DataFrame:
    local = shift_hours(F.col("captured_at"), LOCAL_OFFSET_HOURS)
    return captures.withColumn("slot_start", slot_start(local))


def duplicate_runs(captures: DataFrame) -> DataFrame:
    """Half-hour local slots in which one site was captured more than once.

    Bodies are compared through 64-bit hashes and lengths, so the aggregation never moves
    the bodies themselves.
    """
    def fp(c):
        return F.struct(F.xxhash64(F.col(c)).alias("h"), F.length(c).alias("n"),
                        F.col(c).isNull().alias("z"))

    d = _slots(captures).select(
        "site", "slot_start", "run_id",
        F.struct(fp("parking_body").alias("p"), fp("traffic_body").alias("t"),
                 fp("page_body").alias("g")).alias("fp"),
    )
    g = d.groupBy("site", "slot_start").agg(
        F.count("*").alias("runs"),
        F.array_sort(F.collect_list("run_id")).alias("run_ids"),
        (F.min("fp") == F.max("fp")).alias("same_bodies"),
    )
    return g.filter(F.col("runs") >= 2)


def coverage_gaps(captures: DataFrame) -> DataFrame:
    """Stretches of consecutive half-hour slots without any capture, per site.

    Works on the distinct covered slots only: each covered slot is followed by a gap when
    the next covered slot is more than one slot later.
    """
    covered = _slots(captures).select("site", "slot_start").distinct()
    w = Window.partitionBy("site").orderBy("slot_start")
    nxt = covered.withColumn("next_start", F.lead("slot_start").over(w))
    gap_slots = (
        (epoch_micros(F.col("next_start")) - epoch_micros(F.col("slot_start"))) / SLOT_MICROS
    ).cast("bigint") - 1
    gaps = nxt.withColumn("missing_slots", gap_slots).filter(F.col("missing_slots") > 0)
    return gaps.select(
        "site",
        (F.col("slot_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(SLOT_MINUTES)))
        .alias("gap_start"),
        F.col("next_start").alias("gap_end"),
        "missing_slots",
    )


def late_captures(captures: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Captures that reached storage more than ``threshold_seconds`` after being taken."""
    delay_us = epoch_micros(F.col("landed_at")) - epoch_micros(F.col("captured_at"))
    d = captures.filter(delay_us > F.lit(threshold_seconds * 1_000_000))
    return d.select(
        "run_id", "site", "captured_at", "landed_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def feed_latency_profile(captures: DataFrame) -> DataFrame:
    """Delay from capture to landing per site and local day of capture, in whole seconds.

    The percentiles are exact and are delays that occur: the least one that at least so many
    percent of the rows do not exceed. They come from the number of rows per delay, so no
    group's values are collected.
    """
    delay = F.floor((epoch_micros(F.col("landed_at")) - epoch_micros(F.col("captured_at"))) / 1_000_000)
    key = ["site", "local_date"]
    counts = captures.select("site", local_date_of_capture().alias("local_date"), delay.cast("bigint").alias("delay")) \
        .groupBy(*key, "delay").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy(*key)
    ranked = counts.withColumn("up_to", F.sum("n").over(day.orderBy("delay"))).withColumn("runs", F.sum("n").over(day))

    def percentile(p: int):
        return F.min(F.when(100 * F.col("up_to") >= p * F.col("runs"), F.col("delay"))).alias(f"p{p}_seconds")

    return ranked.groupBy(*key).agg(F.sum("n").alias("runs"), F.min("delay").alias("min_seconds"), percentile(50),
                                    percentile(90), percentile(99), F.max("delay").alias("max_seconds"))


def payload_key_drift(captures: DataFrame) -> DataFrame:
    """JSON keys found in the feeds that the declared payload schemas do not name.

    Keys are read from the text, so bodies that repeat a key show all of theirs.
    """
    def whole(body):
        return F.when(P.is_single_json_object(F.col(body)), F.col(body)).alias(body)

    base = captures.select("run_id", "captured_at", whole("parking_body"), whole("traffic_body"))
    days = P.array_texts(F.col("traffic_body"), "traffic.days")
    base = base.withColumns({"elements": P.array_texts(F.col("parking_body"), "occupancy"), "days": days})
    none = F.array().cast("array<string>")

    def each(objects):  # an element that is no object has no keys
        return F.flatten(F.transform(objects, lambda o: F.coalesce(F.json_object_keys(o), none)))

    hours = F.flatten(F.transform("days", lambda day: F.coalesce(P.array_texts(day, "hours"), none)))
    forecast = F.from_json("traffic_body", "traffic STRING")["traffic"]
    levels = F.array(*[
        F.struct(F.lit(feed).alias("feed"), F.lit(level).alias("level"), keys.alias("keys"))
        for feed, level, keys in (
            ("parking", "parking_top", F.json_object_keys("parking_body")),
            ("parking", "parking_element", each(F.col("elements"))),
            ("traffic", "traffic_top", F.json_object_keys("traffic_body")),
            ("traffic", "traffic_object", F.json_object_keys(forecast)),
            ("traffic", "day", each(F.col("days"))),
            ("traffic", "hour", each(hours)))])
    per_level = base.select("run_id", "captured_at", F.inline(levels))
    keys = per_level.select(
        "run_id", "captured_at", "feed", "level",
        F.explode(F.array_distinct("keys")).alias("json_key"),
    )
    declared = F.create_map(
        *[x for (feed, level), names in DECLARED_KEYS.items()
          for x in (F.lit(f"{feed}/{level}"), F.array(*[F.lit(n) for n in names]))]
    )
    known = F.element_at(declared, F.concat_ws("/", "feed", "level"))
    drift = keys.filter(~F.array_contains(known, F.col("json_key")))
    return drift.groupBy("feed", "level", "json_key").agg(
        F.count("*").alias("runs"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )


def frozen_snapshots(captures: DataFrame) -> DataFrame:
    """Stretches of two or more runs in which a site's parking feed repeated one snapshot.

    A snapshot is the totals and every element's id and counts, as the feed wrote them, in any
    order of the elements. Rejected feeds are passed over and end nothing.
    """
    d = decoded_runs(captures)
    elements = F.sort_array(F.transform("p.occupancy", lambda e: F.struct(
        *[P.variant_text(e[name]).alias(name) for name in ("id", "occupied", "vacant")])))
    snapshot = F.struct(P.variant_text(F.col("p.totalOccupied")).alias("occupied"),
                        P.variant_text(F.col("p.totalVacant")).alias("vacant"), elements.alias("elements"))
    shown = select_where(d, F.col("parking_accepted"), F.col("site"), F.col("run_id"), F.col("captured_at"),
                         F.to_date("captured_at").alias("day"), snapshot.alias("snapshot"))
    # By day with values carried over, so that a heavily polled site is not sorted in one task.
    order = ["captured_at", "run_id"]
    compared = ordered.previous_across_chunks(shown.repartition("site", "day"), ["site"], "day", order, "snapshot", "before")
    fresh = (~F.col("before").eqNullSafe(F.col("snapshot"))).cast("int")
    numbered = ordered.chunked_running_sum(compared.select("site", "day", *order, fresh.alias("fresh")), ["site"], "day", order,
                                           "fresh", "stretch")
    stretches = numbered.groupBy("site", "stretch").agg(
        F.min(F.struct(*order)).alias("first"), F.max("captured_at").alias("frozen_until"), F.count(F.lit(1)).alias("runs"))
    return stretches.where("runs > 1").select(
        "site", F.col("first.run_id").alias("first_run_id"), F.col("first.captured_at").alias("frozen_from"), "frozen_until", "runs")
