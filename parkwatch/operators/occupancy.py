"""Analyses of the parking history (one row per run and car park).

Duplicate rows (runs appended twice) are kept or removed per analysis as documented. Where an
analysis both removes duplicates and groups, the rows are hash-partitioned once on the
grouping key so that the de-duplication and the aggregation share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.clock import SLOT_MINUTES, epoch_micros, shift_hours, slot_start
from parkwatch.functions.text import EXPECTED_CAR_PARKS
from parkwatch.operators import ordered
from parkwatch.sources.schemas import PARKING_COLUMNS

TWO_HOURS_MICROS = 2 * 3600 * 1_000_000


def weekday_number(ts: Column) -> Column:
    """ISO weekday: 1 Monday to 7 Sunday."""
    return F.weekday(ts) + 1


def distinct_rows_on(df: DataFrame, *keys) -> DataFrame:
    """Exact duplicate rows removed, hash-partitioned on ``keys`` (a subset of the columns),
    so that a following aggregation or window on those keys needs no further shuffle."""
    return df.repartition(*keys).dropDuplicates()


def busiest_car_parks(parking: DataFrame) -> DataFrame:
    """Mean occupied spaces per site and car park over all rows, busiest first."""
    return (
        parking.groupBy("site", "car_park")
        .agg(F.avg("occupied").alias("avg_occupied"))
        .orderBy(F.desc_nulls_last("avg_occupied"), "site", "car_park")
    )


def busiest_by_hour(parking: DataFrame) -> DataFrame:
    """Per site and local hour of day, the car park with the greatest mean occupancy.

    Ties go to the smallest car-park code. The winner is the minimum of
    (-mean, car_park), so one aggregation replaces a ranking window.
    """
    means = (
        parking.groupBy("site", F.hour("retrieved_at").alias("hour"), "car_park")
        .agg(F.avg("occupied").alias("avg_occupied"))
        .filter(F.col("avg_occupied").isNotNull())
    )
    best = means.groupBy("site", "hour").agg(
        F.min(F.struct((-F.col("avg_occupied")).alias("neg"), "car_park")).alias("b")
    )
    return best.select(
        "site",
        F.col("hour").cast("int").alias("hour"),
        F.col("b.car_park").alias("car_park"),
        (-F.col("b.neg")).alias("avg_occupied"),
    )


def occupancy_rate(parking: DataFrame) -> DataFrame:
    """Share of spaces in use per row: capacity = occupied + vacant, rate = occupied / capacity."""
    capacity = F.col("occupied") + F.col("vacant")
    return parking.select(
        "site",
        "retrieved_at",
        "car_park",
        capacity.alias("capacity"),
        F.when(capacity > 0, F.col("occupied") / capacity).alias("rate"),
    )


def hourly_occupancy_profile(parking: DataFrame) -> DataFrame:
    """Typical occupancy per site, car park, ISO weekday and hour (duplicates counted once)."""
    keys = ["site", "car_park", "weekday", "hour"]
    d = parking.withColumns(
        {
            "weekday": weekday_number(F.col("retrieved_at")),
            "hour": F.hour("retrieved_at"),
        }
    )
    d = d.dropDuplicates()
    capacity = F.col("occupied") + F.col("vacant")
    rate = F.when(capacity > 0, F.col("occupied") / capacity)
    return d.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        F.avg("occupied").alias("avg_occupied"),
        F.avg(rate).alias("avg_rate"),
    ).select(
        "site", "car_park", F.col("weekday").cast("int"), F.col("hour").cast("int"),
        "observations", "avg_occupied", "avg_rate",
    )


def daily_peak_occupancy(parking: DataFrame) -> DataFrame:
    """Each car park's highest occupancy per local day and the first time it was reached."""
    d = parking.filter(F.col("occupied").isNotNull())
    g = d.groupBy("site", "car_park", F.to_date("retrieved_at").alias("local_date")).agg(
        F.min(F.struct((-F.col("occupied")).alias("neg"), "retrieved_at")).alias("peak"),
        F.count("*").alias("observations"),
    )
    return g.select(
        "site",
        "car_park",
        "local_date",
        (-F.col("peak.neg")).alias("peak_occupied"),
        F.col("peak.retrieved_at").alias("peak_at"),
        "observations",
    )


def rolling_occupancy(parking: DataFrame) -> DataFrame:
    """Two-hour trailing mean of occupied spaces at every observation time of a car park.

    The window (t - 2h, t] is computed per car park and local day. Each day's partition
    also receives, as context, the previous day's rows from the last two hours, so the
    result is exact while a car park's history is spread over as many tasks as it has
    days (a heavily polled site does not land in one task).
    """
    ts = F.col("retrieved_at")
    day = F.to_date(ts)
    buckets = F.when(
        F.hour(ts) >= 22, F.array(F.struct(day.alias("bucket"), F.lit(False).alias("ctx")),
                                  F.struct(F.date_add(day, 1).alias("bucket"),
                                           F.lit(True).alias("ctx")))
    ).otherwise(F.array(F.struct(day.alias("bucket"), F.lit(False).alias("ctx"))))
    d = parking.select(*PARKING_COLUMNS, F.inline(buckets))
    d = distinct_rows_on(d, "site", "car_park", "bucket")
    per_time = d.groupBy("site", "car_park", "bucket", "ctx", "retrieved_at").agg(
        F.sum("occupied").alias("s"), F.count("occupied").alias("c")
    )
    w = (
        Window.partitionBy("site", "car_park", "bucket")
        .orderBy(epoch_micros(F.col("retrieved_at")))
        .rangeBetween(-(TWO_HOURS_MICROS - 1), 0)
    )
    rolled = per_time.select(
        "site", "car_park", "retrieved_at", "ctx",
        F.sum("s").over(w).alias("s2"),
        F.sum("c").over(w).alias("window_rows"),
    )
    return rolled.filter(~F.col("ctx")).select(
        "site",
        "car_park",
        "retrieved_at",
        F.when(F.col("window_rows") > 0, F.col("s2") / F.col("window_rows")).alias(
            "rolling_avg"
        ),
        F.col("window_rows").cast("bigint"),
    )


def full_episodes(parking: DataFrame) -> DataFrame:
    """Stretches of consecutive observations in which a car park was full (vacant <= 0).

    An observation is all rows of a site, car park and time. An episode runs from its
    first full observation to the next observation with space (NULL if none yet).

    Each observation with space opens a group that its following full observations join;
    that same observation closes the previous group's episode. Keying full observations by
    their group and observations with space by the group before lets one aggregation
    produce start, end and length. The group number is a running count computed per car
    park and day with carried offsets, so a heavily polled car park is not sorted in one
    task.
    """
    # one hash partitioning on (car park, day) serves the observation aggregate, the
    # per-day running counts and the per-day totals
    obs = (
        parking.filter(F.col("vacant").isNotNull())
        .withColumn("day", F.to_date("retrieved_at"))
        .repartition("site", "car_park", "day")
        .groupBy("site", "car_park", "day", "retrieved_at")
        .agg(F.max((F.col("vacant") <= 0).cast("int")).alias("full"))
        .withColumn("space", 1 - F.col("full"))
    )
    # running count of observations with space, per car park in time order, day by day
    grouped = ordered.chunked_running_sum(
        obs, ["site", "car_park"], "day", ["retrieved_at"], "space", "grp")
    key = F.when(F.col("full") == 1, F.col("grp")).otherwise(F.col("grp") - 1)
    per_episode = grouped.groupBy("site", "car_park", key.alias("episode")).agg(
        F.min(F.when(F.col("full") == 1, F.col("retrieved_at"))).alias("episode_start"),
        F.min(F.when(F.col("full") == 0, F.col("retrieved_at"))).alias("episode_end"),
        F.sum("full").cast("bigint").alias("observations"),
    )
    return per_episode.filter(F.col("observations") > 0).select(
        "site", "car_park", "episode_start", "episode_end", "observations"
    )


def capacity_profile(parking: DataFrame) -> DataFrame:
    """Apparent capacity (occupied + vacant) per car park: range, usual value, stability."""
    d = parking.filter(F.col("occupied").isNotNull() & F.col("vacant").isNotNull())
    per_value = d.groupBy(
        "site", "car_park", (F.col("occupied") + F.col("vacant")).alias("capacity")
    ).agg(F.count("*").alias("n"))
    g = per_value.groupBy("site", "car_park").agg(
        F.min("capacity").alias("min_capacity"),
        F.max("capacity").alias("max_capacity"),
        F.max(F.struct("n", "capacity")).alias("usual"),
        F.count("*").alias("distinct_capacities"),
        F.sum("n").alias("observations"),
    )
    return g.select(
        "site", "car_park", "min_capacity", "max_capacity",
        F.col("usual.capacity").alias("usual_capacity"), "distinct_capacities",
        F.col("observations").cast("bigint"),
    )


def occupancy_rollup(parking: DataFrame) -> DataFrame:
    """Mean occupied by site > month > car park, with subtotal levels 1-3 (3 = overall)."""
    d = parking.withColumn("month", F.trunc(F.to_date("retrieved_at"), "month"))
    g = d.rollup("site", "month", "car_park").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("rows"),
        F.avg("occupied").alias("avg_occupied"),
    )
    level = (
        F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2)
        .otherwise(3)
    )
    return g.select("site", "month", "car_park", level.cast("int").alias("level"), "rows",
                    "avg_occupied")


def occupancy_anomalies(parking: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Observations whose occupancy rate is more than ``threshold`` population standard
    deviations from the mean of their car park, weekday and hour."""
    keys = ["site", "car_park", "weekday", "hour"]
    rates = occupancy_rate(parking).filter(F.col("rate").isNotNull())
    rates = rates.withColumns(
        {"weekday": weekday_number(F.col("retrieved_at")), "hour": F.hour("retrieved_at")}
    )
    rates = rates.dropDuplicates()
    usual = rates.groupBy(*keys).agg(
        F.avg("rate").alias("mean_rate"), F.stddev_pop("rate").alias("std_rate")
    )
    scored = rates.join(usual, keys).withColumn(
        "z", (F.col("rate") - F.col("mean_rate")) / F.col("std_rate")
    )
    return scored.filter(
        (F.col("std_rate") > 0) & (F.abs(F.col("z")) > threshold)
    ).select("site", "retrieved_at", "car_park", "rate", "mean_rate", "std_rate", "z")


def approx_occupancy_quantiles(parking: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of occupied per car park (rank error 1/accuracy)."""
    d = parking.filter(F.col("occupied").isNotNull())
    g = d.groupBy("site", "car_park").agg(
        F.count("*").alias("observations"),
        F.percentile_approx("occupied", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "site", "car_park", "observations",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def name_car_parks(parking: DataFrame, names: DataFrame) -> DataFrame:
    """Parking rows with the display name of their car park (NULL when unknown)."""
    lookup = names.select("car_park", "name").dropDuplicates(["car_park"])
    return parking.join(lookup, "car_park", "left").select(*PARKING_COLUMNS, "name")


def observed_ratios(parking: DataFrame) -> DataFrame:
    """Observed site occupancy ratio per local date and hour, from the car-park rows.

    Exact duplicate rows count once; only the expected car parks with both counts are used.
    A run's ratio is sum(occupied) / sum(occupied + vacant) when that sum is positive; the
    hour's ratio is the mean over its runs.
    """
    d = parking.filter(
        F.col("car_park").isin(*EXPECTED_CAR_PARKS)
        & F.col("occupied").isNotNull()
        & F.col("vacant").isNotNull()
    )
    d = distinct_rows_on(d, "site", "retrieved_at")
    runs = d.groupBy("site", "retrieved_at").agg(
        F.sum("occupied").alias("o"), F.sum(F.col("occupied") + F.col("vacant")).alias("cap")
    ).filter(F.col("cap") > 0)
    return runs.groupBy(
        "site", F.to_date("retrieved_at").alias("datestamp"),
        F.hour("retrieved_at").cast("int").alias("hour"),
    ).agg(F.avg(F.col("o") / F.col("cap")).alias("observed_ratio"), F.count("*").alias("runs"))


def site_totals_series(parking: DataFrame) -> DataFrame:
    """The site-wide totals as a time series: one row per site, retrieval time and published
    pair of totals, with the site's occupancy rate.

    The totals are repeated on every car-park row of a run, so summing or averaging them
    over rows overcounts; this keeps each distinct published pair once (two runs in the same
    second with different totals both stay).
    """
    d = parking.select("site", "retrieved_at", "total_occupied", "total_vacant").dropDuplicates()
    cap = F.col("total_occupied") + F.col("total_vacant")
    return d.withColumn("site_rate", F.when(cap > 0, F.col("total_occupied") / cap))


def half_hourly_occupancy(parking: DataFrame) -> DataFrame:
    """The counts of every car park on an unbroken half-hour grid, first to last observation.

    A slot takes the latest observation before its end. Slots without one repeat the last
    known counts, which ``observed_at`` shows by lying before ``slot_start``.
    """
    known = parking.where(F.col("car_park").isin(*EXPECTED_CAR_PARKS) & F.col("occupied").isNotNull()
                          & F.col("vacant").isNotNull())
    last = F.max(F.struct("retrieved_at", "occupied", "vacant")).alias("last")
    slots = known.groupBy("site", "car_park", slot_start(F.col("retrieved_at")).alias("slot")).agg(last)
    # At most one row per half hour reaches the window, however often a site is polled.
    step = F.make_dt_interval(mins=F.lit(SLOT_MINUTES))
    following = F.lead("slot").over(Window.partitionBy("site", "car_park").orderBy("slot"))
    filled = slots.withColumn("until", F.coalesce(following - step, F.col("slot")))
    return filled.select("site", "car_park", F.explode(F.sequence("slot", "until", step)).alias("slot_start"),
                         "last.occupied", "last.vacant", F.col("last.retrieved_at").alias("observed_at"))


def alternatives_when_full(parking: DataFrame) -> DataFrame:
    """For each car park that fills up, the space that the site's others had at those moments.

    All rows of one site and time are one observation; a car park's space is its least
    ``vacant`` there, and it is full without any. The pairs are made within the observation.
    """
    spaces = parking.where(F.col("vacant").isNotNull()).groupBy("site", "retrieved_at").agg(
        *[F.min(F.when(F.col("car_park") == c, F.col("vacant"))).alias(c) for c in EXPECTED_CAR_PARKS])
    seen = F.filter(F.array(*[F.struct(F.lit(c).alias("car_park"), F.col(c).alias("space")) for c in EXPECTED_CAR_PARKS]),
                    lambda x: x["space"].isNotNull())
    pairs = F.flatten(F.transform(F.filter("seen", lambda x: x["space"] <= 0), lambda full: F.transform(
        F.filter("seen", lambda x: x["car_park"] != full["car_park"]),
        lambda other: F.struct(full["car_park"].alias("full_car_park"), other["car_park"].alias("other_car_park"),
                               other["space"].alias("space")))))
    met = spaces.select("site", seen.alias("seen")).select("site", F.inline(pairs))
    return met.groupBy("site", "full_car_park", "other_car_park").agg(
        F.count(F.lit(1)).alias("times_full"), F.count_if(F.col("space") > 0).alias("times_free"),
        F.avg("space").alias("avg_vacant"))


def weekly_trend(observed: DataFrame) -> DataFrame:
    """Mean occupancy of every site and week, and its change against the week before over the
    hours observed in both. ``observed`` is ``observed_ratios``; weeks start on Monday.

    Each observed hour also stands for itself a week later, so the pairs come from one grouping.
    """
    ratio, none = F.col("observed_ratio"), F.lit(None).cast("double")
    both = observed.select("site", "hour", F.inline(F.array(
        F.struct(F.col("datestamp").alias("date"), ratio.alias("now"), none.alias("before")),
        F.struct(F.date_add("datestamp", 7).alias("date"), none.alias("now"), ratio.alias("before")))))
    hours = both.groupBy("site", "date", "hour").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = F.col("now") - F.col("before")
    return hours.where("now is not null").groupBy("site", F.date_sub("date", F.weekday("date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("now").alias("avg_ratio"), F.count(change).alias("matched_hours"),
        F.avg(change).alias("change"))


def known_rates(parking: DataFrame) -> DataFrame:
    """Every observation of a car park with its rate and what its own history told a day before.

    ``last_rate`` is the latest rate known 24 hours earlier, ``usual_rate`` the mean of those known
    for the same weekday and hour. Of rows with the same time the fullest counts.
    """
    usable = parking.where(F.col("car_park").isin(*EXPECTED_CAR_PARKS) & (F.col("occupied") + F.col("vacant") > 0))
    seen = usable.groupBy("site", "car_park", "retrieved_at").agg(F.max(F.struct("occupied", "vacant")).alias("n"))
    t = F.col("retrieved_at")
    rates = seen.select("site", "car_park", "retrieved_at", (F.col("n.occupied") / (F.col("n.occupied") + F.col("n.vacant"))).alias("rate"))
    # The same weekday and hour were known a day before exactly if they lie on an earlier date.
    earlier = Window.partitionBy("site", "car_park", F.weekday(t), F.hour(t)).orderBy(F.unix_date(F.to_date(t))) \
        .rangeBetween(Window.unboundedPreceding, -1)
    usual = rates.withColumn("usual_rate", F.avg("rate").over(earlier))
    # Each observation is once a known rate and once a question asked a day before it.
    events = usual.select("*", F.inline(F.array(
        F.struct(t.alias("at"), F.lit(0).alias("asks"), F.col("rate").alias("known")),
        F.struct(shift_hours(t, -24).alias("at"), F.lit(1).alias("asks"), F.lit(None).cast("double").alias("known")))))
    answered = ordered.nearest_across_chunks(
        events.withColumn("day", F.to_date("at")).repartition("site", "car_park", "day"), ["site", "car_park"], "day",
        ["at", "asks"], "known", "last_rate", "next_rate")
    return answered.where("asks = 1").select("site", "car_park", "retrieved_at", "rate", "last_rate", "usual_rate")
