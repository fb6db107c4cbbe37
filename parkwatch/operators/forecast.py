"""Analyses of the forecast history.

Every run restates seven days of hourly forecasts, so one (site, datestamp, hour) has many
versions. The "current" forecast of an hour is its most recently retrieved version; among
rows retrieved at that same time the greatest occupancy wins, then the greatest alert text.
That rule is the maximum of struct(retrieved_at, occupancy, alert_level), an ordinary
aggregate that Spark combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.clock import at_hour, epoch_micros, ntz_literal, shift_hours
from parkwatch.functions.text import EXPECTED_CAR_PARKS

KEY = ["site", "datestamp", "hour"]
HOUR_MICROS = 3600 * 1_000_000


def red_hours(traffic: DataFrame) -> DataFrame:
    """RED rows per site and forecast day, over every retrieval and duplicate."""
    return (
        traffic.filter(F.col("alert_level") == "RED")
        .groupBy("site", "datestamp")
        .agg(F.count("*").alias("red_hours"))
    )


def red_hours_this_week(traffic: DataFrame, as_of: str = "2024-06-15 12:00:00") -> DataFrame:
    """RED hours per day for the 7 days from ``as_of``, judged by the latest forecast each
    hour had at ``as_of``. The latest version is chosen before testing for RED, so alerts
    withdrawn later do not count. The time and date filters reach the Parquet scan."""
    as_of_ts = dt.datetime.fromisoformat(as_of)
    first = as_of_ts.date()
    last = first + dt.timedelta(days=6)
    d = traffic.filter(
        (F.col("retrieved_at") <= ntz_literal(as_of_ts))
        & F.col("datestamp").between(F.lit(first), F.lit(last))
        & F.col("hour").between(0, 23)
    )
    latest = d.groupBy(*KEY).agg(
        F.max(F.struct("retrieved_at", (F.col("alert_level") == "RED").alias("red"))).alias("v")
    )
    return (
        latest.filter(F.col("v.red"))
        .groupBy("site", "datestamp")
        .agg(F.count("*").alias("red_hours"))
    )


def _versions(traffic: DataFrame) -> DataFrame:
    """One row per key and retrieval time with that version's value.

    Rows are hash-partitioned once on (site, datestamp): that satisfies every per-hour
    step that follows (versions, latest version, revision windows) and per-day steps such
    as the peak hour, so they share the one shuffle; a heavily polled site still spreads
    over one partition key per forecast day.
    """
    d = traffic.filter(F.col("datestamp").isNotNull()).repartition("site", "datestamp")
    v = d.groupBy(*KEY, "retrieved_at").agg(
        F.max(F.struct("occupancy", "alert_level")).alias("v")
    )
    return v.select(*KEY, "retrieved_at", F.col("v.occupancy").alias("occupancy"),
                    F.col("v.alert_level").alias("alert_level"))


def latest_forecast(traffic: DataFrame) -> DataFrame:
    """Current version of every site, forecast day and hour, with its number of versions."""
    v = _versions(traffic)
    g = v.groupBy(*KEY).agg(
        F.max(F.struct("retrieved_at", "occupancy", "alert_level")).alias("last"),
        F.count("*").alias("versions"),
    )
    return g.select(
        *KEY,
        F.col("last.retrieved_at").alias("retrieved_at"),
        F.col("last.occupancy").alias("occupancy"),
        F.col("last.alert_level").alias("alert_level"),
        "versions",
    )


def current_forecast(traffic: DataFrame) -> DataFrame:
    """The rows of ``latest_forecast`` without the number of versions.

    One plain aggregate, so that Spark combines the many versions of an hour before it
    shuffles anything.
    """
    last = F.max(F.struct("retrieved_at", "occupancy", "alert_level")).alias("last")
    g = traffic.filter(F.col("datestamp").isNotNull()).groupBy(*KEY).agg(last)
    return g.select(*KEY, "last.retrieved_at", "last.occupancy", "last.alert_level")


def current_hours(traffic: DataFrame) -> DataFrame:
    """Current forecast rows for the hours 0-23 only."""
    return current_forecast(traffic.filter(F.col("hour").between(0, 23)))


def forecast_revisions(traffic: DataFrame) -> DataFrame:
    """How often and how far each forecast hour changed across its versions."""
    v = _versions(traffic)
    w = Window.partitionBy(*KEY).orderBy("retrieved_at")
    prev = F.lag("alert_level").over(w)
    changed = F.when(
        F.row_number().over(w) > 1, (~prev.eqNullSafe(F.col("alert_level"))).cast("int")
    ).otherwise(0)
    marked = v.withColumn("changed", changed)
    g = marked.groupBy(*KEY).agg(
        F.count("*").alias("versions"),
        F.sum("changed").cast("bigint").alias("alert_changes"),
        F.min(F.struct("retrieved_at", "alert_level")).alias("first"),
        F.max(F.struct("retrieved_at", "alert_level")).alias("last"),
        F.min("occupancy").alias("min_occupancy"),
        F.max("occupancy").alias("max_occupancy"),
    )
    return g.select(
        *KEY, "versions", "alert_changes",
        F.col("first.alert_level").alias("first_alert"),
        F.col("last.alert_level").alias("last_alert"),
        "min_occupancy", "max_occupancy",
    )


def forecast_lead_drift(traffic: DataFrame) -> DataFrame:
    """Distance of each version from the key's final version, by lead time in days."""
    v = _versions(traffic.filter(F.col("hour").between(0, 23)))
    final = F.max(F.struct("retrieved_at", "occupancy")).over(Window.partitionBy(*KEY))
    d = v.withColumn("final", final["occupancy"]).withColumns(
        {
            "lead_days": F.datediff("datestamp", F.to_date("retrieved_at")),
            "err": F.abs(F.col("occupancy") - F.col("final")),
        }
    )
    return d.groupBy("site", "lead_days").agg(
        F.count("*").alias("pairs"),
        F.avg("err").alias("mean_abs_diff"),
        F.max("err").alias("max_abs_diff"),
    )


def peak_forecast_hour(traffic: DataFrame) -> DataFrame:
    """Busiest hour of each site and forecast day in the current forecast (ties: lowest hour)."""
    cur = current_hours(traffic)
    g = cur.groupBy("site", "datestamp").agg(
        F.max(F.struct("occupancy", (-F.col("hour")).alias("neg_hour"), "alert_level")).alias("b")
    )
    return g.select(
        "site", "datestamp", (-F.col("b.neg_hour")).cast("int").alias("hour"),
        F.col("b.occupancy").alias("occupancy"), F.col("b.alert_level").alias("alert_level"),
    )


def alert_level_rollup(traffic: DataFrame) -> DataFrame:
    """Current forecast hours by site and alert level, with every subtotal (a cube)."""
    g = current_forecast(traffic).cube("site", "alert_level").agg(
        F.grouping("site").alias("gs"), F.grouping("alert_level").alias("ga"),
        F.count("*").alias("hours"),
    )
    return g.select(
        "site", "alert_level", (F.col("gs") == 1).alias("all_sites"),
        (F.col("ga") == 1).alias("all_levels"), "hours",
    )


def red_streaks(traffic: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive RED hours in each site's current forecast."""
    red = current_hours(traffic).filter(F.col("alert_level") == "RED")
    red = red.withColumn("start", at_hour(F.col("datestamp"), F.col("hour")))
    w = Window.partitionBy("site").orderBy("start")
    # consecutive hours share (hour index - row number)
    keyed = red.withColumn(
        "grp", F.floor(epoch_micros(F.col("start")) / HOUR_MICROS) - F.row_number().over(w)
    )
    g = keyed.groupBy("site", "grp").agg(
        F.min("start").alias("streak_start"), F.max("start").alias("last"),
        F.count("*").alias("hours"),
    )
    return g.select(
        "site", "streak_start",
        (F.col("last") + F.make_dt_interval(F.lit(0), F.lit(1))).alias("streak_end"),
        "hours",
    )


def weekly_red_hours(traffic: DataFrame) -> DataFrame:
    """Current forecast hours and RED hours per site and ISO week (weeks start Monday)."""
    cur = current_hours(traffic)
    week = F.date_sub(F.col("datestamp"), F.weekday("datestamp"))
    return cur.groupBy("site", week.alias("week_start")).agg(
        F.count("*").alias("forecast_hours"),
        F.count(F.when(F.col("alert_level") == "RED", 1)).alias("red_hours"),
    )


def top_busy_hours(traffic: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest hours of each site's current forecast, ranked 1..k.

    Two steps: each forecast day keeps its own top ``k``, then each site ranks those candidates; a site's top ``k`` is always
    among its days' top ``k``, and the per-site step sees at most ``k`` rows per day.
    """
    cur = current_hours(traffic)
    order = [F.desc("occupancy"), F.asc("hour")]
    per_day = cur.withColumn(
        "day_rank", F.row_number().over(Window.partitionBy("site", "datestamp").orderBy(*order))
    ).filter(F.col("day_rank") <= k)
    w = Window.partitionBy("site").orderBy(
        F.desc("occupancy"), F.asc("datestamp"), F.asc("hour")
    )
    ranked = per_day.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("site", F.col("rank").cast("int"), "datestamp", "hour", "occupancy",
                         "alert_level")


def alert_consistency(traffic: DataFrame) -> DataFrame:
    """Occupancy range under each alert level text exactly as stored."""
    return traffic.groupBy("alert_level").agg(
        F.count("*").alias("rows"),
        F.min("occupancy").alias("min_occupancy"),
        F.max("occupancy").alias("max_occupancy"),
        F.avg("occupancy").alias("avg_occupancy"),
    )


def forecast_vs_observed(traffic: DataFrame, observed: DataFrame) -> DataFrame:
    """Current forecast ratio of each hour beside the ratio observed in the car parks.

    ``observed`` is ``occupancy.observed_ratios`` of the parking history.
    """
    cur = current_forecast(traffic).select(*KEY, F.col("occupancy").alias("forecast_occupancy"))
    j = cur.join(observed, KEY, "inner")
    return j.select(
        *KEY, "forecast_occupancy", "observed_ratio", "runs",
        (F.col("forecast_occupancy") - F.col("observed_ratio")).alias("diff"),
    )


def compact_forecast(traffic: DataFrame) -> DataFrame:
    """The versioned forecast as changes only: one row for each unbroken sequence of versions
    with the same values, valid from its first version to the first of the next sequence.

    ``forecast_at`` looks up any past moment in the result.
    """
    by_time = Window.partitionBy(*KEY).orderBy("retrieved_at")
    every = Window.partitionBy(*KEY)
    values = F.struct("occupancy", "alert_level")
    numbered = _versions(traffic).withColumns({
        "nth": F.row_number().over(by_time), "of": F.count(F.lit(1)).over(every),
        "same": F.lag(values).over(by_time).eqNullSafe(values)})
    starts = numbered.where("nth = 1 or not same")
    return starts.select(*KEY, F.col("retrieved_at").alias("valid_from"), F.lead("retrieved_at").over(by_time).alias("valid_to"),
                         "occupancy", "alert_level",
                         (F.coalesce(F.lead("nth").over(by_time), F.col("of") + 1) - F.col("nth")).cast("bigint").alias("versions"))


def forecast_at(compacted: DataFrame, moment: str) -> DataFrame:
    """The forecast of every site, day and hour as it stood at ``moment`` (local time)."""
    at = ntz_literal(moment)
    return compacted.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
        .select(*KEY, "occupancy", "alert_level")


def forecast_accuracy_by_lead(traffic: DataFrame, observed: DataFrame) -> DataFrame:
    """Error of every forecast version against the ratio later observed, by site and days ahead.

    Versions count up to the hour they are about. ``observed`` is ``occupancy.observed_ratios``.
    """
    ahead = traffic.where(F.col("hour").between(0, 23) & (F.col("retrieved_at") < at_hour(F.col("datestamp"), F.col("hour"))))
    # Partitioned as the join needs it, which also serves the versions: one shuffle of the forecasts.
    # The last of a version's rows is found by sorting, which the join needs as well: nearly every row
    # is a version of its own, so a hash table of them would take several times the memory.
    following = F.lead("retrieved_at").over(Window.partitionBy(*KEY).orderBy("retrieved_at", "occupancy"))
    versions = ahead.repartition(*KEY).withColumn("following", following) \
        .where(F.col("following").isNull() | (F.col("following") > F.col("retrieved_at")))
    error = F.col("occupancy") - F.col("observed_ratio")
    return versions.join(observed.select(*KEY, "observed_ratio"), KEY) \
        .groupBy("site", F.datediff("datestamp", F.to_date("retrieved_at")).alias("lead_days")).agg(
            F.count(F.lit(1)).alias("pairs"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"))


def known_a_day_before(traffic: DataFrame, rates: DataFrame) -> DataFrame:
    """The observations of ``occupancy.known_rates`` with the forecast of their hour as it stood 24
    hours before each of them.

    Versions and observations of an hour are sorted together, so no version is paired with every
    observation.
    """
    start = at_hour(F.col("datestamp"), F.col("hour"))
    early = traffic.where(F.col("hour").between(0, 23) & (F.col("retrieved_at") < shift_hours(start, -23)))
    versions = early.select(*KEY, F.col("retrieved_at").alias("at"), F.lit(0).alias("asks"), "occupancy",
                            F.struct("occupancy").alias("version"))
    t = F.col("retrieved_at")
    asked = rates.select("site", F.to_date(t).alias("datestamp"), F.hour(t).alias("hour"), shift_hours(t, -24).alias("at"),
                         F.lit(1).alias("asks"), F.struct("car_park", "retrieved_at", "rate", "last_rate", "usual_rate").alias("seen"))
    so_far = Window.partitionBy(*KEY).orderBy("at", "asks", "occupancy").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = versions.unionByName(asked, allowMissingColumns=True).withColumn("last", F.last("version", ignorenulls=True).over(so_far))
    return both.where("asks = 1").select("site", "seen.car_park", "seen.retrieved_at", "seen.rate",
                                         F.col("last.occupancy").alias("forecast"), "seen.last_rate", "seen.usual_rate")


def notice_before_full(traffic: DataFrame, episodes: DataFrame) -> DataFrame:
    """Whether the forecast had warned of each time a car park filled up, and for how long.

    ``episodes`` is ``occupancy.full_episodes``. The forecast warned if the last version before the
    episode is RED for its hour; the warning dates from the first of the unbroken RED versions
    that end there.
    """
    full = episodes.where(F.col("car_park").isin(*EXPECTED_CAR_PARKS)).select(
        "site", "car_park", "episode_start", F.to_date("episode_start").alias("datestamp"), F.hour("episode_start").alias("hour"))
    in_time = traffic.where(F.col("hour").between(0, 23) & (F.col("retrieved_at") < at_hour(F.col("datestamp"), F.col("hour") + 1)))
    # Partitioned as the join needs it, which also serves the versions and their order.
    versions = in_time.repartition(*KEY).groupBy(*KEY, "retrieved_at").agg(F.max(F.struct("occupancy", "alert_level")).alias("v")) \
        .withColumn("red", F.coalesce(F.col("v.alert_level") == "RED", F.lit(False)))
    by_time = Window.partitionBy(*KEY).orderBy("retrieved_at")
    turned = versions.withColumn("turned_red", F.when(F.col("red") & ~F.lag("red", 1, False).over(by_time), F.col("retrieved_at")))
    since = F.last("turned_red", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    warnings = turned.select(*KEY, "retrieved_at", F.when(F.col("red"), since).alias("since"))
    before = full.join(warnings, KEY, "left").withColumn(
        "version", F.when(F.col("retrieved_at") < F.col("episode_start"), F.struct("retrieved_at", "since")))
    found = before.groupBy("site", "car_park", "episode_start").agg(F.count("version").alias("versions"), F.max("version").alias("last"))
    warned_since = F.col("last.since")
    return found.select(
        "site", "car_park", "episode_start", "versions", F.when(F.col("versions") > 0, warned_since.isNotNull()).alias("warned"),
        warned_since.alias("warned_since"),
        F.floor((epoch_micros(F.col("episode_start")) - epoch_micros(warned_since)) / 60_000_000).alias("notice_minutes"))
