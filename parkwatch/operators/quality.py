"""Data-quality counts and de-duplication of the stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.text import ALERT_LEVELS, EXPECTED_CAR_PARKS, UNKNOWN_CAR_PARK


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per distinct history row (rows equal in every column, nulls included)."""
    return history.dropDuplicates()


def _report(table: str, history: DataFrame, checks: dict) -> DataFrame:
    """Counts of failing rows per check and of duplicate rows, from one aggregation.

    Rows are first grouped by all their columns (equal rows, nulls included, become one
    group with its multiplicity n, combined map-side); every check is a function of the
    columns, so the counts are sums of n over the groups that fail it, and the duplicates
    are the sum of n - 1.
    """
    per_row = history.groupBy(*history.columns).agg(F.count("*").alias("_n"))
    n = F.col("_n")
    counts = per_row.agg(
        F.sum(n).alias("total"),
        *[F.sum(F.when(cond, n).otherwise(0)).alias(name) for name, cond in checks.items()],
        F.sum(n - 1).alias("duplicate_rows"),
    )
    names = list(checks) + ["duplicate_rows"]
    entries = [F.struct(F.lit(c).alias("check"), F.col(c).alias("failing")) for c in names]
    return counts.select(
        F.lit(table).alias("table_name"), F.coalesce("total", F.lit(0)).alias("total"),
        F.inline(F.array(*entries)),
    ).select("table_name", "check", F.coalesce(F.col("failing"), F.lit(0)).cast("bigint")
             .alias("failing"), F.col("total").cast("bigint"))


def history_quality_report(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Rows failing each data-quality check on both histories (every check listed)."""
    p = F.col
    parking_checks = {
        "null_occupied": p("occupied").isNull(),
        "null_vacant": p("vacant").isNull(),
        "null_totals": p("total_occupied").isNull() | p("total_vacant").isNull(),
        "negative_vacant": p("vacant") < 0,
        "unknown_car_park": p("car_park") == UNKNOWN_CAR_PARK,
        "unexpected_car_park": ~F.coalesce(
            p("car_park").isin(*EXPECTED_CAR_PARKS, UNKNOWN_CAR_PARK), F.lit(False)),
    }
    traffic_checks = {
        "null_datestamp": p("datestamp").isNull(),
        "hour_out_of_range": ~F.coalesce(p("hour").between(0, 23), F.lit(False)),
        "occupancy_above_one": p("occupancy") > 1.0,
        "bad_alert_level": ~F.coalesce(p("alert_level").isin(*ALERT_LEVELS), F.lit(False)),
    }
    return _report("parking_history", parking, parking_checks).unionByName(
        _report("traffic_history", traffic, traffic_checks)
    )
