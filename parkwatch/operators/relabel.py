"""Letters for car parks that their own run could not name.

A run labels its region ids with its page or, without one, with the site's fallback map. When
that page is partial or the map stale, ids stay ``?``, although other pages of the site name
them. The nearest such page gives the letter: the last one before the run, else the first after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.functions.text import UNKNOWN_CAR_PARK
from parkwatch.operators import ordered
from parkwatch.operators.regions import first_labels

COLUMNS = ["run_id", "pos", "site", "retrieved_at", "car_park", "label_source", "occupied", "vacant",
           "total_occupied", "total_vacant"]


def runs_to_repair(labelled: DataFrame) -> DataFrame:
    """What the repair needs of ``feeds.labelled_runs``, without the raw bodies: each run's
    elements, with the letter that the site's fallback map has for their id, and its page's labels."""
    def with_fallback(e: Column) -> Column:
        entries = F.filter("fallback_pairs", lambda x: x["region_id"] == e["region_id"])
        return e.withField("fallback_letter", F.get(entries, F.lit(0))["car_park"])

    return labelled.select("run_id", "site", "captured_at", "retrieved_at", "total_occupied", "total_vacant",
                           F.transform("elements", with_fallback).alias("elements"),
                           first_labels(F.col("page_pairs")).alias("page_labels"))


def repaired_labels(runs: DataFrame) -> DataFrame:
    """Every car-park element of ``runs_to_repair`` with its letter and ``label_source``.

    ``run`` marks labels that the run itself gave, ``page`` those of another page of the site,
    ``fallback`` those of its fallback map, and ``none`` ids that nothing names, which stay
    ``?`` like null ids. ``runs`` is read three times, so pass a stored table.
    """
    elements = runs.select("run_id", "site", "captured_at", "retrieved_at", "total_occupied", "total_vacant",
                           F.inline("elements"))
    searched = (F.col("car_park") == UNKNOWN_CAR_PARK) & F.col("region_id").isNotNull()
    unknown = elements.where(searched)
    own = elements.where(~searched).withColumn(
        "label_source", F.when(F.col("car_park") == UNKNOWN_CAR_PARK, "none").otherwise("run"))
    # Few ids are ever unknown; only their mentions are sorted.
    mentions = runs.select("run_id", "site", "captured_at", F.inline("page_labels")) \
        .join(unknown.select("site", "region_id").distinct(), ["site", "region_id"], "left_semi")
    events = unknown.unionByName(mentions, allowMissingColumns=True) \
        .withColumn("day", F.to_date("captured_at")).repartition("site", "region_id", "day")
    found = ordered.nearest_across_chunks(events, ["site", "region_id"], "day", ["captured_at", "run_id"],
                                          "letter", "before", "after").where("car_park is not null")
    page = F.coalesce("before", "after")
    repaired = found.withColumns({
        "car_park": F.coalesce(page, "fallback_letter", F.lit(UNKNOWN_CAR_PARK)),
        "label_source": F.when(page.isNotNull(), "page").when(F.col("fallback_letter").isNotNull(), "fallback")
        .otherwise("none")})
    return own.select(*COLUMNS).unionByName(repaired.select(*COLUMNS))
