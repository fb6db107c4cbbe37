"""Region maps: which car-park letter each region id stands for, per run.

The directions page of a run names its car parks as literal id/name pairs. The first pair
given for an id wins. A run uses its page's map when the page has any pair, otherwise the
whole fixed fallback map of its site; the two are never mixed. The page map is computed in
the run's own row (no join); the fallback map is joined per site from a size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.text import EXPECTED_CAR_PARKS, REGION_PAIR_PATTERN
from parkwatch.operators import ordered


def page_pairs(page: Column) -> Column:
    """All region pairs in a page, in order: array<struct<pos, region_id, region_name, letter>>.

    The page is scanned once for whole matches; each short match is then split into its
    two groups.
    """
    pattern = F.lit(REGION_PAIR_PATTERN)
    matches = F.regexp_extract_all(page, pattern, F.lit(0))

    def pair(m: Column, i: Column) -> Column:
        name = F.regexp_extract(m, REGION_PAIR_PATTERN, 2)
        return F.struct(
            i.alias("pos"),
            F.regexp_extract(m, REGION_PAIR_PATTERN, 1).alias("region_id"),
            name.alias("region_name"),
            F.substring(name, 1, 1).alias("letter"),
        )

    return F.transform(matches, pair)


def first_pairs(pairs: Column) -> Column:
    """Keep, for each region id, only its first pair (lowest position)."""
    ids = F.transform(pairs, lambda x: x["region_id"])
    return F.filter(pairs, lambda x: F.array_position(ids, x["region_id"]) == x["pos"] + 1)


def first_labels(pairs: Column) -> Column:
    """The letter a page gives each region id, from its ``page_pairs``: array<struct<region_id, letter>>."""
    return F.transform(first_pairs(pairs), lambda x: F.struct(x["region_id"].alias("region_id"), x["letter"].alias("letter")))


def page_labels(captures: DataFrame) -> DataFrame:
    """``run_id, site, captured_at, labels`` of every capture; the page is scanned once."""
    pairs = captures.select("run_id", "site", "captured_at", page_pairs(F.col("page_body")).alias("pairs"))
    return pairs.select("run_id", "site", "captured_at", first_labels(F.col("pairs")).alias("labels"))


def fallback_maps(fallback: DataFrame) -> DataFrame:
    """One row per site: its fallback pairs array<struct<region_id, car_park>>, copies removed."""
    return fallback.groupBy("site").agg(
        F.array_sort(
            F.array_distinct(F.collect_list(F.struct("region_id", "car_park")))
        ).alias("fallback_pairs")
    )


def with_run_map(runs: DataFrame, fallback: DataFrame) -> DataFrame:
    """Add each run's page pairs, fallback pairs and resolved map.

    Added columns: page_pairs, fallback_pairs, map_source ('page'/'fallback'), map_ids and
    map_letters (parallel arrays; array_position gives the first match, so the first pair
    per id wins).
    """
    fb = fallback_maps(fallback)
    d = runs.withColumn("page_pairs", page_pairs(F.col("page_body"))).join(fb, "site", "left")
    use_page = F.coalesce(F.size(F.col("page_pairs")) > 0, F.lit(False))
    return d.withColumns(
        {
            "map_source": F.when(use_page, F.lit("page")).otherwise(F.lit("fallback")),
            "map_ids": F.when(
                use_page, F.transform("page_pairs", lambda x: x["region_id"])
            ).otherwise(F.transform("fallback_pairs", lambda x: x["region_id"])),
            "map_letters": F.when(
                use_page, F.transform("page_pairs", lambda x: x["letter"])
            ).otherwise(F.transform("fallback_pairs", lambda x: x["car_park"])),
        }
    )


def extract_regions(captures: DataFrame) -> DataFrame:
    """One row per region pair found in each run's page, with its 0-based position."""
    return captures.select("run_id", F.inline(page_pairs(F.col("page_body")))).select(
        "run_id", "pos", "region_id", "region_name", "letter"
    )


def _site_pairs(captures: DataFrame) -> DataFrame:
    return captures.select(
        "run_id", "site", "captured_at", F.inline(page_pairs(F.col("page_body")))
    )


def first_region_label(captures: DataFrame) -> DataFrame:
    """One row per run and region id: the letter of the id's first pair in the page."""
    return captures.select(
        "run_id", F.inline(first_pairs(page_pairs(F.col("page_body"))))
    ).select("run_id", "region_id", "letter")


def resolve_region_map(labelled: DataFrame) -> DataFrame:
    """Each accepted parking run's map rows, with the source they came from.

    ``labelled`` is the output of ``feeds.labelled_runs``.
    """
    d = labelled
    page = F.transform(
        first_pairs(F.col("page_pairs")),
        lambda x: F.struct(x["region_id"].alias("region_id"), x["letter"].alias("letter")),
    )
    fb = F.transform(
        F.col("fallback_pairs"),
        lambda x: F.struct(x["region_id"].alias("region_id"), x["car_park"].alias("letter")),
    )
    chosen = F.when(F.col("parking_accepted"),
                    F.when(F.col("map_source") == "page", page).otherwise(fb))
    return d.select("run_id", "map_source", F.inline(chosen)).select(
        "run_id", "region_id", "letter", F.col("map_source").alias("source")
    )


def unknown_regions(labelled: DataFrame) -> DataFrame:
    """Each accepted parking element whose id is not in its run's map (labelled '?')."""
    d = labelled.select(
        "run_id", "site", "retrieved_at", "map_source", F.inline("elements")
    )
    return d.filter(F.col("car_park") == "?").select(
        "run_id", "pos", "site", "retrieved_at", "region_id", "map_source"
    )


def region_name_catalog(captures: DataFrame) -> DataFrame:
    """Every name each page gave each region id, with run count and first/last capture.

    Pairs are de-duplicated within each run's row first, so runs are counted with a plain
    count in one aggregation.
    """
    pairs = F.array_distinct(F.transform(
        page_pairs(F.col("page_body")),
        lambda x: F.struct(x["region_id"].alias("region_id"), x["region_name"].alias("region_name")),
    ))
    per_run = captures.select("site", "captured_at", F.inline(pairs))
    return per_run.groupBy("site", "region_id", "region_name").agg(
        F.count("*").alias("runs"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )


def region_label_history(captures: DataFrame) -> DataFrame:
    """Validity intervals of the letter pages gave each region id (slowly changing history).

    Consecutive runs (by capture time, then run id) giving an id the same letter form one
    interval; the next run giving another letter closes it.
    """
    firsts = captures.select(
        "run_id", "site", "captured_at", F.inline(first_pairs(page_pairs(F.col("page_body"))))
    ).select("site", "region_id", "letter", "captured_at", "run_id")
    firsts = firsts.withColumn("day", F.to_date("captured_at")).repartition(
        "site", "region_id", "day")
    keys, order = ["site", "region_id"], ["captured_at", "run_id"]
    # the previous mention and the running island number are computed per id and day with
    # values carried from earlier days, so a heavily polled site is not sorted in one task
    prev = ordered.previous_across_chunks(firsts, keys, "day", order, "letter", "prev")
    starts = prev.withColumn(
        "starts", F.coalesce(F.col("prev") != F.col("letter"), F.lit(True)).cast("int"))
    marked = ordered.chunked_running_sum(starts, keys, "day", order, "starts", "island")
    islands = marked.groupBy("site", "region_id", "island").agg(
        F.first("letter").alias("letter"),
        F.min(F.struct("captured_at", "run_id"))["captured_at"].alias("valid_from"),
        F.count("*").alias("runs"),
    )
    w2 = Window.partitionBy("site", "region_id").orderBy("island")
    return islands.select(
        "site",
        "region_id",
        "letter",
        "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"),
        "runs",
    )


def unknown_region_catalog(labelled: DataFrame, captures: DataFrame,
                           fallback: DataFrame) -> DataFrame:
    """Region ids that could not be labelled, per site, to help update the fallback map.

    ``in_fallback``: the site's fallback map has the id; ``in_any_page``: some page of the
    same site names it.
    """
    # unknown ids of each run with their number of rows, counted within the run's row
    ids = F.transform(
        F.filter("elements", lambda e: (e["car_park"] == "?") & e["region_id"].isNotNull()),
        lambda e: e["region_id"])
    per_run = labelled.select("site", "captured_at", ids.alias("ids")).select(
        "site", "captured_at",
        F.inline(F.transform(F.array_distinct("ids"), lambda i: F.struct(
            i.alias("region_id"),
            F.size(F.filter("ids", lambda x: x == i)).alias("n")))),
    )
    g = per_run.groupBy("site", "region_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("*").alias("runs"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )
    in_fb = fallback.select("site", "region_id").distinct().withColumn("in_fallback", F.lit(True))
    in_page = (
        _site_pairs(captures).select("site", "region_id").distinct()
        .withColumn("in_any_page", F.lit(True))
    )
    j = g.join(in_fb, ["site", "region_id"], "left").join(in_page, ["site", "region_id"], "left")
    return j.select(
        "site", "region_id", "rows", "runs", "first_seen", "last_seen",
        F.coalesce("in_fallback", F.lit(False)).alias("in_fallback"),
        F.coalesce("in_any_page", F.lit(False)).alias("in_any_page"),
    )


def refreshed_fallback(captures: DataFrame, fallback: DataFrame) -> DataFrame:
    """The fallback map brought up to date: ``site, region_id, car_park, page_run_id``.

    A page is complete when it names at least one id for each of A, B, C, E and F. The newest
    complete page of a site replaces the site's whole map, but for D, which is private; sites
    without one keep their entries, whose ``page_run_id`` is NULL. Page and old entries are
    never mixed within a site.
    """
    public = F.filter("labels", lambda x: x["letter"].isin(*EXPECTED_CAR_PARKS))
    complete = F.size(F.array_distinct(F.transform("labels", lambda x: x["letter"]))) == len(EXPECTED_CAR_PARKS)
    # One plain aggregate: Spark keeps one page per site and task before it shuffles anything.
    newest = F.max(F.when(complete, F.struct("captured_at", "run_id", "labels"))).alias("page")
    pages = page_labels(captures).withColumn("labels", public).groupBy("site").agg(newest).where("page is not null")
    fresh = pages.select("site", F.col("page.run_id").alias("page_run_id"), F.inline("page.labels")) \
        .select("site", "region_id", F.col("letter").alias("car_park"), "page_run_id")
    old = fallback.groupBy("site", "region_id").agg(F.min("car_park").alias("car_park"))
    kept = old.join(pages.select("site"), "site", "left_anti").withColumn("page_run_id", F.lit(None).cast("bigint"))
    return fresh.unionByName(kept)


def car_park_region_changes(captures: DataFrame, fallback: DataFrame) -> DataFrame:
    """Runs whose page gives a letter other region ids than the page before that named it.

    Whole sets of ids are compared, in capture order; a change back is a change. ``in_fallback``
    tells whether the site's fallback map already has every new id under that letter.
    """
    letters = F.array_distinct(F.transform("labels", lambda x: x["letter"]))
    sets = page_labels(captures).withColumn("letters", letters).select("run_id", "site", "captured_at", F.inline(F.transform("letters", lambda letter: F.struct(
        letter.alias("letter"),
        F.array_sort(F.transform(F.filter("labels", lambda x: x["letter"] == letter), lambda x: x["region_id"])).alias("ids")))))
    sets = sets.withColumns({"day": F.to_date("captured_at"), "seen": F.struct("ids", "captured_at")}) \
        .repartition("site", "letter", "day")
    # By day with values carried over, so that a heavily polled site is not sorted in one task.
    compared = ordered.previous_across_chunks(sets, ["site", "letter"], "day", ["captured_at", "run_id"], "seen", "before")
    changed = compared.where("before.ids != ids")
    known = fallback.groupBy("site", F.col("car_park").alias("letter")).agg(F.collect_set("region_id").alias("known"))
    return changed.join(known, ["site", "letter"], "left").select(
        "site", "letter", "run_id", F.col("captured_at").alias("changed_at"), F.col("before.captured_at").alias("last_seen_at"),
        F.col("before.ids").alias("old_region_ids"), F.col("ids").alias("new_region_ids"),
        F.coalesce(F.size(F.array_except("ids", "known")) == 0, F.lit(False)).alias("in_fallback"))
