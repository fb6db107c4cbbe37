"""Models against brute force or held-out checks; approximate aggregates within bounds."""

import math
import os
import random

from pyspark.sql import functions as F

from parkwatch.operators import feeds, models, occupancy, sampling
from parkwatch.sources.tables import read_table


def brute_force_thresholds(rows):
    train = [r for r in rows if r[1] in ("GREEN", "YELLOW", "RED")]
    values = sorted({r[0] for r in train})
    best = None
    for a in values:
        for b in values:
            if a > b:
                continue
            err = sum(1 for o, lvl in train
                      if ("GREEN" if o < a else "RED" if o >= b else "YELLOW") != lvl)
            if best is None or (err, a, b) < best:
                best = (err, a, b)
    return best, len(train)


def test_alert_thresholds_match_brute_force(spark):
    for seed in range(3):
        rng = random.Random(seed)
        # odd rows: lower-case and null levels are not training rows
        rows = [(round(rng.random() * 1.2, 2), rng.choice(["GREEN", "YELLOW", "RED", "red", None]))
                for _ in range(150)]
        df = spark.createDataFrame(rows, "occupancy double, alert_level string")
        got = models.alert_threshold_model(df).collect()[0]
        (err, a, b), n = brute_force_thresholds(rows)
        assert (got.yellow_from, got.red_from, got.rows) == (a, b, n)
        assert math.isclose(got.accuracy, 1 - err / n)


def test_daily_clusters_separate_distinct_shapes(spark):
    import datetime as dt
    rows = []
    for day in range(20):
        date = dt.datetime(2024, 3, 1) + dt.timedelta(days=day)
        busy_evening = day % 2 == 0
        for h in range(24):
            occ = (90 if h >= 17 else 10) if busy_evening else (90 if h < 7 else 10)
            rows.append((f"S{day % 3}", date + dt.timedelta(hours=h), "A", occ, 100 - occ, 0, 0))
    df = spark.createDataFrame(
        rows, "site string, retrieved_at timestamp_ntz, car_park string, occupied long, "
              "vacant long, total_occupied long, total_vacant long")
    out = models.daily_profile_clusters(df, k=2).collect()
    by_shape = {}
    for r in out:
        by_shape.setdefault(r.local_date.day % 2 == 1, set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_shape.values())
    assert by_shape[True] != by_shape[False]


def test_forecast_model_covers_every_car_park(spark, tables_root):
    hist = read_table(spark, os.path.join(tables_root, "sf0.01"), "parking_history")
    out = models.occupancy_forecast_model(hist, horizon_hours=6)
    pairs = hist.filter(F.col("occupied").isNotNull() & (F.col("occupied") + F.col("vacant") > 0)
                        ).select("site", "car_park").distinct().count()
    assert out.count() == pairs * 6
    row = out.first()
    assert row.holdout_rmse >= 0 and row.profile_rmse >= 0


def test_forecast_model_beats_the_profile(spark, tables_root):
    hist = read_table(spark, os.path.join(tables_root, "sf0.1"), "parking_history")
    row = models.occupancy_forecast_model(hist).first()
    assert row.holdout_rmse < row.profile_rmse


def test_few_distinct_ids_are_counted_exactly(spark):
    ids = spark.range(20000).select(
        F.col("id").alias("site"), F.explode(F.sequence(F.lit(1), F.col("id") % 10 + 1)).alias("n"))
    ids = ids.select("site", F.concat_ws("-", "site", "n").alias("region_id"))
    got = sampling.approx_distinct_region_ids(ids)
    assert got.filter("approx_ids <> site % 10 + 1").count() == 0


def test_quantiles_within_rank_error(spark, tables_root):
    hist = read_table(spark, os.path.join(tables_root, "odd"), "parking_history")
    got = occupancy.approx_occupancy_quantiles(hist).collect()
    values = {}
    for r in hist.filter(F.col("occupied").isNotNull()).select("site", "car_park", "occupied").collect():
        values.setdefault((r.site, r.car_park), []).append(r.occupied)
    for r in got:
        vs = sorted(values[(r.site, r.car_park)])
        n = len(vs)
        assert r.observations == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vs if x < v)
            at_most = sum(1 for x in vs if x <= v)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_approx_distinct_ids_close_to_exact(spark, tables_root):
    caps = read_table(spark, os.path.join(tables_root, "sf0.01"), "captures")
    elements = feeds.parking_elements(caps)
    got = {r.site: r.approx_ids for r in sampling.approx_distinct_region_ids(elements).collect()}
    exact = {r.site: r.n for r in elements.filter(F.col("region_id").isNotNull())
             .groupBy("site").agg(F.count_distinct("region_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert got[site] == n if n <= 10 else abs(got[site] - n) <= 0.05 * n


def test_sample_is_reproducible_and_sized(spark):
    df = spark.range(0, 200000).select(F.col("id").alias("run_id"),
                                       (F.col("id") % 3).cast("string").alias("site"))
    a = sampling.sample_runs(df, 0.01, seed=5)
    b = sampling.sample_runs(df.repartition(17), 0.01, seed=5)
    assert sorted(r.run_id for r in a.collect()) == sorted(r.run_id for r in b.collect())
    for r in a.groupBy("site").count().collect():
        n = 200000 / 3
        assert abs(r["count"] - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    c = sampling.sample_runs(df, 0.01, seed=6)
    assert sorted(r.run_id for r in c.collect()) != sorted(r.run_id for r in a.collect())


def test_forecast_model_learns_a_daily_pattern(spark):
    import datetime as dt

    rng = random.Random(3)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for h in range(24 * 60):
        t = start + dt.timedelta(hours=h)
        for cp, peak in (("A", 14), ("B", 20)):
            rate = 0.2 + 0.6 * math.exp(-((t.hour - peak) ** 2) / 8) + rng.uniform(-0.02, 0.02)
            occ = int(rate * 1000)
            rows.append(("S", t, cp, occ, 1000 - occ, 0, 0))
    df = spark.createDataFrame(
        rows, "site string, retrieved_at timestamp_ntz, car_park string, occupied long, "
              "vacant long, total_occupied long, total_vacant long")
    out = models.occupancy_forecast_model(df, horizon_hours=24, holdout_days=7)
    row = out.first()
    # the spread of the rates is about 0.25; held-out error must be near the noise level
    assert row.holdout_rmse < 0.05
    preds = {(r.car_park, r.forecast_hour.hour): r.predicted_rate for r in out.collect()}
    assert preds[("A", 14)] > preds[("A", 3)] + 0.3 and preds[("B", 20)] > preds[("B", 8)] + 0.3
