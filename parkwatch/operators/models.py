"""Models learnt from the histories: alert cut points, daily shapes, occupancy forecasts.

Training runs on Spark: aggregations and Spark ML estimators, never a collect of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwatch.functions.clock import ntz_literal
from parkwatch.functions.text import ALERT_LEVELS
from parkwatch.operators import ordered


def alert_threshold_model(traffic: DataFrame) -> DataFrame:
    """The two occupancy cut points that best separate GREEN, YELLOW and RED.

    Prediction: GREEN below ``yellow_from``, RED from ``red_from``, YELLOW between, with
    yellow_from <= red_from, both observed occupancy values. With G(v), Y(v), R(v) the
    counts of each level below v, the errors of a pair (a, b) are
    ``[Y(a) - G(a)] + [R(b) - Y(b)] + |G| + |Y|``: a term in a plus a term in b. So the exact
    optimum is, for every b, the best a <= b (a running minimum) plus the term in b, with
    no pair enumeration. The distinct values are range-partitioned; each partition computes
    its running counts and minimum locally, and a one-row-per-partition summary supplies
    the counts and minimum carried in from the partitions before it. Ties go to the
    smallest yellow_from, then the smallest red_from.
    """
    d = traffic.filter(F.col("alert_level").isin(*ALERT_LEVELS))
    per_value = d.groupBy("occupancy").agg(
        F.count(F.when(F.col("alert_level") == "GREEN", 1)).alias("g"),
        F.count(F.when(F.col("alert_level") == "YELLOW", 1)).alias("y"),
        F.count(F.when(F.col("alert_level") == "RED", 1)).alias("r"),
    )
    pid = ordered.PID
    ranged = ordered.range_partitioned(per_value, "occupancy")

    # within each range partition: exclusive running counts, the local terms and the
    # running minimum of the term in a (one sort)
    w = Window.partitionBy(pid).orderBy("occupancy")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        pid, "occupancy", "g", "y", "r",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"l{c}") for c in "gyr"],
    ).withColumns({
        "lf": F.col("ly") - F.col("lg"),
        "lgb": F.col("lr") - F.col("ly"),
    }).withColumn("lbest", F.min(F.struct("lf", F.col("occupancy").alias("a"))).over(upto))

    # one row per partition: its totals and local minimum; carries from the partitions
    # before it (a table with one row per partition)
    summary = local.groupBy(pid).agg(
        F.sum("g").alias("tg"), F.sum("y").alias("ty"), F.sum("r").alias("tr"),
        F.min(F.struct("lf", F.col("occupancy").alias("a"))).alias("mf"),
    )
    cw = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        pid, "mf",
        *[F.coalesce(F.sum(f"t{c}").over(cw), F.lit(0)).alias(f"c{c}") for c in "gyr"],
    )
    carry = carry.withColumn("pmin", F.struct(
        (F.col("cy") - F.col("cg") + F.col("mf.lf")).alias("f"), F.col("mf.a").alias("a")))
    carry = carry.withColumn("cmin", F.min("pmin").over(cw))

    j = local.join(F.broadcast(carry.select(pid, "cg", "cy", "cr", "cmin")), pid)
    here = F.struct((F.col("cy") - F.col("cg") + F.col("lbest.lf")).alias("f"),
                    F.col("lbest.a").alias("a"))
    best = F.when(F.col("cmin").isNull() | (here < F.col("cmin")), here).otherwise(F.col("cmin"))
    total = best["f"] + (F.col("cr") - F.col("cy") + F.col("lgb"))
    pick = j.agg(F.min(F.struct(total.alias("e"), best["a"].alias("a"),
                                F.col("occupancy").alias("b"))).alias("m"))
    totals = summary.agg(
        F.sum(F.col("tg") + F.col("ty") + F.col("tr")).alias("rows"),
        F.sum("tg").alias("n_g"), F.sum("ty").alias("n_y"),
    )
    errors = F.col("m.e") + F.col("n_g") + F.col("n_y")
    return pick.crossJoin(totals).select(
        F.col("m.a").alias("yellow_from"),
        F.col("m.b").alias("red_from"),
        F.col("rows").cast("bigint").alias("rows"),
        (1 - errors / F.col("rows")).alias("accuracy"),
    )


HOURS = list(range(24))


def hourly_rates(parking: DataFrame) -> DataFrame:
    """Mean occupancy rate per site, car park and clock hour (exact duplicate rows once)."""
    from parkwatch.functions.clock import hour_start
    from parkwatch.operators.occupancy import occupancy_rate

    rates = occupancy_rate(parking.dropDuplicates()).filter(F.col("rate").isNotNull())
    return rates.groupBy("site", "car_park", hour_start(F.col("retrieved_at")).alias("hour_start")
                         ).agg(F.avg("rate").alias("rate"))


def daily_profile_clusters(parking: DataFrame, k: int = 4, seed: int = 7,
                           max_iter: int = 30) -> DataFrame:
    """Group site-days into ``k`` typical daily occupancy shapes (k-means on Spark ML).

    A site-day is the vector of its 24 hourly mean occupancy rates (all car parks of the
    site, duplicates once); hours without observations take the day's own mean. Returns
    one row per site-day: its cluster, the number of observed hours, the day's mean rate
    and the distance to its cluster's centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from parkwatch.operators.occupancy import occupancy_rate

    rates = occupancy_rate(parking.dropDuplicates()).filter(F.col("rate").isNotNull())
    per_hour = rates.groupBy(
        "site", F.to_date("retrieved_at").alias("local_date"), F.hour("retrieved_at").alias("h")
    ).agg(F.avg("rate").alias("rate"))
    wide = per_hour.groupBy("site", "local_date").pivot("h", HOURS).agg(F.first("rate"))
    hour_cols = [str(h) for h in HOURS]
    present = [F.col(c) for c in hour_cols]
    observed = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in present)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in present)
    wide = wide.withColumns({"observed_hours": observed, "mean_rate": total / observed})
    filled = wide.select(
        "site", "local_date", "observed_hours", "mean_rate",
        *[F.coalesce(F.col(c), F.col("mean_rate")).alias(f"h{c}") for c in hour_cols],
    )
    vec = VectorAssembler(inputCols=[f"h{c}" for c in hour_cols], outputCol="features")
    data = vec.transform(filled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(data)
    centres = data.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>",
    )
    scored = model.transform(data).withColumn("cluster", F.col("cluster").cast("int"))
    scored = scored.join(F.broadcast(centres), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    return scored.select(
        "site", "local_date", "cluster", F.col("observed_hours").cast("int"), "mean_rate",
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"),
    )


def _forecast_features(hourly: DataFrame, profile: DataFrame, overall: DataFrame,
                       global_rate: float, learned: Column) -> DataFrame:
    """Features of each hour; ``learned`` tells the rows that ``profile`` was made from."""
    lag = hourly.select(
        "site", "car_park",
        (F.col("hour_start") + F.make_dt_interval(F.lit(1))).alias("hour_start"),
        F.col("rate").alias("lag24"),
    )
    d = hourly.join(lag, ["site", "car_park", "hour_start"], "left")
    d = d.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    d = d.join(profile, ["site", "car_park", "weekday", "hour"], "left").join(
        overall, ["site", "car_park"], "left")
    # A row that is part of the profile must not see its own rate in it.
    own = F.when(learned & F.col("rate").isNotNull(), 1).otherwise(0)
    others = F.col("profile_n") - own
    d = d.withColumn("profile_rate", F.when(
        others > 0, (F.col("profile_sum") - own * F.coalesce("rate", F.lit(0.0))) / others)
    ).drop("profile_sum", "profile_n")
    g = F.lit(float(global_rate))
    return d.withColumns({
        "overall_rate": F.coalesce("overall_rate", g),
        "profile_rate": F.coalesce("profile_rate", "overall_rate", g),
        "lag24_known": F.col("lag24").isNotNull().cast("double"),
        "lag24_f": F.coalesce("lag24", "profile_rate", "overall_rate", g),
    })


FEATURES = ["hour", "weekday", "profile_rate", "overall_rate", "lag24_f", "lag24_known"]


def occupancy_forecast_model(parking: DataFrame, horizon_hours: int = 24,
                             holdout_days: int = 14, seed: int = 7) -> DataFrame:
    """Forecast each car park's occupancy rate for the ``horizon_hours`` after its last
    observed hour, with gradient-boosted trees (Spark ML).

    Features: hour of day, weekday, the car park's mean rate at that weekday and hour, its
    overall mean rate and its rate 24 hours earlier. The last ``holdout_days`` are held out
    to score the model against the weekday-hour profile alone; both errors (RMSE) are
    reported on every row. The returned model is refit on all hours.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    from parkwatch.session import shared_dir

    shared_dir(parking.sparkSession)
    hourly = hourly_rates(parking).checkpoint(eager=True)
    cutoff = hourly.agg(F.max("hour_start")).first()[0]
    split = F.col("hour_start") >= ntz_literal(cutoff) - F.make_dt_interval(F.lit(holdout_days))

    def stats(rows):
        profile = rows.groupBy("site", "car_park", F.weekday("hour_start").alias("weekday"),
                               F.hour("hour_start").alias("hour")).agg(
            F.sum("rate").alias("profile_sum"), F.count("rate").alias("profile_n"))
        overall = rows.groupBy("site", "car_park").agg(F.avg("rate").alias("overall_rate"))
        return profile, overall

    estimator = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="rate", maxIter=30, maxDepth=5, seed=seed),
    ])
    train_rows = hourly.filter(~split)
    profile, overall = stats(train_rows)
    train_mean = train_rows.agg(F.avg("rate")).first()[0]
    train_mean = 0.0 if train_mean is None else train_mean
    feats = _forecast_features(hourly, profile, overall, train_mean, ~split).checkpoint(eager=True)
    evaluator = RegressionEvaluator(labelCol="rate", predictionCol="prediction",
                                    metricName="rmse")
    test = feats.filter(split)
    model = estimator.fit(feats.filter(~split))
    rmse = evaluator.evaluate(model.transform(test))
    base = evaluator.evaluate(test.withColumn("prediction", F.col("profile_rate")))

    profile, overall = stats(hourly)
    all_mean = hourly.agg(F.avg("rate")).first()[0] or 0.0
    all_feats = _forecast_features(hourly, profile, overall, all_mean, F.lit(True))
    final = estimator.fit(all_feats)
    last = hourly.groupBy("site", "car_park").agg(F.max("hour_start").alias("last"))
    future = last.select(
        "site", "car_park",
        F.explode(F.sequence(
            F.col("last") + F.make_dt_interval(F.lit(0), F.lit(1)),
            F.col("last") + F.make_dt_interval(F.lit(0), F.lit(horizon_hours)),
            F.make_dt_interval(F.lit(0), F.lit(1)),
        )).alias("hour_start"),
    ).withColumn("rate", F.lit(None).cast("double"))
    with_history = future.unionByName(hourly)
    future_feats = _forecast_features(with_history, profile, overall, all_mean, F.lit(True)).join(
        future.select("site", "car_park", "hour_start"), ["site", "car_park", "hour_start"],
        "left_semi")
    pred = final.transform(future_feats)
    return pred.select(
        "site", "car_park", F.col("hour_start").alias("forecast_hour"),
        F.col("prediction").alias("predicted_rate"),
        F.lit(rmse).alias("holdout_rmse"), F.lit(base).alias("profile_rmse"),
    )
