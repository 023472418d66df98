"""Demand forecasting and fare anomaly scoring built from trip aggregates."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.time import elapsed_seconds
from tripkit.operators.percentiles import salted_quantile_sketches
from tripkit.operators.zones import checked_broadcast, join_zones
from tripkit.session import materialize
from tripkit.schema import DISTANCE, DO_ID, DROPOFF, FARE, PICKUP, PU_ID


def borough_hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per borough and clock hour (hours without pickups have no row)."""
    per_zone = trips.groupBy(F.col(PU_ID).alias("zone_id"), F.date_trunc("hour", PICKUP).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return join_zones(per_zone, zones, "zone_id", lookup=True).groupBy("borough", "hour_start").agg(F.sum("n").alias("trips"))


def last_regular_hour(demand: DataFrame, least_share: float = 0.05) -> Column:
    """The last hour of the last unbroken run of days that has a day with ``least_share`` of the median day's trips.

    A few pickups stamped by a wrong clock form days of their own, far below
    that and cut off by days without trips. Days that follow the history
    without a gap are real demand, however low.
    """
    days = demand.groupBy(F.to_date("hour_start").alias("day")).agg(F.sum("trips").alias("n"), F.max("hour_start").alias("last"))
    usual = days.agg(F.median("n").alias("usual")).scalar()
    # Within a run, the day and its number rise together.
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    runs = days.select(run.alias("run"), "n", "last").groupBy("run").agg(F.max("n").alias("most"), F.max("last").alias("last"))
    return runs.where(F.col("most") >= F.lit(least_share) * usual).agg(F.max("last").alias("last")).scalar()


def seasonal_forecast(demand: DataFrame, half_life_weeks: float = 8.0, horizon_hours: int = 14 * 24, start: Column | None = None) -> DataFrame:
    """Hourly forecast per borough: the mean of the same hour of the week over the whole history.

    A week counts half as much as one ``half_life_weeks`` later, so the level
    follows recent weeks while all weeks shape the profile. Hours without
    pickups count as zero. The forecast begins one hour after ``start``, by
    default the last hour of regular demand, and runs for ``horizon_hours``.
    """
    fade = 0.5 ** (1 / half_life_weeks)
    bounds = demand.select((last_regular_hour(demand) if start is None else start).alias("last")).distinct()
    dated = demand.join(F.broadcast(bounds), F.col("hour_start") <= F.col("last"))
    # Every hour of the week occurs once per week of age, so the weights have one sum.
    age = F.floor(F.timestamp_diff("HOUR", F.col("hour_start"), F.col("last")) / (7 * 24))
    profile = dated.groupBy("borough", F.weekday("hour_start").alias("dow"), F.hour("hour_start").alias("hod")).agg(
        (F.sum(F.col("trips") * F.pow(F.lit(fade), age)) * (1 - fade)).alias("level")
    )
    hour = F.expr("INTERVAL 1 HOUR")
    future = (
        demand.select("borough").distinct().join(F.broadcast(bounds))
        .select("borough", F.explode(F.sequence(F.col("last") + hour, F.col("last") + F.expr(f"INTERVAL {horizon_hours} HOURS"), hour)).alias("forecast_hour"))
        .select("borough", "forecast_hour", F.weekday("forecast_hour").alias("dow"), F.hour("forecast_hour").alias("hod"))
    )
    return future.join(profile, ["borough", "dow", "hod"], "left").select("borough", "forecast_hour", F.coalesce("level", F.lit(0.0)).alias("forecast_trips"))


def score_forecast(demand: DataFrame, cutoff: str, weeks: int) -> DataFrame:
    """Forecast, baseline and actual demand per borough for each hour of the ``weeks`` from ``cutoff`` on.

    Only demand before ``cutoff`` is known to the forecast and to the baseline,
    which repeats the last known week. Boroughs first seen later are left out.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    known = demand.where(F.col("hour_start") < start)
    hours = seasonal_forecast(known, horizon_hours=weeks * 7 * 24, start=start - F.expr("INTERVAL 1 HOUR"))
    ahead = F.floor(F.timestamp_diff("HOUR", start, F.col("forecast_hour")) / (7 * 24)) + 1
    last_week = hours.withColumn("last_week", F.timestamp_add("HOUR", -ahead * 7 * 24, F.col("forecast_hour")))
    past = known.select("borough", F.col("hour_start").alias("last_week"), F.col("trips").alias("baseline"))
    actual = demand.select("borough", F.col("hour_start").alias("forecast_hour"), F.col("trips").alias("actual"))
    joined = last_week.join(past, ["borough", "last_week"], "left").join(actual, ["borough", "forecast_hour"], "left")
    trips = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(f"{name}_trips")
    return joined.select("borough", "forecast_hour", "forecast_trips", trips("baseline"), trips("actual"))


def _blended(rows: DataFrame, key: str, value: str, prior: int) -> DataFrame:
    """Median of ``value`` per ``key``, drawn towards zero for small groups: ``n / (n + prior)`` of it."""
    sketches = salted_quantile_sketches(rows, key, value, k=200)
    median = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
    return checked_broadcast(materialize(sketches.select(key, (median * F.col("n") / (F.col("n") + prior)).alias(f"{key}_effect")), "fare-stats"))


def fare_anomalies(trips: DataFrame, threshold: float = 8.0, prior: int = 50) -> DataFrame:
    """Score each trip's fare against the fare its distance, duration, zones and time suggest.

    A regression that extreme fares can't sway gives a base fare from distance,
    duration, hour of day and rate code, so the expected fare rises steadily
    with distance. Pickup zone, drop-off zone and hour then add the median of
    what the base misses there; small groups count for less. The score is the
    distance from the expected fare in units of the usual error, which grows
    with the fare, at least one dollar; ``is_anomaly`` flags scores above
    ``threshold``. Trips without a fare have no score.
    """
    minutes = F.greatest(elapsed_seconds(PICKUP, DROPOFF) / 60.0, F.lit(0.0))
    known = trips.select(
        "*",
        # Beyond these bounds a distance or duration is itself an error and says nothing about the fare.
        F.least(F.greatest(F.coalesce(F.col(DISTANCE), F.lit(0.0)), F.lit(0.0)), F.lit(100.0)).alias("miles"),
        F.least(F.coalesce(minutes, F.lit(0.0)), F.lit(180.0)).alias("minutes"),
        F.coalesce(F.hour(PICKUP), F.lit(-1)).alias("hour"),
        F.coalesce(F.col("RatecodeID").cast("int"), F.lit(0)).alias("rate"),
        F.coalesce(F.col(PU_ID).cast("long"), F.lit(-1)).alias("pickup_zone"),
        F.coalesce(F.col(DO_ID).cast("long"), F.lit(-1)).alias("dropoff_zone"),
    )
    flat = [(F.col("rate") == code).cast("double").alias(f"rate_{code}") for code in (2, 3, 5)]
    metered = F.when(F.col("rate").isin(2, 5), 0.0).otherwise(1.0)
    features = known.select("*", *flat, (F.col("miles") * metered).alias("metered_miles"), (F.col("minutes") * metered).alias("metered_minutes"))
    names = ["metered_miles", "metered_minutes", "rate_2", "rate_3", "rate_5"]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(features)
    usable = rows.where(F.col(FARE).isNotNull() & (F.col(FARE) > 0))
    if usable.isEmpty():
        return trips.select("*", F.lit(None).cast("double").alias("expected_fare"), F.lit(None).cast("double").alias("fare_score"), F.lit(None).cast("boolean").alias("is_anomaly"))
    model = LinearRegression(labelCol=FARE, predictionCol="expected_fare", loss="huber", maxIter=50).fit(usable.select("features", F.col(FARE).cast("double")))
    scored = model.transform(rows)
    keys = ("pickup_zone", "dropoff_zone", "hour")
    # The effects and the usual error need few columns; these are stored, so that trips aren't read for each of them.
    fares = materialize(scored.where(F.col(FARE) > 0).select(*keys, F.col(FARE).alias("fare"), "expected_fare"), "expected-fares")
    for key in keys:
        effect = _blended(fares.select(key, (F.col("fare") - F.col("expected_fare")).alias("missed")), key, "missed", prior)
        corrected = F.col("expected_fare") + F.coalesce(f"{key}_effect", F.lit(0.0))
        fares, scored = (rows.join(effect, key, "left").withColumn("expected_fare", corrected) for rows in (fares, scored))
    level = F.greatest(F.col("expected_fare"), F.lit(1.0))
    usual = fares.select(F.percentile_approx(F.abs(F.col("fare") - F.col("expected_fare")) / level, F.lit(0.5), F.lit(1000))).first()[0]
    error = F.abs(F.col(FARE) - F.col("expected_fare"))
    result = scored.withColumn("fare_score", error / F.greatest(level * (1.4826 * usual), F.lit(1.0)))
    return result.select(*[result[c] for c in trips.columns], "expected_fare", "fare_score", (F.col("fare_score") > threshold).alias("is_anomaly"))
