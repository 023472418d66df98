"""Forecast, anomaly scores and model helpers on the smallest tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripkit.operators import forecast


def hourly(spark, hours, extra=()):
    """Made-up demand of one borough: a daily profile that doubles on Sundays."""
    start = dt.datetime(2020, 1, 6)
    rows = [("A", start + dt.timedelta(hours=h), (h % 24 + 1) * (2 if h // 24 % 7 == 6 else 1)) for h in range(hours)]
    return spark.createDataFrame([*rows, *extra], "borough string, hour_start timestamp_ntz, trips long")


def test_forecast_meets_held_out_weeks_and_ignores_a_stray_clock(spark):
    weeks = 30
    held_out = {r["hour_start"]: r["trips"] for r in hourly(spark, (weeks + 2) * 168).collect()[weeks * 168 :]}
    for extra in ((), [("A", dt.datetime(2028, 1, 1), 1), ("A", dt.datetime(2003, 1, 1), 1)]):
        found = {r["forecast_hour"]: r["forecast_trips"] for r in forecast.seasonal_forecast(hourly(spark, weeks * 168, extra)).collect()}
        assert found.keys() == held_out.keys()
        assert all(abs(found[h] - n) <= 0.1 * n for h, n in held_out.items())


def test_forecast_follows_a_collapse_of_demand(spark):
    start = dt.datetime(2020, 1, 6) + dt.timedelta(weeks=20)
    low = [("A", start + dt.timedelta(hours=h), 1) for h in range(0, 3 * 168, 24)]  # made up: one trip a day
    stray = [("A", dt.datetime(2028, 1, 1), 1)]
    found = [r["forecast_hour"] for r in forecast.seasonal_forecast(hourly(spark, 20 * 168, low + stray)).collect()]
    assert min(found) == low[-1][1] + dt.timedelta(hours=1)


def test_planted_fares_score_highest(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/yellow_trips.parquet").where("fare_amount > 0 and trip_distance between 1 and 20 and RatecodeID = 1")
    seconds = (F.unix_seconds(F.col("tpep_dropoff_datetime").cast("timestamp")) - F.unix_seconds(F.col("tpep_pickup_datetime").cast("timestamp")))
    raw = raw.where(seconds.between(60, 7200)).withColumn("planted", F.xxhash64("tpep_pickup_datetime", "trip_distance") % 50 == 0)
    wrong = raw.withColumn("fare_amount", F.when(F.col("planted"), F.col("fare_amount") * 10 + 200).otherwise(F.col("fare_amount")))
    scored = forecast.fare_anomalies(wrong).select("planted", "fare_score").orderBy(F.desc("fare_score")).collect()
    planted = sum(r["planted"] for r in scored)
    assert planted > 5 and sum(r["planted"] for r in scored[:planted]) >= 0.9 * planted


def test_backtest_knows_nothing_of_the_held_out_weeks(spark):
    cutoff, hour = dt.datetime(2020, 3, 2), dt.timedelta(hours=1)
    rows = [("A", cutoff - hour * back, back % 5) for back in range(1, 24 * 40)] + [("B", cutoff - hour * 30, 7)]
    later = [("A", cutoff + hour * 3, 99), ("New", cutoff, 5), ("A", cutoff + hour * 24 * 14, 5)]
    score = lambda r: forecast.score_forecast(
        spark.createDataFrame(r, "borough string, h timestamp, trips long").withColumn("hour_start", F.col("h").cast("timestamp_ntz")), str(cutoff), 2
    )
    known, all_rows = ({(r["borough"], r["forecast_hour"]): r for r in score(x).collect()} for x in (rows, rows + later))
    assert known.keys() == all_rows.keys() == {(b, cutoff + hour * h) for b in "AB" for h in range(2 * 7 * 24)}
    for key, row in all_rows.items():
        borough, at = key
        ahead = (at - cutoff) // dt.timedelta(days=7) + 1
        past = {(b, h): n for b, h, n in rows}.get((borough, at - ahead * dt.timedelta(days=7)), 0)
        assert (row["forecast_trips"], row["baseline_trips"]) == (known[key]["forecast_trips"], past)
        assert row["actual_trips"] == (99 if key == ("A", cutoff + hour * 3) else 0)
