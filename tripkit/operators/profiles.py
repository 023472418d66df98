"""Trip profiles: demand, flows, speeds and money by time, zone and borough.

As with the reports, every profile first aggregates trips by a small key
(zone id, hour, date, zone pair) with partial aggregation, and attaches
borough labels to the aggregate rather than to trips. Orderings and
rankings then run over those aggregates, whose size is bounded by the key
domain, never by the trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.arith import int_div, safe_divide
from tripkit.functions.time import elapsed_seconds, pickup_hour
from tripkit.operators.span import span_scalar
from tripkit.operators.zones import join_zones
from tripkit.schema import DISTANCE, DO_ID, DROPOFF, FARE, PICKUP, PU_ID, TIP, TOTAL

def _n():
    return F.count(F.lit(1))


def _speed(distance: str = "distance", seconds: str = "seconds"):
    return safe_divide(F.col(distance), F.col(seconds) / 3600.0)


def borough_hour_rates(trips: DataFrame, zones: DataFrame, span: DataFrame) -> DataFrame:
    per = trips.groupBy(F.col(PU_ID).alias("zone_id"), pickup_hour(PICKUP).alias("hour")).agg(_n().alias("n"))
    labeled = join_zones(per, zones, "zone_id", lookup=True)
    counts = labeled.groupBy("borough", "hour").agg(F.sum("n").alias("n_trips"))
    return counts.select("borough", "hour", "n_trips", int_div(F.col("n_trips"), span_scalar(span, "span_days")).alias("trips"))


def monthly_trips_by_year(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month")).agg(
        _n().alias("trips"), F.sum(FARE).alias("total_fare")
    )


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        _n().alias("trips"), F.sum(DISTANCE).alias("total_distance"), F.sum(TOTAL).alias("total_amount")
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    pairs = trips.groupBy(F.col(PU_ID).alias("pu"), F.col(DO_ID).alias("do")).agg(
        _n().alias("n"), F.sum(TIP).alias("tips"), F.sum(DISTANCE).alias("distance")
    )
    labeled = join_zones(join_zones(pairs, zones, "pu", "pickup_borough", lookup=True), zones, "do", "dropoff_borough", lookup=True)
    sums = labeled.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"), F.sum("tips").alias("tips"), F.sum("distance").alias("distance")
    )
    return sums.select(
        "pickup_borough",
        "dropoff_borough",
        "trips",
        (F.col("tips") / F.col("trips")).alias("avg_tip"),
        (F.col("distance") / F.col("trips")).alias("avg_distance"),
    )


def tip_share_by_payment_type(trips: DataFrame) -> DataFrame:
    return trips.groupBy("payment_type").agg(
        _n().alias("trips"),
        F.count(F.when(F.col(TIP) > 0, 1)).alias("tipped_trips"),
        F.avg(TIP).alias("avg_tip"),
        safe_divide(F.sum(TIP), F.sum(FARE)).alias("tip_rate"),
    )


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy("passenger_count").agg(_n().alias("trips"))
    total = counts.agg(F.sum("trips").alias("total")).scalar()
    return counts.select("passenger_count", "trips", (F.col("trips") / total).alias("share"))


def trip_duration_histogram(trips: DataFrame) -> DataFrame:
    d = elapsed_seconds(PICKUP, DROPOFF)
    bucket = F.when(d < 0, -5).when(d >= 7200, 120).otherwise((F.floor(d / 300) * 5).cast("int"))
    return trips.groupBy(bucket.cast("int").alias("bucket_minute")).agg(_n().alias("trips"))


def same_zone_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    per = trips.groupBy(F.col(PU_ID).alias("zone_id")).agg(
        _n().alias("n"), F.count(F.when(F.col(PU_ID) == F.col(DO_ID), 1)).alias("same")
    )
    sums = join_zones(per, zones, "zone_id", lookup=True).groupBy("borough").agg(
        F.sum("n").alias("trips"), F.sum("same").alias("same_zone_trips")
    )
    return sums.select("borough", "trips", "same_zone_trips", (F.col("same_zone_trips") / F.col("trips")).alias("share"))


def cumulative_trips_by_month(trips: DataFrame) -> DataFrame:
    monthly = trips.groupBy(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month")).agg(_n().alias("trips"))
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("year", "month", "trips", F.sum("trips").over(w).alias("cumulative_trips"))


def zone_hourly_demand(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        F.col(PU_ID).cast("long").alias("location_id"), F.to_date(PICKUP).alias("pickup_date"), pickup_hour(PICKUP).alias("hour")
    ).agg(_n().alias("trips"))


def surcharge_totals_by_month(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month")).agg(
        F.coalesce(F.sum("congestion_surcharge"), F.lit(0.0)).alias("congestion_total"),
        F.coalesce(F.sum("Airport_fee"), F.lit(0.0)).alias("airport_fee_total"),
        F.count(F.when(F.col("congestion_surcharge").isNull(), 1)).alias("missing_fee_rows"),
    )


def top_zone_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    pairs = trips.groupBy(F.col(PU_ID).cast("long").alias("pu_location_id"), F.col(DO_ID).cast("long").alias("do_location_id")).agg(
        _n().alias("trips")
    )
    order = [F.col("trips").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *pairs.columns)


def top_pickup_zones_by_borough(trips: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    per = trips.groupBy(F.col(PU_ID).cast("long").alias("location_id")).agg(_n().alias("trips"))
    labeled = join_zones(per, zones, "location_id", lookup=True)
    w = Window.partitionBy("borough").orderBy(F.col("trips").desc(), F.col("location_id").asc())
    ranked = labeled.select("borough", F.row_number().over(w).cast("int").alias("rank"), "location_id", "trips")
    return ranked.where(F.col("rank") <= k)


def speed_by_borough_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    per = trips.groupBy(F.col(PU_ID).alias("zone_id"), pickup_hour(PICKUP).alias("hour")).agg(
        F.sum(DISTANCE).alias("distance"), F.sum(elapsed_seconds(PICKUP, DROPOFF)).alias("seconds")
    )
    sums = join_zones(per, zones, "zone_id", lookup=True).groupBy("borough", "hour").agg(
        F.sum("distance").alias("distance"), F.sum("seconds").alias("seconds")
    )
    return sums.select("borough", "hour", _speed().alias("avg_speed"))


def hour_of_week_profile(trips: DataFrame) -> DataFrame:
    sums = trips.groupBy(
        (F.weekday(PICKUP) + 1).cast("int").alias("day_of_week"), pickup_hour(PICKUP).alias("hour")
    ).agg(_n().alias("trips"), F.sum(DISTANCE).alias("distance"), F.sum(elapsed_seconds(PICKUP, DROPOFF)).alias("seconds"))
    return sums.select("day_of_week", "hour", "trips", _speed().alias("avg_speed"))


def busiest_hour_per_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    per = trips.groupBy(F.col(PU_ID).alias("zone_id"), pickup_hour(PICKUP).alias("hour")).agg(_n().alias("n"))
    counts = join_zones(per, zones, "zone_id", lookup=True).groupBy("borough", "hour").agg(F.sum("n").alias("trips"))
    w = Window.partitionBy("borough").orderBy(F.col("trips").desc(), F.col("hour").asc())
    return counts.select("borough", "hour", "trips", F.row_number().over(w).alias("r")).where("r = 1").drop("r")


def rolling_seven_day_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    per = trips.groupBy(F.col(PU_ID).alias("zone_id"), F.to_date(PICKUP).alias("pickup_date")).agg(_n().alias("n"))
    daily = join_zones(per, zones, "zone_id", lookup=True).groupBy("borough", "pickup_date").agg(F.sum("n").alias("trips"))
    w = Window.partitionBy("borough").orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    return daily.select("borough", "pickup_date", "trips", F.sum("trips").over(w).alias("trips_7d"))


def longest_trips(trips: DataFrame, k: int = 100) -> DataFrame:
    order = [
        F.col(DISTANCE).desc(),
        F.col(PICKUP).asc(),
        F.col(DROPOFF).asc(),
        F.col(PU_ID).asc(),
        F.col(DO_ID).asc(),
    ]
    cols = [PICKUP, DROPOFF, DISTANCE, PU_ID, DO_ID, TOTAL]
    top = trips.select(*cols).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def fare_revenue_by_vendor_month(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        F.col("VendorID").cast("long").alias("vendor_id"), F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month")
    ).agg(_n().alias("trips"), F.sum(FARE).alias("fare_total"), F.sum(TIP).alias("tip_total"), F.sum(TOTAL).alias("amount_total"))


def positive_duration_speeds(trips: DataFrame) -> DataFrame:
    """(hour, speed) of trips with a positive whole-second duration."""
    d = elapsed_seconds(PICKUP, DROPOFF)
    return trips.where(d > 0).select(pickup_hour(PICKUP).alias("hour"), (F.col(DISTANCE) / (d / 3600.0)).alias("speed"))
