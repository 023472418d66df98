"""How trips relate in time: trips under way together, trips that could be shared, delays along routes.

Trips are first counted by what they share, such as a route and a second, so
that what follows grows with the calendar and the number of routes, not with
the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.arith import safe_divide
from tripkit.functions.time import elapsed_seconds, pickup_hour
from tripkit.schema import DISTANCE, DO_ID, DROPOFF, PICKUP, PU_ID
from tripkit.session import materialize


def peak_trips(trips: DataFrame) -> DataFrame:
    """For each date, the most trips under way at one moment (``peak``) and the first such moment (``peak_at``).

    A trip is under way from its pickup up to, but not including, its
    drop-off; trips that end no later than they start never are. Starts and
    ends are netted per moment. Every date sums up its own moments, on top of
    the trips that the dates before it left under way.
    """
    ends = F.explode(F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"))))
    moments = trips.where(F.col(DROPOFF) > F.col(PICKUP)).select(ends.alias("end")).groupBy("end.at").agg(F.sum("end.change").alias("change"))
    moments = materialize(moments.withColumn("trip_date", F.to_date("at")), "trip-moments")

    # One row for each date with a start or an end.
    dates = Window.orderBy("trip_date")
    daily = moments.groupBy("trip_date").agg(F.sum("change").alias("net"))
    daily = daily.select(
        "trip_date",
        (F.sum("net").over(dates) - F.col("net")).alias("before"),
        F.sum("net").over(dates).alias("after"),
        F.lead("trip_date").over(dates).alias("next"),
    )
    midnight = F.col("trip_date").cast("timestamp_ntz")
    # Between such dates, the trips under way stay the same.
    between = daily.where((F.col("after") > 0) & (F.datediff("next", "trip_date") > 1))
    idle = between.select(F.explode(F.sequence(F.date_add("trip_date", 1), F.date_sub("next", 1))).alias("trip_date"), F.col("after").alias("peak"))
    # Every date begins with the trips carried over, even if nothing happens at midnight.
    opened = moments.select("trip_date", "at", "change").unionByName(daily.select("trip_date", midnight.alias("at"), F.col("before").alias("change")))
    running = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    busiest = opened.select("trip_date", F.struct((-running).alias("below"), "at").alias("moment")).groupBy("trip_date").agg(F.min("moment").alias("moment"))
    found = busiest.select("trip_date", (-F.col("moment.below")).alias("peak"), F.col("moment.at").alias("peak_at"))
    return found.unionByName(idle.select("trip_date", "peak", midnight.alias("peak_at"))).where(F.col("peak") > 0)


def shareable_by_hour(trips: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Trips by pickup hour, and those with another trip on the same route that began within ``within_seconds``.

    Rows that agree in times, route and distance are one trip. A route is
    searched date by date, so a busy route spreads over many tasks; pickups
    close to midnight are shown to the neighbouring date as well.
    """
    route = ["pickup_zone", "dropoff_zone"]
    trip = trips.select(F.col(PU_ID).alias(route[0]), F.col(DO_ID).alias(route[1]), F.col(PICKUP).alias("at"), F.struct(DROPOFF, DISTANCE).alias("trip"))
    pickups = trip.groupBy(*route, "at").agg(F.count_distinct("trip").alias("trips"))
    shift = lambda seconds: F.col("at") + F.make_dt_interval(secs=F.lit(float(seconds)))
    dates = F.array_distinct(F.array(F.to_date("at"), F.to_date(shift(-within_seconds)), F.to_date(shift(within_seconds))))
    shown = pickups.withColumn("date", F.explode(dates))
    day = Window.partitionBy(*route, "date").orderBy("at")
    near = lambda one, two: F.coalesce(F.timestamp_diff("MICROSECOND", one, two) <= within_seconds * 1_000_000, F.lit(False))
    shared = (F.col("trips") > 1) | near(F.lag("at").over(day), F.col("at")) | near(F.col("at"), F.lead("at").over(day))
    own = shown.withColumn("shared", shared).where(F.col("date") == F.to_date("at"))
    hours = own.groupBy(pickup_hour("at").alias("hour")).agg(
        F.sum("trips").alias("trips"), F.sum(F.when(F.col("shared"), F.col("trips")).otherwise(0)).alias("shareable_trips")
    )
    return hours.withColumn("share", F.col("shareable_trips") / F.col("trips"))


def route_delays(trips: DataFrame, longest_seconds: int = 10_800) -> DataFrame:
    """Per pickup hour, the total duration of trips against what their routes usually take.

    The usual duration of a route is its mean over all hours. Trips are summed
    by route and hour once; both totals follow from these sums.
    """
    seconds = elapsed_seconds(PICKUP, DROPOFF)
    counted = trips.where((seconds > 0) & (seconds <= longest_seconds))
    sums = counted.groupBy(PU_ID, DO_ID, pickup_hour(PICKUP).alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.sum(seconds).alias("seconds"))
    route = Window.partitionBy(PU_ID, DO_ID)
    usual = F.sum("seconds").over(route) / F.sum("n").over(route)
    hours = sums.withColumn("expected", F.col("n") * usual).groupBy("hour")
    totals = hours.agg(F.sum("n").alias("trips"), F.sum("seconds").alias("actual"), F.sum("expected").alias("expected"))
    return totals.select("hour", "trips", safe_divide(F.col("actual"), F.col("expected")).alias("delay_index"))
