"""What trip tables lack: periods without deliveries, and fees that were left out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.time import elapsed_seconds
from tripkit.operators.zones import checked_broadcast
from tripkit.schema import FARE, PICKUP, TIP, TOTAL
from tripkit.session import materialize
from tripkit.sources.trip_store import full_width

FEES = ("congestion_surcharge", "Airport_fee")


def delivery_periods(sources: dict[str, DataFrame], most_days_apart: int = 7) -> DataFrame:
    """Periods with data per source and vendor, and the seconds since the period before.

    A period ends where no pickup follows within ``most_days_apart`` days.
    Trips are counted per date first, as a gap can't lie within a date.
    """
    named = [full_width(trips).select(F.lit(name).alias("source"), F.col("VendorID").alias("vendor_id"), F.col(PICKUP).alias("at")) for name, trips in sources.items()]
    daily = reduce(DataFrame.unionByName, named).groupBy("source", "vendor_id", F.to_date("at").alias("date")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("trips")
    )
    dates = Window.partitionBy("source", "vendor_id").orderBy("date")
    begins = F.coalesce(F.timestamp_diff("MICROSECOND", F.lag("last").over(dates), F.col("first")) > most_days_apart * 86_400_000_000, F.lit(True))
    numbered = daily.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(dates))
    periods = numbered.groupBy("source", "vendor_id", "period").agg(
        F.min("first").alias("first_pickup"), F.max("last").alias("last_pickup"), F.sum("trips").alias("trips")
    )
    before = F.lag("last_pickup").over(Window.partitionBy("source", "vendor_id").orderBy("period"))
    return periods.withColumn("gap_seconds", elapsed_seconds(before, "first_pickup")).drop("period")


def _unexplained_cents() -> Column:
    """What the total holds beyond the fare, its surcharges, tip and tolls."""
    amount = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    known = (FARE, "extra", "mta_tax", TIP, "tolls_amount", "improvement_surcharge")
    return F.round(reduce(lambda left, name: left - amount(name), known, amount(TOTAL)) * 100).cast("long")


def recover_fees(trips: DataFrame) -> DataFrame:
    """Fill in missing fees with those that usually explain the same remainder of the total.

    Adds ``remainder``, in dollars, and ``lacked_fee``, true for rows that
    lacked either fee. The usual fees are the most frequent pair among rows
    that have both; ties go to the smaller fees. Fees stay null if no such row
    has the remainder.
    """
    cents = trips.withColumn("__cents", _unexplained_cents())
    pair = [(F.col(fee) + 0.0).alias(fee) for fee in FEES]  # adding 0.0 turns -0.0 into 0.0
    complete = cents.where(F.col(FEES[0]).isNotNull() & F.col(FEES[1]).isNotNull())
    counted = complete.select("__cents", *pair).groupBy("__cents", *FEES).agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("__cents").agg(F.min(F.struct(-F.col("n"), *FEES)).alias("__usual"))
    joined = cents.join(checked_broadcast(materialize(usual, "usual-fees")), "__cents", "left")
    filled = {fee: F.coalesce(F.col(fee), F.col(f"__usual.{fee}")) for fee in FEES}
    lacked = F.col(FEES[0]).isNull() | F.col(FEES[1]).isNull()
    return joined.select(*[filled.get(c, F.col(c)).alias(c) for c in trips.columns], (F.col("__cents") / 100).alias("remainder"), lacked.alias("lacked_fee"))
