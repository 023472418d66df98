"""Journeys between areas, coarsened until no published figure rests on too few of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.time import elapsed_seconds
from tripkit.operators.zones import checked_broadcast, one_borough_per_id
from tripkit.schema import BOROUGH, DISTANCE, DO_ID, DROPOFF, PICKUP, PU_ID, ZONE_ID
from tripkit.session import materialize

AREAS = ["from_date", "pickup_area", "dropoff_area"]


def release_flows(trips: DataFrame, zones: DataFrame, fewest: int = 10) -> DataFrame:
    """Journeys and their mean duration by date and zones, and where these are too few, by boroughs, then by month.

    Rows that agree in times, zones and distance are one journey. A group
    smaller than ``fewest`` passes its journeys on to the next ``level``, so
    none is counted twice; what is too few by month as well is withheld.
    Trips are read once: coarser levels add up the groups of finer ones.
    """
    journeys = trips.select(PICKUP, DROPOFF, PU_ID, DO_ID, DISTANCE).distinct()
    dated = journeys.select(F.to_date(PICKUP).alias("from_date"), F.col(PU_ID).alias("pickup_area"), F.col(DO_ID).alias("dropoff_area"), elapsed_seconds(PICKUP, DROPOFF).alias("seconds"))
    by_zone = materialize(dated.groupBy(*AREAS).agg(F.count(F.lit(1)).alias("journeys"), F.sum("seconds").alias("seconds")), "zone-flows")

    boroughs = checked_broadcast(one_borough_per_id(zones).select(F.col(ZONE_ID).alias("id"), BOROUGH))
    left = by_zone.where(F.col("journeys") < fewest)
    for area in AREAS[1:]:
        left = left.join(boroughs, F.col(area) == F.col("id"), "left").withColumn(area, F.coalesce(BOROUGH, F.lit("Unknown"))).drop("id", BOROUGH)
    added_up = lambda rows: rows.groupBy(*AREAS).agg(F.sum("journeys").alias("journeys"), F.sum("seconds").alias("seconds"))
    by_borough = materialize(added_up(left), "borough-flows")
    by_month = added_up(by_borough.where(F.col("journeys") < fewest).withColumn("from_date", F.trunc("from_date", "month")))

    levels = [
        groups.where(F.col("journeys") >= fewest).select(
            F.lit(level).alias("level"), "from_date", *[F.col(a).cast("string").alias(a) for a in AREAS[1:]], "journeys", (F.col("seconds") / F.col("journeys")).alias("avg_seconds")
        )
        for level, groups in enumerate((by_zone, by_borough, by_month), 1)
    ]
    return reduce(DataFrame.unionByName, levels)
