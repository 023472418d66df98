"""Grouping pickup zones by the daily rhythm of their demand.

Trips are counted per zone and hour first. The clustering then works on one
row per zone and repeats until no zone would change its cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.time import pickup_hour
from tripkit.schema import PICKUP, PU_ID
from tripkit.session import materialize

HOURS = range(24)
# A zone moves only to a cluster that is nearer by more than this, so that rounding can't move it back and forth.
LEAST_GAIN = 1e-12


def zone_profiles(trips: DataFrame) -> DataFrame:
    """Per pickup zone: ``trips``, ``counts`` by hour, and ``profile``, the share of each hour."""
    hourly = trips.groupBy(F.col(PU_ID).cast("long").alias("location_id"), pickup_hour(PICKUP).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    counts = F.array(*[F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)) for h in HOURS])
    zones = hourly.groupBy("location_id").agg(F.sum("n").alias("trips"), counts.alias("counts"))
    return zones.withColumn("profile", F.transform("counts", lambda n: n / F.col("trips")))


def _distance(profile: Column, center: list[float]) -> Column:
    """Sum of squared differences."""
    squares = F.zip_with(profile, F.array(*map(F.lit, center)), lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)


def _nearest(zones: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Add ``cluster`` and ``distance`` of the nearest center; a zone stays where it is unless another is truly nearer."""
    distances = zones.withColumn("distances", F.array(*[_distance(F.col("profile"), c) for c in centers]))
    best = F.array_min("distances")
    here = F.get("distances", F.col("cluster"))
    stays = F.coalesce(here <= best + LEAST_GAIN, F.lit(False))
    cluster = F.when(stays, F.col("cluster")).otherwise((F.array_position("distances", best) - 1).cast("int"))
    moved = distances.withColumn("moved", ~stays).withColumn("cluster", cluster)
    return moved.withColumn("distance", F.get("distances", F.col("cluster"))).drop("distances")


def _first_centers(zones: DataFrame, count: int) -> list[list[float]]:
    """The busiest zone's profile, then again and again the one whose trips are worst served by those chosen.

    Weighing the distance with the trips keeps zones with a handful of pickups from taking a cluster each.
    """
    start = zones.orderBy(F.desc("trips"), "location_id").first()
    centers = [list(start["profile"])] if start else []
    while centers and len(centers) < count:
        nearest = F.array_min(F.array(*[_distance(F.col("profile"), c) for c in centers]))
        missed = zones.select("profile", "location_id", (nearest * F.col("trips")).alias("missed"))
        farthest = missed.orderBy(F.desc("missed"), "location_id").first()
        if not farthest["missed"] > 0:
            break  # every distinct profile is a center
        centers.append(list(farthest["profile"]))
    return centers


def cluster_rhythms(trips: DataFrame, count: int = 5) -> DataFrame:
    """Each pickup zone with the cluster of its daily profile: ``location_id``, ``cluster``, ``trips``.

    A cluster's profile is that of all its pickups together, so busy zones
    weigh more. Zones move to the nearest profile until all are settled. There
    are ``count`` clusters, or one for each distinct profile if there are fewer;
    none is empty.
    """
    zones = materialize(zone_profiles(trips), "zone-profiles")
    centers = _first_centers(zones, count)
    if not centers:
        return zones.select("location_id", F.lit(0).alias("cluster"), "trips")
    found = zones.withColumn("cluster", F.lit(None).cast("int"))
    while True:
        found = materialize(_nearest(found.select("location_id", "trips", "counts", "profile", "cluster"), centers), "zone-clusters")
        sums = found.groupBy("cluster").agg(F.sum("trips").alias("trips"), F.count_if("moved").alias("moved"), *[F.sum(F.get("counts", F.lit(h))).alias(f"h{h}") for h in HOURS])
        filled = {row["cluster"]: row for row in sums.collect()}
        empty = [k for k in range(len(centers)) if k not in filled]
        if not empty and not any(row["moved"] for row in filled.values()):
            return found.select("location_id", "cluster", "trips")
        centers = [[row[f"h{h}"] / row["trips"] for h in HOURS] if (row := filled.get(k)) else centers[k] for k in range(len(centers))]
        if empty:
            # An empty cluster starts again from the zone that fits its own cluster least.
            farthest = found.orderBy(F.desc("distance"), "location_id").first()
            centers[empty[0]] = list(farthest["profile"])
