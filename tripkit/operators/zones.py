"""Attaching borough labels to trips through the zone lookup.

Two semantics exist. ``join_zones`` joins every lookup row with a matching
id, so an id listed twice counts a trip under both labels. ``lookup=True``
first reduces the lookup to one label per id (the least label in code-point
order), so every matched trip counts once. Unmatched ids drop out in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.schema import BOROUGH, ZONE_ID

# A zone lookup has a few hundred short rows; beyond these bounds a table is
# joined with a shuffle instead of being broadcast.
MAX_BROADCAST_ZONE_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ZONE_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Bytes are those of the rows as JSON. The check takes the lengths of at
    most ``max_rows + 1`` rows. Above a bound the frame is returned unmarked
    and Spark plans a shuffle join (adaptive execution still splits skewed
    partitions).
    """
    lengths = df.select(F.octet_length(F.to_json(F.struct("*"))).cast("long").alias("bytes")).limit(max_rows + 1)
    rows, size = lengths.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def one_borough_per_id(zones: DataFrame) -> DataFrame:
    """One row per id with the least Borough label in code-point order."""
    return zones.groupBy(ZONE_ID).agg(F.min(BOROUGH).alias(BOROUGH))


def join_zones(df: DataFrame, zones: DataFrame, on: str, label: str = "borough", lookup: bool = False) -> DataFrame:
    """Inner join of ``df`` to the lookup on ``df[on] == LocationID``, adding ``label``.

    With ``lookup=True`` each id first maps to one label. Callers that only
    need counts or sums per label should aggregate ``df`` by ``on`` before
    calling this, so that only one row per id meets the lookup.
    """
    z = one_borough_per_id(zones) if lookup else zones
    z = z.select(F.col(ZONE_ID).alias("__zone_id"), F.col(BOROUGH).alias(label))
    return df.join(z, df[on] == z["__zone_id"], "inner").drop("__zone_id")


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Ids used by trips (per role) that the lookup lacks, with their trip counts."""
    ids = zones.select(F.col(ZONE_ID).alias("__zone_id")).distinct()
    per_role = [
        trips.groupBy(F.col(col).alias("location_id")).agg(F.count(F.lit(1)).alias("trips")).withColumn("role", F.lit(role))
        for col, role in ((pickup, "pickup"), (dropoff, "dropoff"))
    ]
    used = per_role[0].unionByName(per_role[1])
    missing = used.join(ids, used["location_id"] == ids["__zone_id"], "left_anti")
    return missing.select(F.col("location_id").cast("long"), "role", "trips")


def zone_id_conflicts(zones: DataFrame) -> DataFrame:
    """Ids listed more than once, with their row count and sorted distinct labels."""
    return (
        zones.groupBy(F.col(ZONE_ID).cast("long").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_set(BOROUGH)).alias("boroughs"))
        .where(F.col("entries") >= 2)
    )
