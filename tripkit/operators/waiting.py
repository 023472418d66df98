"""Free taxis waiting in a zone, and pickups that find one, from trips that name no taxi.

Number a zone's drop-offs in time order. As the taxi that has waited longest
goes first, one number says everything about a zone at any moment: how many of
its drop-offs are over, because their taxi was taken or left. A moment with
pickups raises this number within two limits, the taxis that have left by then
and those that have come. Limits of many moments combine into one pair, so
dates are summed up side by side, then linked, then gone through moment by
moment. A busy zone is spread over as many tasks as it has dates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.arith import safe_divide
from tripkit.functions.time import zoneless_epoch
from tripkit.schema import DISTANCE, DO_ID, DROPOFF, PICKUP, PU_ID
from tripkit.session import materialize

ZONE = "location_id"
SECOND = 1_000_000
DAY = 86_400 * SECOND
# Beyond any number of trips.
FAR = 1 << 60
# Sorting and counting this many rows takes a few hundred MB.
ROWS_PER_TASK = 1_000_000


def _by_date(rows: DataFrame, n_rows: int) -> DataFrame:
    """Spread the dates of all zones over as many tasks as ``n_rows`` rows need."""
    parts = max(math.ceil(n_rows / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, ZONE, "day")


def _zone_moments(trips: DataFrame, patience_seconds: int) -> DataFrame:
    """Per zone and moment (microseconds): pickups, taxis that come free, and taxis for which it is the last moment."""
    trip = trips.where(F.col(DROPOFF) > F.col(PICKUP)).select(PICKUP, DROPOFF, PU_ID, DO_ID, DISTANCE).distinct()
    micros = lambda at: F.timestamp_diff("MICROSECOND", zoneless_epoch(), F.col(at))
    event = lambda zone, at, *counts: F.struct(
        F.col(zone).cast("long").alias(ZONE), at.alias("at"), *[F.lit(n).alias(c) for n, c in zip(counts, ("pickups", "dropoffs", "leaving"))]
    )
    events = F.array(
        event(PU_ID, micros(PICKUP), 1, 0, 0),
        event(DO_ID, micros(DROPOFF), 0, 1, 0),
        event(DO_ID, micros(DROPOFF) + patience_seconds * SECOND, 0, 0, 1),
    )
    dated = trip.select(F.inline(events)).withColumn("day", F.floor(F.col("at") / DAY))
    spread = _by_date(dated, 3 * trips.count())
    return spread.groupBy(ZONE, "day", "at").agg(*[F.sum(c).alias(c) for c in ("pickups", "dropoffs", "leaving")])


def _with_limits(moments: DataFrame, n_moments: int) -> DataFrame:
    """Add the zone's running counts, and the limits ``low`` and ``high`` that a moment sets.

    Limits are for the number of drop-offs that are over, less all pickups so
    far: without that, every pickup would shift it.
    """
    counts = ("pickups", "dropoffs", "leaving")
    earlier = Window.partitionBy(ZONE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(ZONE, "day").agg(*[F.sum(c).alias(c) for c in counts])
    days = days.select(ZONE, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts])
    so_far = Window.partitionBy(ZONE, "day").orderBy("at")
    running = _by_date(moments.join(days, [ZONE, "day"]), n_moments).withColumns({f"all_{c}": F.col(f"{c}_before") + F.sum(c).over(so_far) for c in counts})
    gone = F.col("all_leaving") - F.col("leaving")  # taxis may still be taken in their last moment
    return running.select(
        ZONE, "day", "at", *counts, "all_pickups", gone.alias("gone"),
        (gone - F.col("all_pickups") + F.col("pickups")).alias("low"), (F.col("all_dropoffs") - F.col("all_pickups")).alias("high"),
    )


def _keep_within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow a level through sorted rows that each hold it within ``low`` and ``high``; ``start`` counts where ``opens`` is true."""
    level = 0
    for rows in batches:
        before, after = [], []
        for opens, start, low, high in zip(rows["opens"].tolist(), rows["start"].tolist(), rows["low"].tolist(), rows["high"].tolist()):
            level = start if opens else level
            before.append(level)
            level = min(max(level, low), high)
            after.append(level)
        yield rows.assign(before=before, after=after)


def _follow(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add the level ``before`` and ``after`` each row of a group, in ``order``; a group's rows are in one partition."""
    first = F.row_number().over(Window.partitionBy(*group).orderBy(order)) == 1
    ordered = rows.withColumn("opens", first).sortWithinPartitions(*group, order)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    return ordered.mapInPandas(_keep_within, f"{fields}, before long, after long")


def taxi_waits(trips: DataFrame, patience_seconds: int = 3600) -> DataFrame:
    """Per zone: pickups, drop-offs, pickups ``served`` by a taxi waiting there, and these taxis' mean wait in seconds.

    A taxi waits where it dropped its passengers for up to ``patience_seconds``.
    A pickup takes the one that has waited longest; with none there, its taxi
    comes from elsewhere. Rows that agree in times, zones and distance are one
    trip; trips that end no later than they start don't count.
    """
    moments = materialize(_zone_moments(trips, patience_seconds), "zone-moments")
    n_moments = moments.count()
    limited = materialize(_with_limits(moments, n_moments), "zone-limits")

    # What a date makes of the lowest and of the highest level are its own limits.
    ordered = F.array_sort(F.collect_list(F.struct("at", "low", "high")))
    through = lambda level: F.aggregate("moments", F.lit(level), lambda x, m: F.least(F.greatest(x, m["low"]), m["high"]))
    days = _by_date(limited, n_moments).groupBy(ZONE, "day").agg(ordered.alias("moments")).select(ZONE, "day", through(-FAR).alias("low"), through(FAR).alias("high"))
    starts = _follow(days.withColumn("start", F.lit(0).cast("long")), [ZONE], "day").select(ZONE, "day", F.col("before").alias("start"))

    followed = _follow(_by_date(limited.join(starts, [ZONE, "day"]), n_moments), [ZONE, "day"], "at")
    over = F.col("after") + F.col("all_pickups")
    over_before = F.greatest(F.col("before") + F.col("all_pickups") - F.col("pickups"), F.col("gone"))
    # Of the taxis in their last moment, those whose number is over by now were taken.
    taken = F.least(F.greatest(over - F.col("gone"), F.lit(0)), F.col("leaving"))
    summed = lambda count, at: F.sum(count.cast("decimal(12,0)") * at.cast("decimal(20,0)"))
    served = over - over_before
    zones = followed.groupBy(ZONE).agg(
        F.sum("pickups").alias("pickups"),
        F.sum("dropoffs").alias("dropoffs"),
        F.sum(served).alias("served"),
        (summed(served, F.col("at")) - summed(taken, F.col("at") - patience_seconds * SECOND)).alias("waited"),
    )
    return zones.select(ZONE, "pickups", "dropoffs", "served", safe_divide(F.col("waited") / SECOND, F.col("served")).alias("avg_wait"))
