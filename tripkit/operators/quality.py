"""Data-quality operators: schema drift, plausibility checks, quarantine, repeats.

None of these change a report; they measure or route rows. Zone membership
is tested against the distinct lookup ids, a table of a few hundred rows
that is broadcast only after its size is checked, so trips are never
shuffled for it. Repeats are counted by a digest of each row, which
collapses copies in each task before the exchange (a row repeated a
million times costs one shuffled digest per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.time import elapsed_seconds
from tripkit.operators.zones import checked_broadcast
from tripkit.schema import DISTANCE, DO_ID, DROPOFF, FARE, PICKUP, PU_ID, TIP, TOTAL, TRIP_COLUMNS, TRIP_SCHEMA, ZONE_ID

def _n():
    return F.count(F.lit(1))


def _failed_cast(c: Column, stored: T.DataType, target: T.DataType) -> Column:
    """True for a non-null stored value that the cast to ``target`` nulls or changes."""
    if isinstance(target, (T.TimestampNTZType, T.TimestampType)) and isinstance(stored, (T.TimestampNTZType, T.TimestampType)):
        return F.lit(False)
    cast = c.try_cast(target)
    return c.isNotNull() & (cast.isNull() | ~cast.cast(stored).eqNullSafe(c))


def schema_drift(sources: dict[str, DataFrame], schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Per source and target column: presence, stored type and values that would not survive the cast.

    One aggregation pass per source counts the failures of every present
    column; the stored schemas (driver-side metadata) supply presence and
    types.
    """
    spark = next(iter(sources.values())).sparkSession
    meta_rows, frames = [], []
    for source, df in sources.items():
        stored = {f.name: f.dataType for f in df.schema.fields}
        present = [f for f in schema.fields if f.name in stored]
        for f in schema.fields:
            meta_rows.append((source, f.name, f.name in stored, stored[f.name].simpleString() if f.name in stored else None))
        if present:
            counts = df.agg(
                *[F.count(F.when(_failed_cast(F.col(f.name), stored[f.name], f.dataType), 1)).alias(f.name) for f in present]
            )
            frames.append(
                counts.unpivot([], [f.name for f in present], "column", "failed_casts").select(
                    F.lit(source).alias("source"), "column", F.col("failed_casts").cast("long")
                )
            )
    meta = spark.createDataFrame(meta_rows, "source string, column string, present boolean, source_type string")
    if not frames:
        return meta.withColumn("failed_casts", F.lit(None).cast("long"))
    failed = frames[0]
    for f in frames[1:]:
        failed = failed.unionByName(f)
    return meta.join(failed, ["source", "column"], "left").select("source", "column", "present", "source_type", "failed_casts")


def _zone_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``__pu_known`` and ``__do_known`` via broadcast lookups of the distinct zone ids."""
    ids = checked_broadcast(zones.select(F.col(ZONE_ID).alias("__id")).where(F.col("__id").isNotNull()).distinct())
    pu = ids.select(F.col("__id").alias("__pu_id"), F.lit(True).alias("__pu_known"))
    do = ids.select(F.col("__id").alias("__do_id"), F.lit(True).alias("__do_known"))
    flagged = trips.join(pu, trips[PU_ID] == pu["__pu_id"], "left").join(do, trips[DO_ID] == do["__do_id"], "left")
    return flagged.drop("__pu_id", "__do_id")


def _basic_checks(duration: Column) -> dict[str, Column]:
    """The basic checks, by name, in ascending name order."""
    return {
        "long_duration": duration > 86400,
        "negative_duration": F.col(DROPOFF) < F.col(PICKUP),
        "unmatched_dropoff_zone": F.col("__do_known").isNull(),
        "unmatched_pickup_zone": F.col("__pu_known").isNull(),
        "zero_distance": F.col(DISTANCE) == 0,
        "zero_duration": F.col(DROPOFF) == F.col(PICKUP),
    }


def with_reasons(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with ``reasons``: names of every failed basic check, ascending (empty when clean)."""
    flagged = _zone_flags(trips, zones)
    checks = _basic_checks(elapsed_seconds(PICKUP, DROPOFF))
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return flagged.withColumn("reasons", reasons).drop("__pu_known", "__do_known")


def split_quarantine(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with every stored column, quarantined rows: eight report columns and reasons)."""
    tagged = with_reasons(trips, zones)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantine = tagged.where(F.size("reasons") > 0).select(*TRIP_COLUMNS, "reasons")
    return clean, quarantine


_FEES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee"]


def quality_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per check: rows that break it, and the table's row count."""
    flagged = _zone_flags(trips, zones)
    duration = elapsed_seconds(PICKUP, DROPOFF)
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in _FEES[1:]), F.coalesce(F.col(_FEES[0]), F.lit(0.0)))
    checks = {
        "negative_duration": F.col(DROPOFF) < F.col(PICKUP),
        "zero_duration": F.col(DROPOFF) == F.col(PICKUP),
        "long_duration": duration > 86400,
        "zero_distance": F.col(DISTANCE) == 0,
        "negative_fare": F.col(FARE) < 0,
        "negative_tip": F.col(TIP) < 0,
        "total_mismatch": F.abs(F.col(TOTAL) - parts) > 0.005,
        "unmatched_pickup_zone": F.col("__pu_known").isNull(),
        "unmatched_dropoff_zone": F.col("__do_known").isNull(),
        "missing_passenger_count": F.col("passenger_count").isNull(),
    }
    counts = flagged.agg(_n().alias("total_rows"), *[F.count(F.when(c, 1)).alias(n) for n, c in checks.items()])
    repeated = duplicate_audit(trips).select("repeated_rows").scalar()
    wide = counts.withColumn("repeated_row", repeated)
    names = [*checks, "repeated_row"]
    return wide.unpivot(["total_rows"], names, "check", "violations").select("check", "violations", "total_rows")


def duplicate_audit(trips: DataFrame) -> DataFrame:
    """Total rows, distinct rows, surplus copies and the largest group of identical rows.

    Only counts are needed, so rows are told apart by 128 bits of hashes
    instead of all their columns. Hashes pass over nulls, so the places of
    nulls are hashed as well.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in trips.columns])
    digest = [F.xxhash64(F.lit(seed), nulls, *trips.columns).alias(f"digest_{seed}") for seed in (1, 2)]
    groups = trips.select(*digest).groupBy("digest_1", "digest_2").agg(_n().alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total_rows"),
        _n().alias("distinct_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.max("copies"), F.lit(0)).cast("long").alias("largest_group"),
    )
