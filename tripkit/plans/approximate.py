"""Approximate jobs: each result is within a stated error of the exact answer.

They have no reference SQL (an approximation has no single right value);
the tests compare them with exact computations within the stated bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import approx, percentiles, profiles
from tripkit.plans import tables
from tripkit.schema import PU_ID


def approx_speed_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of per-trip speed by hour (rank error ~1e-4 n)."""
    speeds = profiles.positive_duration_speeds(tables.trips(spark, tables_dir))
    q = percentiles.approx_percentiles(speeds, "hour", "speed", {"median_speed": 0.5, "p90_speed": 0.9})
    return q.select("hour", F.col("n").alias("n_trips"), "median_speed", "p90_speed")


def approx_distinct_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct zone pairs served from each pickup borough."""
    return approx.distinct_pairs_per_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


def approx_heavy_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of all pickups, with counts."""
    hh = approx.heavy_hitters(tables.trips(spark, tables_dir), PU_ID, share=0.01)
    return hh.select(F.col(PU_ID).cast("long").alias("location_id"), F.col("est_n").alias("est_trips"))


def approx_median_tip_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median tip by drop-off borough, with exact trip counts."""
    return approx.median_tip_by_dropoff_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


def sampled_trips_per_borough(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """Pickups per borough estimated from a ten percent sample of trips."""
    return approx.sampled_counts_per_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir), 0.1, seed)
