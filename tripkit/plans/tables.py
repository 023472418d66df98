"""Locating and loading the named input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.sources.trips import read_trips
from tripkit.sources.zones import read_zones

TRIPS = "yellow_trips"
TRIPS_LEGACY = "yellow_trips_legacy"
TRIPS_EXPORT = "yellow_trips_export"
ZONES = "taxi_zones"
REPORT_ROWS = "report_rows"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table under its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under the fixed eight-column schema; a null in a read column fails the job."""
    return read_trips(spark, table_path(tables_dir, TRIPS))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone lookup: 64-bit id and exact borough label."""
    return read_zones(spark, table_path(tables_dir, ZONES))
