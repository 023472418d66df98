"""Report runs: compute a report set and publish each report as a named CSV file.

A run reads trips (fixed schema, or a folder of drifting files) and the zone
lookup, builds the standard or optimized report set around one span,
writes ``<output_dir>/<report>.csv`` for each report, and returns the
published files read back and stacked as (report, key, metric, value).
Rerunning into the same folder replaces stale report files and leftover
staging folders and leaves unrelated files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.reports import build_reports, to_long_form, trips_per_hour
from tripkit.plans import tables
from tripkit.plans.report_sql import CONFORMED_TRIPS_SQL, long_form_sql
from tripkit.schema import PICKUP, TRIPS_PER_HOUR
from tripkit.session import work_dir
from tripkit.sources.report_csv import read_report, write_report, write_report_partitioned
from tripkit.sources.trips import prepare_trips, read_trips, read_trips_harmonized, read_trips_inferred
from tripkit.sources.zones import read_zones


def publish_reports(reports: dict[str, DataFrame], output_dir: str) -> list[str]:
    """Write each report as ``<output_dir>/<name>.csv``; returns the names written."""
    for name, df in reports.items():
        write_report(df, output_dir, name)
    return list(reports)


def read_published(spark: SparkSession, output_dir: str, names: list[str]) -> DataFrame:
    """Published reports read back under their schemas, stacked in long form."""
    return to_long_form({n: read_report(spark, output_dir, n) for n in names})


def run_reports(trips: DataFrame, zones: DataFrame, output_dir: str, optimized: bool = False) -> DataFrame:
    """Build, publish and read back one report set."""
    names = publish_reports(build_reports(trips, zones, optimized=optimized, materialize=True), output_dir)
    return read_published(trips.sparkSession, output_dir, names)


def standard_report_run(spark: SparkSession, trips_path: str, zones_path: str, output_dir: str) -> DataFrame:
    """Standard run: fixed-schema trips, every lookup row joined, reports 1-5."""
    return run_reports(read_trips(spark, trips_path), read_zones(spark, zones_path), output_dir, optimized=False)


def optimized_report_run(spark: SparkSession, trips_path: str, zones_path: str, output_dir: str) -> DataFrame:
    """Optimized run: one label per id, reports 1, 2-4 (fused), 3 and 5."""
    return run_reports(read_trips(spark, trips_path), read_zones(spark, zones_path), output_dir, optimized=True)


def cloud_report_run(spark: SparkSession, trips_dir: str, zones_path: str, output_dir: str) -> DataFrame:
    """Standard run over a folder of monthly trip files whose column types drift."""
    trips = prepare_trips(read_trips_harmonized(spark, trips_dir), on_null="error")
    return run_reports(trips, read_zones(spark, zones_path), output_dir, optimized=False)


def exploration_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory run: stored-schema trips minus unused columns; report 3 keyed by month number.

    Nothing is published; trips are read once into stored partial sums
    shared by the five reports.
    """
    raw = read_trips_inferred(spark, tables.table_path(tables_dir, tables.TRIPS))
    trips = prepare_trips(raw, on_null="error")
    reports = build_reports(trips, tables.zones(spark, tables_dir), month_label="number", materialize=True)
    return to_long_form(reports)


def yearly_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The five standard reports per calendar year of pickup, each year with its own span.

    Each report is published once per year as ``<output_dir>/year=<y>/<report>.csv``
    by a single partitioned write.
    """
    output_dir = output_dir or work_dir(spark, "yearly-reports")
    trips = tables.trips(spark, tables_dir).withColumn("year", F.year(PICKUP))
    reports = build_reports(trips, tables.zones(spark, tables_dir), by=["year"], materialize=True)
    for name, df in reports.items():
        write_report_partitioned(df, output_dir, name, "year")
    return to_long_form(reports, by=["year"])


def publish_report_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish report 2 as the single file ``2_trips_per_hour.csv`` and read it back."""
    output_dir = output_dir or work_dir(spark, "published")
    write_report(trips_per_hour(tables.trips(spark, tables_dir)), output_dir, TRIPS_PER_HOUR)
    return read_report(spark, output_dir, TRIPS_PER_HOUR)


STANDARD_REPORT_RUN_SQL = long_form_sql()
OPTIMIZED_REPORT_RUN_SQL = long_form_sql(optimized=True)
CLOUD_REPORT_RUN_SQL = long_form_sql(trips=CONFORMED_TRIPS_SQL)
REPORT_RUN_RESTART_SQL = STANDARD_REPORT_RUN_SQL
EXPLORATION_REPORTS_SQL = long_form_sql(month_number=True)
YEARLY_REPORTS_SQL = long_form_sql(by_year=True)
PUBLISH_REPORT_CSV_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(count(*) // NULLIF((SELECT date_sub('second', min(tpep_pickup_datetime), max(tpep_pickup_datetime)) // 86400
                                FROM yellow_trips), 0) AS BIGINT) AS trips
FROM yellow_trips GROUP BY 1
"""
READ_ZONES_SQL = "SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough FROM taxi_zones"
READ_TRIPS_HARMONIZED_SQL = f"SELECT * FROM {CONFORMED_TRIPS_SQL}"
