"""Keeping published reports up to date as trip files are delivered.

Each delivery is read once. Its partial sums, a few hundred rows, are saved as
one file named after the delivery, and the reports are computed from the saved
sums of all deliveries. The saved file is also the record that the delivery
has been applied: it appears in one step, so a run that stops halfway leaves
either no trace or a finished delivery, and handing the delivery in again
completes or changes nothing.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators.reports import report_partials, reports_from_partials
from tripkit.plans import tables
from tripkit.plans.report_sql import CONFORMED_TRIPS_SQL, long_form_sql
from tripkit.plans.runs import publish_reports, read_published
from tripkit.schema import TRIP_SCHEMA
from tripkit.session import work_dir
from tripkit.sources import fs
from tripkit.sources.trips import conform_schema, prepare_trips


def _saved_sums(state_dir: str, delivery: str) -> str:
    return f"{state_dir.rstrip('/')}/deliveries/{quote(delivery, safe='')}.parquet"


def apply_delivery(trips: DataFrame, delivery: str, state_dir: str) -> bool:
    """Save the partial sums of a delivery's trips, unless that was done before; says whether it was done now."""
    spark = trips.sparkSession
    target = _saved_sums(state_dir, delivery)
    if fs.exists(spark, target):
        return False
    staging = f"{state_dir.rstrip('/')}/staging-{uuid.uuid4().hex}"
    report_partials(trips).coalesce(1).write.parquet(staging)
    part = next(e.path for e in fs.list_children(spark, staging) if e.name.startswith("part-"))
    fs.make_dirs(spark, f"{state_dir.rstrip('/')}/deliveries")
    fs.publish(spark, part, target)
    fs.remove(spark, staging)
    return True


def applied_sums(spark: SparkSession, state_dir: str) -> DataFrame:
    """Partial sums of all deliveries applied so far, stacked."""
    schema = report_partials(spark.createDataFrame([], TRIP_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{state_dir.rstrip('/')}/deliveries")


def refresh_reports(trips: DataFrame, delivery: str, zones: DataFrame, state_dir: str, output_dir: str, optimized: bool = False) -> DataFrame:
    """Apply a delivery and publish the reports over all deliveries so far; returns them read back.

    ``delivery`` is the delivery's lasting name: two deliveries of the same
    name count once, whatever they hold. The order of deliveries doesn't
    matter. Reports are published again even if the delivery was known, in case
    an earlier run stopped before it had published them.
    """
    spark = trips.sparkSession
    apply_delivery(trips, delivery, state_dir)
    reports = reports_from_partials(applied_sums(spark, state_dir), zones, optimized=optimized)
    return read_published(spark, output_dir, publish_reports(reports, output_dir))


def incremental_report_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Take the three trip tables as deliveries, oldest exporter first, and refresh the reports after each."""
    state_dir = state_dir or work_dir(spark, "report-state")
    output_dir = output_dir or work_dir(spark, "refreshed-reports")
    zones = tables.zones(spark, tables_dir)
    for name in (tables.TRIPS_LEGACY, tables.TRIPS, tables.TRIPS_EXPORT):
        trips = prepare_trips(conform_schema(tables.raw_table(spark, tables_dir, name), source=name))
        cells = refresh_reports(trips, name, zones, state_dir, output_dir)
    return cells


INCREMENTAL_REPORT_REFRESH_SQL = long_form_sql(trips=CONFORMED_TRIPS_SQL)
