"""Readers for trip files, the zone lookup and saved reports; the named-CSV sink."""

from tripkit.sources.report_csv import read_report, write_report
from tripkit.sources.trips import (
    conform_schema,
    list_parquet_files,
    prepare_trips,
    read_trips,
    read_trips_harmonized,
    read_trips_inferred,
    union_all,
)
from tripkit.sources.zones import prepare_zones, read_zones, write_zones_csv

__all__ = [
    "conform_schema",
    "list_parquet_files",
    "prepare_trips",
    "prepare_zones",
    "read_report",
    "read_trips",
    "read_trips_harmonized",
    "read_trips_inferred",
    "read_zones",
    "union_all",
    "write_report",
    "write_zones_csv",
]
