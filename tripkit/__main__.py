"""Command line: publish a report set as named CSV files.

    python -m tripkit report --trips PATH --zones PATH --out DIR [--optimized] [--drifting]
    spark-submit tripkit/__main__.py report ...   (with the package on the Python path)

``--trips`` is a Parquet file or folder under the current trip layout, or
with ``--drifting`` a folder of monthly files whose column types drift.
``--zones`` is the zone lookup (CSV with a header, or Parquet).
"""

from __future__ import annotations

import argparse
import sys

from tripkit.plans.runs import run_reports
from tripkit.session import build_session
from tripkit.sources.trips import prepare_trips, read_trips, read_trips_harmonized
from tripkit.sources.zones import read_zones


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripkit")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="compute and publish the trip reports")
    report.add_argument("--trips", required=True)
    report.add_argument("--zones", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--optimized", action="store_true", help="one label per zone id; reports 2 and 4 fused")
    report.add_argument("--drifting", action="store_true", help="trips are a folder of files with drifting column types")
    args = parser.parse_args(argv)

    spark = build_session("tripkit-reports")
    trips = prepare_trips(read_trips_harmonized(spark, args.trips)) if args.drifting else read_trips(spark, args.trips)
    cells = run_reports(trips, read_zones(spark, args.zones), args.out, optimized=args.optimized)
    for row in cells.orderBy("report", "metric", "key").collect():
        print(f"{row.report}\t{row.key}\t{row.metric}\t{row.value}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
