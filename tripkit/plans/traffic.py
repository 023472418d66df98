"""Jobs on how trips relate in time, with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import release, rhythms, shifts, traffic, waiting
from tripkit.plans import tables
from tripkit.session import work_dir
from tripkit.sources.trip_store import load_trips, read_trip_store


def peak_trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at the same moment of each date: how many taxis the day needed at least."""
    return traffic.peak_trips(tables.trips(spark, tables_dir))


# Every moment at which the number of trips under way can rise: pickups, and
# midnight of each date that a trip touches.
PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH t AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
changes AS (SELECT m, sum(change) AS change FROM (SELECT p AS m, 1 AS change FROM t UNION ALL SELECT d, -1 FROM t) GROUP BY m),
levels AS (SELECT m, sum(change) OVER (ORDER BY m) AS level FROM changes),
days AS (SELECT unnest(generate_series(date_trunc('day', min(p)), max(d), INTERVAL 1 DAY)) AS midnight FROM t),
moments AS (SELECT m, level FROM levels
            UNION ALL SELECT midnight, level FROM days ASOF JOIN levels ON midnight >= m)
SELECT CAST(m AS DATE) AS trip_date, CAST(max(level) AS BIGINT) AS peak, arg_min(m, (-level, m)) AS peak_at
FROM moments GROUP BY 1 HAVING max(level) > 0
"""


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips that another trip on the same route could have joined, by pickup hour."""
    return traffic.shareable_by_hour(tables.trips(spark, tables_dir))


SHAREABLE_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT PULocationID AS a, DOLocationID AS b, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, trip_distance AS m FROM yellow_trips),
near AS (SELECT p, count(*) OVER (PARTITION BY a, b ORDER BY p RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING) > 1 AS shared FROM t)
SELECT CAST(hour(p) AS INTEGER) AS hour, count(*) AS trips, count(*) FILTER (shared) AS shareable_trips, count(*) FILTER (shared) / count(*) AS share
FROM near GROUP BY 1
"""


def route_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much longer trips take at each hour than their routes usually do."""
    return traffic.route_delays(tables.trips(spark, tables_dir))


ROUTE_DELAY_BY_HOUR_SQL = """
WITH t AS (SELECT *, date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s FROM yellow_trips),
counted AS (SELECT hour(tpep_pickup_datetime) AS h, s, avg(s) OVER (PARTITION BY PULocationID, DOLocationID) AS usual FROM t WHERE s > 0 AND s <= 10800)
SELECT CAST(h AS INTEGER) AS hour, count(*) AS trips, sum(s) / sum(usual) AS delay_index FROM counted GROUP BY 1
"""


def zone_rhythm_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones grouped by the daily rhythm of their demand, such as offices, homes and nightlife."""
    return rhythms.cluster_rhythms(tables.trips(spark, tables_dir))


def taxi_wait_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where taxis stand idle after a drop-off, and where pickups find no free taxi."""
    return waiting.taxi_waits(tables.trips(spark, tables_dir))


def zone_demand_shifts(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2019, 1, 1), last: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """When each zone's daily demand moved to a lasting new level, and the levels."""
    return shifts.demand_stretches(tables.trips(spark, tables_dir), first, last)


def public_flow_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys between areas for publication: every figure rests on at least ten journeys."""
    return release.release_flows(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


PUBLIC_FLOW_RELEASE_SQL = """
WITH labels AS (SELECT LocationID AS id, min(Borough) AS borough FROM taxi_zones GROUP BY 1),
journeys AS (SELECT DISTINCT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS a, DOLocationID AS b, trip_distance FROM yellow_trips),
zone_groups AS (SELECT CAST(p AS DATE) AS date, a, b, date_sub('second', p, d) AS s, count(*) OVER (PARTITION BY CAST(p AS DATE), a, b) AS n FROM journeys),
coarse AS (SELECT date, coalesce(f.borough, 'Unknown') AS a, coalesce(t.borough, 'Unknown') AS b, s
           FROM zone_groups LEFT JOIN labels f ON a = f.id LEFT JOIN labels t ON b = t.id WHERE n < 10),
borough_groups AS (SELECT *, count(*) OVER (PARTITION BY date, a, b) AS n FROM coarse)
SELECT 1 AS level, date AS from_date, CAST(a AS VARCHAR) AS pickup_area, CAST(b AS VARCHAR) AS dropoff_area, count(*) AS journeys, avg(s) AS avg_seconds
FROM zone_groups WHERE n >= 10 GROUP BY ALL
UNION ALL SELECT 2, date, a, b, count(*), avg(s) FROM borough_groups WHERE n >= 10 GROUP BY ALL
UNION ALL SELECT 3, CAST(date_trunc('month', date) AS DATE), a, b, count(*), avg(s) FROM borough_groups WHERE n < 10 GROUP BY ALL HAVING count(*) >= 10
"""


def trip_store_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the trip tables of all exporters into one store divided by month, and read it back.

    The older exporter's file is loaded again at the end, as when a corrected
    file comes in; it replaces its own rows.
    """
    store_dir = store_dir or work_dir(spark, "trip-store")
    for name in (tables.TRIPS_LEGACY, tables.TRIPS, tables.TRIPS_EXPORT, tables.TRIPS_LEGACY):
        load_trips(tables.raw_table(spark, tables_dir, name), f"{name}.parquet", store_dir)
    return read_trip_store(spark, store_dir)


_STORED = """CAST(VendorID AS BIGINT) AS VendorID, CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
  CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
  CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID,
  CAST(DOLocationID AS BIGINT) AS DOLocationID, CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"""
TRIP_STORE_LOAD_SQL = f"""
SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month FROM (
  SELECT {_STORED}, Airport_fee FROM yellow_trips
  UNION ALL SELECT {_STORED}, NULL FROM yellow_trips_legacy
  UNION ALL SELECT {_STORED}, airport_fee FROM yellow_trips_export)
"""
