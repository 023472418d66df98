"""The report family as jobs over a tables folder, with reference SQL.

Each ``*_SQL`` constant states the same result in plain SQL over views named
after the tables (DuckDB dialect); the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.time import elapsed_days, elapsed_seconds, elapsed_years
from tripkit.operators import reports, span, zones
from tripkit.operators.ordering import order_by_key, order_by_month
from tripkit.plans import tables
from tripkit.schema import DO_ID, DROPOFF, PICKUP, PU_ID
from tripkit.sources import trips as trip_readers

# Shared SQL fragments: the span in complete days and complete years.
_SPAN_CTE = """span AS (
  SELECT date_sub('second', min(tpep_pickup_datetime), max(tpep_pickup_datetime)) // 86400 AS span_days,
         year(max(tpep_pickup_datetime)) - year(min(tpep_pickup_datetime))
           - CASE WHEN strftime(max(tpep_pickup_datetime), '%m-%d %H:%M:%S.%f')
                     < strftime(min(tpep_pickup_datetime), '%m-%d %H:%M:%S.%f') THEN 1 ELSE 0 END AS span_years
  FROM yellow_trips)"""
_ONE_LABEL_CTE = "zone1 AS (SELECT LocationID, min(Borough) AS Borough FROM taxi_zones GROUP BY LocationID)"


def observation_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last pickup with complete days and years between them."""
    return span.observation_span(tables.trips(spark, tables_dir))


OBSERVATION_SPAN_SQL = f"""
WITH {_SPAN_CTE}
SELECT (SELECT min(tpep_pickup_datetime) FROM yellow_trips) AS first_pickup,
       (SELECT max(tpep_pickup_datetime) FROM yellow_trips) AS last_pickup,
       CAST(span_days AS BIGINT) AS span_days, CAST(span_years AS BIGINT) AS span_years
FROM span
"""


def trips_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 (standard): pickups per day by borough, every lookup row joined."""
    return reports.trips_per_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


TRIPS_PER_BOROUGH_SQL = f"""
WITH {_SPAN_CTE}
SELECT z.Borough AS borough, CAST(count(*) // NULLIF((SELECT span_days FROM span), 0) AS BIGINT) AS trips
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
"""


def trips_per_borough_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 (optimized): pickups per day by borough, one label per id."""
    return reports.trips_per_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir), lookup=True)


TRIPS_PER_BOROUGH_LOOKUP_SQL = f"""
WITH {_SPAN_CTE}, {_ONE_LABEL_CTE}
SELECT z.Borough AS borough, CAST(count(*) // NULLIF((SELECT span_days FROM span), 0) AS BIGINT) AS trips
FROM yellow_trips t JOIN zone1 z ON t.PULocationID = z.LocationID
GROUP BY z.Borough
"""


def trips_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2: pickups per day by pickup hour."""
    return reports.trips_per_hour(tables.trips(spark, tables_dir))


TRIPS_PER_HOUR_SQL = f"""
WITH {_SPAN_CTE}
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(count(*) // NULLIF((SELECT span_days FROM span), 0) AS BIGINT) AS trips
FROM yellow_trips GROUP BY 1
"""


def trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3: pickups per year by month name, all years pooled."""
    return reports.trips_per_month(tables.trips(spark, tables_dir))


TRIPS_PER_MONTH_SQL = f"""
WITH {_SPAN_CTE}
SELECT upper(strftime(tpep_pickup_datetime, '%B')) AS month,
       CAST(count(*) // NULLIF((SELECT span_years FROM span), 0) AS BIGINT) AS trips
FROM yellow_trips GROUP BY 1
"""


def trips_per_month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 keyed by month number."""
    return reports.trips_per_month_number(tables.trips(spark, tables_dir))


TRIPS_PER_MONTH_NUMBER_SQL = f"""
WITH {_SPAN_CTE}
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(count(*) // NULLIF((SELECT span_years FROM span), 0) AS BIGINT) AS trips
FROM yellow_trips GROUP BY 1
"""


def average_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4: total distance over total trip hours, by pickup hour."""
    return reports.average_speed_by_hour(tables.trips(spark, tables_dir))


AVERAGE_SPEED_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       sum(trip_distance) / NULLIF(sum(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)) / 3600.0, 0) AS avg_speed
FROM yellow_trips GROUP BY 1
"""


def average_tip_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5 (standard): mean tip by drop-off borough, every lookup row joined."""
    return reports.average_tip_by_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


AVERAGE_TIP_BY_BOROUGH_SQL = """
SELECT z.Borough AS destination_borough, avg(t.tip_amount) AS avg_tips
FROM yellow_trips t JOIN taxi_zones z ON t.DOLocationID = z.LocationID
GROUP BY z.Borough
"""


def average_tip_by_borough_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5 (optimized): mean tip by drop-off borough, one label per id."""
    return reports.average_tip_by_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir), lookup=True)


AVERAGE_TIP_BY_BOROUGH_LOOKUP_SQL = f"""
WITH {_ONE_LABEL_CTE}
SELECT z.Borough AS destination_borough, avg(t.tip_amount) AS avg_tips
FROM yellow_trips t JOIN zone1 z ON t.DOLocationID = z.LocationID
GROUP BY z.Borough
"""


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports 2 and 4 fused into one aggregation."""
    return reports.hourly_profile(tables.trips(spark, tables_dir))


HOURLY_PROFILE_SQL = f"""
WITH {_SPAN_CTE}
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(count(*) // NULLIF((SELECT span_days FROM span), 0) AS BIGINT) AS trips,
       sum(trip_distance) / NULLIF(sum(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)) / 3600.0, 0) AS avg_speed
FROM yellow_trips GROUP BY 1
"""


def order_tips_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5 sorted by borough label, with positions."""
    return order_by_key(average_tip_by_borough(spark, tables_dir), "destination_borough")


ORDER_TIPS_BY_BOROUGH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY destination_borough COLLATE "C" ASC NULLS LAST) AS INTEGER) AS position,
       destination_borough, avg_tips
FROM ({AVERAGE_TIP_BY_BOROUGH_SQL})
"""


def order_months_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3 in calendar order, with positions."""
    return order_by_month(trips_per_month(spark, tables_dir))


ORDER_MONTHS_CALENDAR_SQL = f"""
WITH {_SPAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY month(min(tpep_pickup_datetime))) AS INTEGER) AS position,
       upper(strftime(min(tpep_pickup_datetime), '%B')) AS month,
       CAST(count(*) // NULLIF((SELECT span_years FROM span), 0) AS BIGINT) AS trips
FROM yellow_trips GROUP BY month(tpep_pickup_datetime)
"""


def trip_elapsed_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: complete seconds, days and calendar years from pickup to drop-off."""
    t = tables.raw_table(spark, tables_dir, tables.TRIPS).select(
        F.col(PICKUP).cast("timestamp_ntz").alias("pickup"), F.col(DROPOFF).cast("timestamp_ntz").alias("dropoff")
    )
    return t.select(
        "pickup",
        "dropoff",
        elapsed_seconds("pickup", "dropoff").alias("elapsed_seconds"),
        elapsed_days("pickup", "dropoff").alias("elapsed_days"),
        elapsed_years("pickup", "dropoff").alias("elapsed_years"),
    )


TRIP_ELAPSED_UNITS_SQL = """
SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
       date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS elapsed_seconds,
       CAST(trunc(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 86400) AS BIGINT) AS elapsed_days,
       CASE WHEN tpep_dropoff_datetime >= tpep_pickup_datetime
            THEN year(tpep_dropoff_datetime) - year(tpep_pickup_datetime)
                 - CASE WHEN strftime(tpep_dropoff_datetime, '%m-%d %H:%M:%S.%f') < strftime(tpep_pickup_datetime, '%m-%d %H:%M:%S.%f') THEN 1 ELSE 0 END
            ELSE year(tpep_dropoff_datetime) - year(tpep_pickup_datetime)
                 + CASE WHEN strftime(tpep_pickup_datetime, '%m-%d %H:%M:%S.%f') < strftime(tpep_dropoff_datetime, '%m-%d %H:%M:%S.%f') THEN 1 ELSE 0 END
       END AS elapsed_years
FROM yellow_trips
"""


def read_trips_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under the fixed eight-column schema; a null in any of them fails the job."""
    return tables.trips(spark, tables_dir)


_EIGHT = """tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, PULocationID, DOLocationID,
       fare_amount, tip_amount, total_amount"""

READ_TRIPS_FIXED_SQL = f"SELECT {_EIGHT} FROM yellow_trips"


def read_trips_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under their stored schema without the fourteen unused columns."""
    return trip_readers.read_trips_inferred(spark, tables.table_path(tables_dir, tables.TRIPS))


READ_TRIPS_INFERRED_SQL = READ_TRIPS_FIXED_SQL


def prepare_trips_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight report columns, leaving out rows with a null among them."""
    return trip_readers.prepare_trips(tables.raw_table(spark, tables_dir, tables.TRIPS), on_null="drop")


PREPARE_TRIPS_DROP_NULLS_SQL = f"""
SELECT {_EIGHT} FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND fare_amount IS NOT NULL
  AND tip_amount IS NOT NULL AND total_amount IS NOT NULL
"""


def unmatched_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that trips use but the lookup lacks, per role, with trip counts."""
    return zones.unmatched_zone_ids(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir), PU_ID, DO_ID)


UNMATCHED_ZONE_IDS_SQL = """
SELECT CAST(id AS BIGINT) AS location_id, role, count(*) AS trips FROM (
  SELECT PULocationID AS id, 'pickup' AS role FROM yellow_trips
  UNION ALL SELECT DOLocationID, 'dropoff' FROM yellow_trips)
WHERE id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY id, role
"""


def zone_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup ids listed more than once, with their labels."""
    return zones.zone_id_conflicts(tables.zones(spark, tables_dir))


ZONE_ID_CONFLICTS_SQL = """
SELECT CAST(LocationID AS BIGINT) AS location_id, count(*) AS entries,
       list_sort(list_distinct(list(Borough))) AS boroughs
FROM taxi_zones GROUP BY LocationID HAVING count(*) >= 2
"""
