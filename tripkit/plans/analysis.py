"""Analysis jobs over the trip and zone tables, with reference SQL.

Each job is ``(spark, tables_dir[, output_dir])``. Jobs whose purpose is a
stored table (zone-hour demand, distinct trips, the quarantine) write it
under ``output_dir`` (a fresh folder under the checkpoint folder by default)
and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import percentiles, profiles, quality, reports
from tripkit.operators.span import observation_span
from tripkit.plans import tables
from tripkit.schema import FARE, PU_ID, TRIP_COLUMNS
from tripkit.session import materialize, work_dir

_ONE_LABEL = "(SELECT LocationID, min(Borough) AS Borough FROM taxi_zones GROUP BY LocationID)"
_SECS = "date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)"
_SPEED = f"sum(trip_distance) / NULLIF(sum({_SECS}) / 3600.0, 0)"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_table(spark, tables_dir, tables.TRIPS)


def borough_hour_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per day by pickup borough and hour."""
    trips = tables.trips(spark, tables_dir)
    return profiles.borough_hour_rates(trips, tables.zones(spark, tables_dir), observation_span(trips))


BOROUGH_HOUR_RATES_SQL = f"""
SELECT z.Borough AS borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n_trips,
       CAST(count(*) // NULLIF((SELECT date_sub('second', min(tpep_pickup_datetime), max(tpep_pickup_datetime)) // 86400
                                FROM yellow_trips), 0) AS BIGINT) AS trips
FROM yellow_trips t JOIN {_ONE_LABEL} z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""


def monthly_trips_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and fares by calendar year and month of pickup."""
    return profiles.monthly_trips_by_year(tables.trips(spark, tables_dir))


MONTHLY_TRIPS_BY_YEAR_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, sum(fare_amount) AS total_fare
FROM yellow_trips GROUP BY 1, 2
"""


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distance and amounts by pickup date."""
    return profiles.daily_trip_counts(tables.trips(spark, tables_dir))


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(trip_distance) AS total_distance, sum(total_amount) AS total_amount
FROM yellow_trips GROUP BY 1
"""


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination borough pairs with trips, mean tip and mean distance."""
    return profiles.borough_flow_matrix(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trips,
       avg(tip_amount) AS avg_tip, avg(trip_distance) AS avg_distance
FROM yellow_trips t JOIN {_ONE_LABEL} p ON t.PULocationID = p.LocationID
JOIN {_ONE_LABEL} d ON t.DOLocationID = d.LocationID
GROUP BY 1, 2
"""


def tip_share_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tipping by payment type."""
    return profiles.tip_share_by_payment_type(_raw(spark, tables_dir))


TIP_SHARE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       avg(tip_amount) AS avg_tip, sum(tip_amount) / NULLIF(sum(fare_amount), 0) AS tip_rate
FROM yellow_trips GROUP BY 1
"""


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per recorded passenger count, missing counts included."""
    return profiles.passenger_count_distribution(_raw(spark, tables_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trips, count(*) / (SELECT count(*) FROM yellow_trips) AS share
FROM yellow_trips GROUP BY 1
"""


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per five-minute duration bucket, with buckets for negative and two hours or more."""
    return profiles.trip_duration_histogram(tables.trips(spark, tables_dir))


TRIP_DURATION_HISTOGRAM_SQL = f"""
SELECT CAST(CASE WHEN d < 0 THEN -5 WHEN d >= 7200 THEN 120 ELSE 5 * floor(d / 300) END AS INTEGER) AS bucket_minute,
       count(*) AS trips
FROM (SELECT {_SECS} AS d FROM yellow_trips) GROUP BY 1
"""


def same_zone_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips starting and ending in the same zone, per pickup borough."""
    return profiles.same_zone_trip_share(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


SAME_ZONE_TRIP_SHARE_SQL = f"""
SELECT z.Borough AS borough, count(*) AS trips, count(*) FILTER (WHERE PULocationID = DOLocationID) AS same_zone_trips,
       count(*) FILTER (WHERE PULocationID = DOLocationID) / count(*) AS share
FROM yellow_trips t JOIN {_ONE_LABEL} z ON t.PULocationID = z.LocationID GROUP BY 1
"""


def cumulative_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of trips over calendar months."""
    return profiles.cumulative_trips_by_month(tables.trips(spark, tables_dir))


CUMULATIVE_TRIPS_BY_MONTH_SQL = """
SELECT year, month, trips, CAST(sum(trips) OVER (ORDER BY year, month) AS BIGINT) AS cumulative_trips
FROM (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
             count(*) AS trips FROM yellow_trips GROUP BY 1, 2)
"""


def zone_hourly_demand(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pickups per zone, date and hour, stored as a table partitioned by pickup date."""
    output_dir = output_dir or work_dir(spark, "zone-hourly-demand")
    demand = profiles.zone_hourly_demand(tables.trips(spark, tables_dir))
    demand.repartition("pickup_date").write.mode("overwrite").partitionBy("pickup_date").parquet(output_dir)
    return spark.read.schema(demand.schema).parquet(output_dir).select("location_id", "pickup_date", "hour", "trips")


ZONE_HOURLY_DEMAND_SQL = """
SELECT PULocationID AS location_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM yellow_trips GROUP BY 1, 2, 3
"""


def surcharge_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly congestion and airport fee totals, with rows missing fee fields."""
    return profiles.surcharge_totals_by_month(_raw(spark, tables_dir))


SURCHARGE_TOTALS_BY_MONTH_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       coalesce(sum(congestion_surcharge), 0) AS congestion_total, coalesce(sum(Airport_fee), 0) AS airport_fee_total,
       count(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing_fee_rows
FROM yellow_trips GROUP BY 1, 2
"""


def top_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest pickup-to-drop-off zone pairs."""
    return profiles.top_zone_pairs(tables.trips(spark, tables_dir))


TOP_ZONE_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank, *
FROM (SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS trips
      FROM yellow_trips GROUP BY 1, 2)
ORDER BY rank LIMIT 20
"""


def top_pickup_zones_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest pickup zones of each borough."""
    return profiles.top_pickup_zones_by_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


TOP_PICKUP_ZONES_BY_BOROUGH_SQL = f"""
SELECT * FROM (
  SELECT z.Borough AS borough,
         CAST(row_number() OVER (PARTITION BY z.Borough ORDER BY c.trips DESC, c.location_id) AS INTEGER) AS rank,
         c.location_id, c.trips
  FROM (SELECT PULocationID AS location_id, count(*) AS trips FROM yellow_trips GROUP BY 1) c
  JOIN {_ONE_LABEL} z ON c.location_id = z.LocationID)
WHERE rank <= 3
"""


def speed_by_borough_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed by pickup borough and hour."""
    return profiles.speed_by_borough_hour(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


SPEED_BY_BOROUGH_HOUR_SQL = f"""
SELECT z.Borough AS borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, {_SPEED} AS avg_speed
FROM yellow_trips t JOIN {_ONE_LABEL} z ON t.PULocationID = z.LocationID GROUP BY 1, 2
"""


def hour_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and average speed for each of the 168 hours of the week."""
    return profiles.hour_of_week_profile(tables.trips(spark, tables_dir))


HOUR_OF_WEEK_PROFILE_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, {_SPEED} AS avg_speed
FROM yellow_trips GROUP BY 1, 2
"""


def busiest_hour_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup hour with the most trips in each borough."""
    return profiles.busiest_hour_per_borough(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


BUSIEST_HOUR_PER_BOROUGH_SQL = f"""
SELECT borough, hour, trips FROM (
  SELECT z.Borough AS borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
         row_number() OVER (PARTITION BY z.Borough ORDER BY count(*) DESC, hour(tpep_pickup_datetime)) AS r
  FROM yellow_trips t JOIN {_ONE_LABEL} z ON t.PULocationID = z.LocationID GROUP BY z.Borough, hour(tpep_pickup_datetime))
WHERE r = 1
"""


def rolling_seven_day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pickups per borough with a trailing seven-calendar-day total."""
    return profiles.rolling_seven_day_trips(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


ROLLING_SEVEN_DAY_TRIPS_SQL = f"""
SELECT borough, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY borough ORDER BY pickup_date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM (SELECT z.Borough AS borough, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM yellow_trips t JOIN {_ONE_LABEL} z ON t.PULocationID = z.LocationID GROUP BY 1, 2)
"""


def longest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred trips with the greatest recorded distance."""
    return profiles.longest_trips(tables.trips(spark, tables_dir))


LONGEST_TRIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trip_distance DESC, tpep_pickup_datetime, tpep_dropoff_datetime,
                                        PULocationID, DOLocationID) AS INTEGER) AS rank,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, PULocationID, DOLocationID, total_amount
FROM yellow_trips ORDER BY rank LIMIT 100
"""


def fare_revenue_by_vendor_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts charged per vendor and calendar month of pickup."""
    return profiles.fare_revenue_by_vendor_month(_raw(spark, tables_dir))


FARE_REVENUE_BY_VENDOR_MONTH_SQL = """
SELECT VendorID AS vendor_id, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS trips,
       sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total, sum(total_amount) AS amount_total
FROM yellow_trips GROUP BY 1, 2, 3
"""


def speed_percentiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of per-trip speed by pickup hour."""
    speeds = profiles.positive_duration_speeds(tables.trips(spark, tables_dir))
    result = percentiles.exact_percentiles(speeds, "hour", "speed", {"median_speed": 0.5, "p90_speed": 0.9})
    return result.select("hour", F.col("n").alias("n_trips"), "median_speed", "p90_speed")


SPEED_PERCENTILES_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n_trips,
       quantile_cont(trip_distance / (d / 3600.0), 0.5) AS median_speed,
       quantile_cont(trip_distance / (d / 3600.0), 0.9) AS p90_speed
FROM (SELECT *, {_SECS} AS d FROM yellow_trips) WHERE d > 0 GROUP BY 1
"""


def schema_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each trip source's stored columns differ from the fixed schema, and failing casts."""
    names = (tables.TRIPS, tables.TRIPS_LEGACY, tables.TRIPS_EXPORT)
    return quality.schema_drift({n: tables.raw_table(spark, tables_dir, n) for n in names})


def trip_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each plausibility check."""
    return quality.quality_audit(_raw(spark, tables_dir), tables.zones(spark, tables_dir))


_FEE_SUM = " + ".join(
    f"coalesce({c}, 0)"
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee")
)

TRIP_QUALITY_AUDIT_SQL = f"""
WITH t AS (SELECT *, {_SECS} AS d,
                  PULocationID IN (SELECT LocationID FROM taxi_zones) AS pu_known,
                  DOLocationID IN (SELECT LocationID FROM taxi_zones) AS do_known FROM yellow_trips),
c AS (SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
        count(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
        count(*) FILTER (WHERE d > 86400) AS long_duration,
        count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
        count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
        count(*) FILTER (WHERE tip_amount < 0) AS negative_tip,
        count(*) FILTER (WHERE abs(total_amount - ({_FEE_SUM})) > 0.005) AS total_mismatch,
        count(*) FILTER (WHERE NOT pu_known) AS unmatched_pickup_zone,
        count(*) FILTER (WHERE NOT do_known) AS unmatched_dropoff_zone,
        count(*) FILTER (WHERE passenger_count IS NULL) AS missing_passenger_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips)) AS repeated_row
      FROM t)
SELECT "check", violations, total_rows FROM c
UNPIVOT (violations FOR "check" IN (negative_duration, zero_duration, long_duration, zero_distance, negative_fare,
         negative_tip, total_mismatch, unmatched_pickup_zone, unmatched_dropoff_zone, missing_passenger_count, repeated_row))
"""


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write clean trips and the quarantine (with reasons) as two tables; return the quarantine."""
    output_dir = (output_dir or work_dir(spark, "quarantine")).rstrip("/")
    clean, quarantine = quality.split_quarantine(_raw(spark, tables_dir), tables.zones(spark, tables_dir))
    clean.write.mode("overwrite").parquet(f"{output_dir}/clean")
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/quarantine")


_REASONS_SQL = """list_filter([
  CASE WHEN d > 86400 THEN 'long_duration' END,
  CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration' END,
  CASE WHEN DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unmatched_dropoff_zone' END,
  CASE WHEN PULocationID NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unmatched_pickup_zone' END,
  CASE WHEN trip_distance = 0 THEN 'zero_distance' END,
  CASE WHEN tpep_dropoff_datetime = tpep_pickup_datetime THEN 'zero_duration' END], lambda x: x IS NOT NULL)"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, reasons FROM (
  SELECT *, {_REASONS_SQL} AS reasons FROM (SELECT *, {_SECS} AS d FROM yellow_trips))
WHERE len(reasons) > 0
"""


def duplicate_trip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and surplus rows, and the largest group of identical rows."""
    return quality.duplicate_audit(_raw(spark, tables_dir))


_ALL_TRIP_COLUMNS = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
  store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"""

DUPLICATE_TRIP_AUDIT_SQL = f"""
SELECT coalesce(sum(c), 0)::BIGINT AS total_rows, count(*) AS distinct_rows,
       coalesce(sum(c - 1), 0)::BIGINT AS repeated_rows, coalesce(max(c), 0)::BIGINT AS largest_group
FROM (SELECT count(*) AS c FROM yellow_trips GROUP BY {_ALL_TRIP_COLUMNS})
"""


def distinct_trips(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One copy of each distinct trip row, all columns, written as a table."""
    output_dir = output_dir or work_dir(spark, "distinct-trips")
    _raw(spark, tables_dir).distinct().write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"


def report_denominators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate reports with the raw count and the span that each rate is made of."""
    trips, zones = tables.trips(spark, tables_dir), tables.zones(spark, tables_dir)
    span = materialize(observation_span(trips), "span")
    parts = [
        ("1_trips_per_borough", "borough", "span_days", reports.trips_per_borough(trips, zones, span, with_counts=True)),
        ("2_trips_per_hour", "hour", "span_days", reports.trips_per_hour(trips, span, with_counts=True)),
        ("3_trips_per_month", "month", "span_years", reports.trips_per_month(trips, span, with_counts=True)),
    ]
    rows = [
        report.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("key"), "n_trips", F.col(unit).cast("long").alias("span"), "trips")
        for name, key, unit, report in parts
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


REPORT_DENOMINATORS_SQL = """
WITH s AS (
    SELECT date_sub('second', min(tpep_pickup_datetime), max(tpep_pickup_datetime)) // 86400 AS days,
           date_sub('year', min(tpep_pickup_datetime), max(tpep_pickup_datetime)) AS years FROM yellow_trips),
c AS (
    SELECT '1_trips_per_borough' AS report, z.Borough AS key, count(*) AS n, 'd' AS unit
    FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 2
    UNION ALL SELECT '2_trips_per_hour', CAST(hour(tpep_pickup_datetime) AS VARCHAR), count(*), 'd' FROM yellow_trips GROUP BY 2
    UNION ALL SELECT '3_trips_per_month', upper(monthname(tpep_pickup_datetime)), count(*), 'y' FROM yellow_trips GROUP BY 2)
SELECT report, key, n AS n_trips, CAST(if(unit = 'd', days, years) AS BIGINT) AS span,
       CAST(n // NULLIF(if(unit = 'd', days, years), 0) AS BIGINT) AS trips
FROM c, s
"""


def zone_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean fare by the service zone of the pickup, one label per zone id."""
    per_zone = _raw(spark, tables_dir).groupBy(F.col(PU_ID).alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(FARE).alias("fares"), F.count(FARE).alias("with_fare")
    )
    labels = tables.raw_table(spark, tables_dir, tables.ZONES).groupBy(F.col("LocationID").cast("long").alias("zone_id")).agg(F.min("service_zone").alias("service_zone"))
    return (
        per_zone.join(labels, "zone_id")
        .groupBy("service_zone")
        .agg(F.sum("n").alias("trips"), (F.try_divide(F.sum("fares"), F.sum("with_fare"))).alias("avg_fare"))
    )


ZONE_SERVICE_REPORT_SQL = """
SELECT service_zone, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM yellow_trips t JOIN (SELECT LocationID, min(service_zone) AS service_zone FROM taxi_zones GROUP BY 1) z
  ON t.PULocationID = z.LocationID
GROUP BY 1
"""
