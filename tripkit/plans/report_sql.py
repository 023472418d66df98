"""Reference SQL (DuckDB dialect) for report sets in long form.

``long_form_sql`` states the standard or optimized report set over any
relation with the eight trip columns, as (report, key, metric, value) rows,
optionally per calendar year of pickup with a span per year.
"""

from __future__ import annotations

_YEARS = """year(max(p)) - year(min(p))
      - CASE WHEN strftime(max(p), '%m-%d %H:%M:%S.%f') < strftime(min(p), '%m-%d %H:%M:%S.%f') THEN 1 ELSE 0 END"""

CONFORMED_TRIPS_SQL = """(
  SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(PULocationID AS BIGINT) AS PULocationID,
         CAST(DOLocationID AS BIGINT) AS DOLocationID, CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(tip_amount AS DOUBLE) AS tip_amount, CAST(total_amount AS DOUBLE) AS total_amount
  FROM yellow_trips
  UNION ALL
  SELECT CAST(tpep_pickup_datetime AS TIMESTAMP), CAST(tpep_dropoff_datetime AS TIMESTAMP),
         CAST(trip_distance AS DOUBLE), CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
         CAST(fare_amount AS DOUBLE), CAST(tip_amount AS DOUBLE), CAST(total_amount AS DOUBLE)
  FROM yellow_trips_legacy
  UNION ALL
  SELECT CAST(tpep_pickup_datetime AS TIMESTAMP), CAST(tpep_dropoff_datetime AS TIMESTAMP),
         CAST(trip_distance AS DOUBLE), CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
         CAST(fare_amount AS DOUBLE), CAST(tip_amount AS DOUBLE), CAST(total_amount AS DOUBLE)
  FROM yellow_trips_export)"""


def long_form_sql(trips: str = "yellow_trips", optimized: bool = False, month_number: bool = False, by_year: bool = False) -> str:
    zones = "(SELECT LocationID, min(Borough) AS Borough FROM taxi_zones GROUP BY LocationID)" if optimized else "taxi_zones"
    yr = "year(tpep_pickup_datetime)" if by_year else "0"
    month_key = "CAST(month(p) AS VARCHAR)" if month_number else "upper(strftime(p, '%B'))"
    month_report = "3_trips_per_month_number" if month_number else "3_trips_per_month"
    rate = "CAST(count(*) // NULLIF(s.{unit}, 0) AS DOUBLE)"
    speed = "CAST(sum(trip_distance) / NULLIF(sum(date_sub('second', p, tpep_dropoff_datetime)) / 3600.0, 0) AS DOUBLE)"
    parts = [
        f"""SELECT t.yr, '1_trips_per_borough' AS report, z.Borough AS key, 'trips' AS metric, {rate.format(unit='span_days')} AS value
  FROM t JOIN {zones} z ON t.PULocationID = z.LocationID JOIN span s ON s.yr = t.yr GROUP BY t.yr, z.Borough, s.span_days""",
        f"""SELECT t.yr, '{month_report}', {month_key}, 'trips', {rate.format(unit='span_years')}
  FROM t JOIN span s ON s.yr = t.yr GROUP BY t.yr, 3, s.span_years""",
        f"""SELECT t.yr, '5_average_tips_by_borough', z.Borough, 'avg_tips', avg(tip_amount)
  FROM t JOIN {zones} z ON t.DOLocationID = z.LocationID GROUP BY t.yr, z.Borough""",
    ]
    if optimized:
        parts += [
            f"""SELECT t.yr, '2-4_trips_and_speed_per_hour', CAST(hour(p) AS VARCHAR), 'trips', {rate.format(unit='span_days')}
  FROM t JOIN span s ON s.yr = t.yr GROUP BY t.yr, 3, s.span_days""",
            f"""SELECT t.yr, '2-4_trips_and_speed_per_hour', CAST(hour(p) AS VARCHAR), 'avg_speed', {speed}
  FROM t GROUP BY t.yr, 3""",
        ]
    else:
        parts += [
            f"""SELECT t.yr, '2_trips_per_hour', CAST(hour(p) AS VARCHAR), 'trips', {rate.format(unit='span_days')}
  FROM t JOIN span s ON s.yr = t.yr GROUP BY t.yr, 3, s.span_days""",
            f"""SELECT t.yr, '4_average_speed', CAST(hour(p) AS VARCHAR), 'avg_speed', {speed}
  FROM t GROUP BY t.yr, 3""",
        ]
    body = "\nUNION ALL\n".join(parts)
    select = "CAST(yr AS INTEGER) AS year, report, key, metric, value" if by_year else "report, key, metric, value"
    return f"""
WITH t AS (SELECT *, tpep_pickup_datetime AS p, {yr} AS yr FROM {trips}),
span AS (SELECT yr, date_sub('second', min(p), max(p)) // 86400 AS span_days, {_YEARS} AS span_years FROM t GROUP BY yr),
cells AS (
{body})
SELECT {select} FROM cells
"""
