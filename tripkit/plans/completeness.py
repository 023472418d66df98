"""Jobs that find and fill what trip tables lack, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import completeness
from tripkit.plans import tables
from tripkit.schema import DO_ID, DROPOFF, PICKUP, PU_ID, TOTAL
from tripkit.session import work_dir


def delivery_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods for which each vendor's trip files hold data: shows missing deliveries and clocks years off."""
    names = (tables.TRIPS, tables.TRIPS_LEGACY, tables.TRIPS_EXPORT)
    return completeness.delivery_periods({name: tables.raw_table(spark, tables_dir, name) for name in names})


_PICKUPS = "CAST(VendorID AS BIGINT) AS vendor_id, CAST(tpep_pickup_datetime AS TIMESTAMP) AS p"
DELIVERY_GAP_AUDIT_SQL = f"""
WITH t AS (SELECT 'yellow_trips' AS source, {_PICKUPS} FROM yellow_trips
           UNION ALL SELECT 'yellow_trips_legacy', {_PICKUPS} FROM yellow_trips_legacy
           UNION ALL SELECT 'yellow_trips_export', {_PICKUPS} FROM yellow_trips_export),
gaps AS (SELECT *, p - lag(p) OVER (PARTITION BY source, vendor_id ORDER BY p) AS gap FROM t),
periods AS (SELECT *, count(*) FILTER (gap > INTERVAL 604800 SECONDS) OVER (PARTITION BY source, vendor_id ORDER BY p) AS k FROM gaps)
SELECT source, vendor_id, min(p) AS first_pickup, max(p) AS last_pickup, count(*) AS trips,
  date_sub('second', lag(max(p)) OVER (PARTITION BY source, vendor_id ORDER BY k), min(p)) AS gap_seconds
FROM periods GROUP BY source, vendor_id, k
"""


def missing_fee_recovery(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all trips with missing fees filled in to ``out_dir``; returns the rows that lacked one."""
    out_dir = out_dir or work_dir(spark, "trips-with-fees")
    filled = completeness.recover_fees(tables.raw_table(spark, tables_dir, tables.TRIPS))
    filled.write.parquet(out_dir)
    stored = spark.read.schema(filled.schema).parquet(out_dir)
    return stored.where("lacked_fee").select(PICKUP, DROPOFF, PU_ID, DO_ID, TOTAL, F.col("remainder"), *completeness.FEES)


MISSING_FEE_RECOVERY_SQL = """
WITH t AS (SELECT *, CAST(round((coalesce(total_amount, 0) - coalesce(fare_amount, 0) - coalesce(extra, 0) - coalesce(mta_tax, 0)
             - coalesce(tip_amount, 0) - coalesce(tolls_amount, 0) - coalesce(improvement_surcharge, 0)) * 100) AS BIGINT) AS cents FROM yellow_trips),
usual AS (SELECT cents, congestion_surcharge AS c, Airport_fee AS a FROM t WHERE c IS NOT NULL AND a IS NOT NULL
          GROUP BY cents, c, a QUALIFY row_number() OVER (PARTITION BY cents ORDER BY count(*) DESC, c, a) = 1)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount, cents / 100 AS remainder,
  coalesce(congestion_surcharge, c) AS congestion_surcharge, coalesce(Airport_fee, a) AS Airport_fee
FROM t LEFT JOIN usual USING (cents) WHERE congestion_surcharge IS NULL OR Airport_fee IS NULL
"""
