"""Column names, schemas and fixed labels shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
PU_ID = "PULocationID"
DO_ID = "DOLocationID"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"

# The eight columns every report is computed from, in their fixed order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField(PICKUP, T.TimestampNTZType(), True),
        T.StructField(DROPOFF, T.TimestampNTZType(), True),
        T.StructField(DISTANCE, T.DoubleType(), True),
        T.StructField(PU_ID, T.LongType(), True),
        T.StructField(DO_ID, T.LongType(), True),
        T.StructField(FARE, T.DoubleType(), True),
        T.StructField(TIP, T.DoubleType(), True),
        T.StructField(TOTAL, T.DoubleType(), True),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Stored columns of a raw trip file that no report reads; the exploratory
# reader drops them when present.
UNUSED_TRIP_COLUMNS = [
    "store_and_fwd_flag",
    "RatecodeID",
    "passenger_count",
    "extra",
    "mta_tax",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
    "cbd_congestion_fee",
    "Airport_fee",
    "VendorID",
]

ZONE_ID = "LocationID"
BOROUGH = "Borough"

# Upper-case English month names, January first, as the month report labels them.
MONTH_NAMES = [
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
]

# Report file names and their column schemas.
TRIPS_PER_BOROUGH = "1_trips_per_borough"
TRIPS_PER_HOUR = "2_trips_per_hour"
TRIPS_PER_MONTH = "3_trips_per_month"
TRIPS_PER_MONTH_NUMBER = "3_trips_per_month_number"
AVERAGE_SPEED = "4_average_speed"
TRIPS_AND_SPEED_PER_HOUR = "2-4_trips_and_speed_per_hour"
AVERAGE_TIPS = "5_average_tips_by_borough"

REPORT_SCHEMAS: dict[str, T.StructType] = {
    TRIPS_PER_BOROUGH: T.StructType(
        [T.StructField("borough", T.StringType()), T.StructField("trips", T.LongType())]
    ),
    TRIPS_PER_HOUR: T.StructType(
        [T.StructField("hour", T.IntegerType()), T.StructField("trips", T.LongType())]
    ),
    TRIPS_PER_MONTH: T.StructType(
        [T.StructField("month", T.StringType()), T.StructField("trips", T.LongType())]
    ),
    TRIPS_PER_MONTH_NUMBER: T.StructType(
        [T.StructField("month", T.IntegerType()), T.StructField("trips", T.LongType())]
    ),
    AVERAGE_SPEED: T.StructType(
        [T.StructField("hour", T.IntegerType()), T.StructField("avg_speed", T.DoubleType())]
    ),
    TRIPS_AND_SPEED_PER_HOUR: T.StructType(
        [
            T.StructField("hour", T.IntegerType()),
            T.StructField("trips", T.LongType()),
            T.StructField("avg_speed", T.DoubleType()),
        ]
    ),
    AVERAGE_TIPS: T.StructType(
        [
            T.StructField("destination_borough", T.StringType()),
            T.StructField("avg_tips", T.DoubleType()),
        ]
    ),
}

STANDARD_REPORTS = [
    TRIPS_PER_BOROUGH,
    TRIPS_PER_HOUR,
    TRIPS_PER_MONTH,
    AVERAGE_SPEED,
    AVERAGE_TIPS,
]
OPTIMIZED_REPORTS = [
    TRIPS_PER_BOROUGH,
    TRIPS_AND_SPEED_PER_HOUR,
    TRIPS_PER_MONTH,
    AVERAGE_TIPS,
]

# Long form of a report set: one row per report cell.
LONG_FORM_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Stored layout of the current monthly trip files (all nineteen columns).
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField(PU_ID, T.LongType()),
        T.StructField(DO_ID, T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField(TIP, T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)
