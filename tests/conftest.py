import datetime as dt
import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripkit-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per ``<table>.parquet`` in the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


TRIP_ARROW_SCHEMA = pa.schema(
    [
        ("VendorID", pa.int64()),
        ("tpep_pickup_datetime", pa.timestamp("us")),
        ("tpep_dropoff_datetime", pa.timestamp("us")),
        ("passenger_count", pa.float64()),
        ("trip_distance", pa.float64()),
        ("RatecodeID", pa.float64()),
        ("store_and_fwd_flag", pa.string()),
        ("PULocationID", pa.int64()),
        ("DOLocationID", pa.int64()),
        ("payment_type", pa.int64()),
        ("fare_amount", pa.float64()),
        ("extra", pa.float64()),
        ("mta_tax", pa.float64()),
        ("tip_amount", pa.float64()),
        ("tolls_amount", pa.float64()),
        ("improvement_surcharge", pa.float64()),
        ("total_amount", pa.float64()),
        ("congestion_surcharge", pa.float64()),
        ("Airport_fee", pa.float64()),
    ]
)
ZONE_ARROW_SCHEMA = pa.schema(
    [("LocationID", pa.int32()), ("Borough", pa.string()), ("Zone", pa.string()), ("service_zone", pa.string())]
)


def trip_row(pickup, dropoff, distance, pu, do, tip, fare=10.0, payment=1, passengers=1.0, vendor=2, **extra):
    """One made-up trip row for tests; amounts not given default to plausible values."""
    row = {
        "VendorID": vendor,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": passengers,
        "trip_distance": float(distance),
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": pu,
        "DOLocationID": do,
        "payment_type": payment,
        "fare_amount": float(fare),
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": float(tip),
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": float(fare) + float(tip) + 1.3,
        "congestion_surcharge": 0.0,
        "Airport_fee": 0.0,
    }
    row.update(extra)
    return row


def write_tables(folder: str, trips: list[dict], zones: list[tuple]) -> str:
    """Write made-up trips and zones as ``yellow_trips.parquet`` and ``taxi_zones.parquet``."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(trips, schema=TRIP_ARROW_SCHEMA), f"{folder}/yellow_trips.parquet")
    zone_rows = [{"LocationID": z[0], "Borough": z[1], "Zone": z[2] if len(z) > 2 else None, "service_zone": None} for z in zones]
    pq.write_table(pa.Table.from_pylist(zone_rows, schema=ZONE_ARROW_SCHEMA), f"{folder}/taxi_zones.parquet")
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
