"""Streaming trip jobs: each processes the files that have arrived and stops.

Every job reads trip files from a folder as a stream (``files_per_batch``
files per micro-batch), keeps its progress and state in ``checkpoint_dir``,
and writes its result under ``output_dir``. It runs with the
``availableNow`` trigger: all files present are processed, then the query
stops. Running it again later continues from the checkpoint with the files
that arrived since, which is how a scheduled job or a restart after a
failure behaves. Each function returns the result table as it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.arith import safe_divide
from tripkit.functions.time import elapsed_seconds, instant_to_wall_clock, pickup_hour, zoneless_epoch
from tripkit.operators.quality import with_reasons
from tripkit.operators.zones import checked_broadcast, one_borough_per_id
from tripkit.schema import DISTANCE, DROPOFF, PICKUP, PU_ID, RAW_TRIP_SCHEMA, TOTAL, TRIP_COLUMNS, ZONE_ID, BOROUGH
from tripkit.streaming.sinks import BatchPartitionedTable, VersionedTable


def trip_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1, schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Trip files arriving in ``source_dir`` as a stream, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _label_pickups(stream: DataFrame, zones: DataFrame) -> DataFrame:
    """Stream-static join to one borough per pickup id; the small lookup side is broadcast."""
    lookup = checked_broadcast(
        one_borough_per_id(zones).select(F.col(ZONE_ID).alias("__zid"), F.col(BOROUGH).alias("borough"))
    )
    return stream.join(lookup, stream[PU_ID] == lookup["__zid"], "inner").drop("__zid")


def hourly_profile(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Trip count and average speed by pickup hour, kept current batch by batch."""
    sums = trip_stream(spark, source_dir, files_per_batch).groupBy(pickup_hour(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(DISTANCE).alias("distance"),
        F.sum(elapsed_seconds(PICKUP, DROPOFF)).alias("seconds"),
    )
    table = VersionedTable(output_dir)
    _run(sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(table.replace_all()))
    latest = table.latest(spark)
    if latest is None:
        return spark.createDataFrame([], "hour int, n_trips bigint, avg_speed double")
    return latest.select("hour", "n_trips", safe_divide(F.col("distance"), F.col("seconds") / 3600.0).alias("avg_speed"))


def borough_counts(spark: SparkSession, source_dir: str, zones: DataFrame, checkpoint_dir: str, output_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Running pickup counts per borough."""
    counts = _label_pickups(trip_stream(spark, source_dir, files_per_batch), zones).groupBy("borough").agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    table = VersionedTable(output_dir)
    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(table.upsert(["borough"])))
    latest = table.latest(spark)
    return latest if latest is not None else spark.createDataFrame([], "borough string, n_trips bigint")


def hourly_window_counts(spark: SparkSession, source_dir: str, zones: DataFrame, checkpoint_dir: str, output_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Pickups per borough in one-hour event-time windows; late rows are still counted."""
    labeled = _label_pickups(trip_stream(spark, source_dir, files_per_batch), zones)
    counts = labeled.groupBy(F.window(PICKUP, "1 hour").start.alias("window_start"), "borough").agg(
        F.count(F.lit(1)).alias("trips")
    )
    table = VersionedTable(output_dir)
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(table.upsert(["window_start", "borough"]))
    )
    latest = table.latest(spark)
    return latest if latest is not None else spark.createDataFrame([], "window_start timestamp_ntz, borough string, trips bigint")


def windowed_counts_with_watermark(
    spark: SparkSession, source_dir: str, zones: DataFrame, checkpoint_dir: str, output_dir: str, delay: str = "1 day", files_per_batch: int = 1
) -> DataFrame:
    """Hourly window counts per borough with an event-time watermark.

    The watermark trails the latest pickup seen by ``delay``. A trip whose
    window ended before the watermark arrives too late and is dropped, and
    the state of such windows is purged, so state stays bounded by the
    windows within ``delay`` of the newest data. Counts are emitted in update
    mode and merged by (window, borough) into the result table, so windows
    still open when the input ends are reported with their counts so far.
    """
    # Watermarks need an instant: the wall-clock pickup read as UTC, with no zone rules involved.
    event_time = F.timestamp_seconds(elapsed_seconds(zoneless_epoch(), F.col(PICKUP))).alias("event_time")
    labeled = _label_pickups(trip_stream(spark, source_dir, files_per_batch), zones).select("borough", event_time)
    counts = (
        labeled.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"), "borough")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(instant_to_wall_clock(F.col("window.start")).alias("window_start"), "borough", "trips")
    )
    table = VersionedTable(output_dir)
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(table.upsert(["window_start", "borough"]))
    )
    latest = table.latest(spark)
    return latest if latest is not None else spark.createDataFrame([], "window_start timestamp_ntz, borough string, trips bigint")


def distinct_rows(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Each distinct trip row reaches the sink once, whenever its copies arrive.

    The set of rows seen so far is kept in the state store (partitioned by
    row hash across ``spark.sql.shuffle.partitions``); the Parquet file sink
    commits each batch exactly once through its metadata log. The result is
    empty while no file has arrived.
    """
    stream = trip_stream(spark, source_dir, files_per_batch)
    unique = stream.dropDuplicates(stream.columns)
    _run(unique.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(output_dir)


def quarantine(spark: SparkSession, source_dir: str, zones: DataFrame, checkpoint_dir: str, output_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Route each arriving row to a clean table or a quarantine table with its failed checks."""
    tagged = with_reasons(trip_stream(spark, source_dir, files_per_batch), zones)
    clean_table = BatchPartitionedTable(f"{output_dir}/clean")
    quarantine_table = BatchPartitionedTable(f"{output_dir}/quarantine")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean_table.append(batch.where(F.size("reasons") == 0).drop("reasons"), batch_id)
            quarantine_table.append(batch.where(F.size("reasons") > 0).select(*TRIP_COLUMNS, "reasons"), batch_id)
        finally:
            batch.unpersist()

    _run(tagged.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(route))
    schema = T.StructType([*[RAW_TRIP_SCHEMA[c] for c in TRIP_COLUMNS], T.StructField("reasons", T.ArrayType(T.StringType()))])
    return quarantine_table.read(spark, schema)


def daily_totals_upsert(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Merge each batch's per-date trip count and amount into a table keyed by pickup date."""
    table = VersionedTable(output_dir)

    def per_date(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
            F.count(F.lit(1)).alias("trips"), F.sum(TOTAL).alias("total_amount")
        )

    merge = table.add(["pickup_date"], ["trips", "total_amount"], prepare=per_date)
    _run(trip_stream(spark, source_dir, files_per_batch).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge))
    latest = table.latest(spark)
    return latest if latest is not None else spark.createDataFrame([], "pickup_date date, trips bigint, total_amount double")


# Reference SQL for the final results, which equal batch computations over all rows.
_ONE_LABEL = "(SELECT LocationID, min(Borough) AS Borough FROM taxi_zones GROUP BY LocationID)"

HOURLY_PROFILE_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS n_trips,
       sum(trip_distance) / NULLIF(sum(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)) / 3600.0, 0) AS avg_speed
FROM yellow_trips GROUP BY 1
"""
BOROUGH_COUNTS_SQL = f"""
SELECT z.Borough AS borough, count(*) AS n_trips
FROM yellow_trips t JOIN {_ONE_LABEL} z ON t.PULocationID = z.LocationID GROUP BY 1
"""
HOURLY_WINDOW_COUNTS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, z.Borough AS borough, count(*) AS trips
FROM yellow_trips t JOIN {_ONE_LABEL} z ON t.PULocationID = z.LocationID GROUP BY 1, 2
"""
DAILY_TOTALS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS total_amount
FROM yellow_trips GROUP BY 1
"""
