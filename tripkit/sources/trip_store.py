"""One table for trip files of every layout, divided by pickup month.

Every load writes its rows to a folder of its own, divided by month, and then
puts a small record in place that names the folder as the current load of the
file. Loading a file again replaces that record, so the file's old rows leave
the table at once, whatever months they were in, and a load that stops halfway
leaves the table as it was. Readers see the folders that the records name.

Rows of replaced loads stay on disk until the owner of the store removes the
folders that ``replaced_loads`` lists.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.time import instant_to_wall_clock
from tripkit.schema import PICKUP, RAW_TRIP_SCHEMA
from tripkit.sources import fs

MONTH = "pickup_month"
STORE_SCHEMA = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField(MONTH, T.DateType())])


def full_width(trips: DataFrame) -> DataFrame:
    """All nineteen trip columns by name, whatever the case; missing ones are null, others are dropped.

    If names differ only by case, the one spelled like the target counts.
    """
    stored = {f"c{i}": f for i, f in enumerate(trips.schema.fields)}
    by_name = {f.name.lower(): c for c, f in stored.items()} | {f.name: c for c, f in stored.items()}

    def column(field: T.StructField):
        found = by_name.get(field.name) or by_name.get(field.name.lower())
        if found is None:
            return F.lit(None).cast(field.dataType).alias(field.name)
        zoned = isinstance(field.dataType, T.TimestampNTZType) and isinstance(stored[found].dataType, T.TimestampType)
        return (instant_to_wall_clock(found) if zoned else F.col(found).try_cast(field.dataType)).alias(field.name)

    return trips.toDF(*stored).select(*map(column, RAW_TRIP_SCHEMA.fields))


def load_trips(trips: DataFrame, name: str, store_dir: str) -> str:
    """Load the rows of the file ``name`` into the store in place of its earlier rows; returns their folder.

    Rows are gathered by month before they are written, so that a month gets
    few files; Spark splits months that are too large for one task.
    """
    spark, store_dir = trips.sparkSession, store_dir.rstrip("/")
    load = uuid.uuid4().hex
    folder = f"{store_dir}/loads/load={load}"
    monthly = full_width(trips).withColumn(MONTH, F.trunc(PICKUP, "month"))
    monthly.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(folder)
    staging = f"{store_dir}/staging-{load}"
    spark.createDataFrame([(name, load)], "file string, load string").coalesce(1).write.json(staging)
    part = next(e.path for e in fs.list_children(spark, staging) if e.name.startswith("part-"))
    fs.make_dirs(spark, f"{store_dir}/files")
    fs.rename_replacing(spark, part, f"{store_dir}/files/{quote(name, safe='')}.json")
    fs.remove(spark, staging)
    return folder


def _current_loads(spark: SparkSession, store_dir: str) -> set[str]:
    """Load ids that the records name: one for each file in the store."""
    records = f"{store_dir.rstrip('/')}/files"
    if not fs.exists(spark, records):
        return set()
    return {r["load"] for r in spark.read.schema("file string, load string").json(records).collect()}


def read_trip_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The whole store. A filter on ``pickup_month`` reads only the folders of those months."""
    loads = f"{store_dir.rstrip('/')}/loads"
    folders = [f"{loads}/load={load}" for load in sorted(_current_loads(spark, store_dir))]
    if not folders:
        return spark.createDataFrame([], STORE_SCHEMA)
    schema = T.StructType([*STORE_SCHEMA.fields, T.StructField("load", T.StringType())])
    return spark.read.schema(schema).option("basePath", loads).parquet(*folders).select(*STORE_SCHEMA.names)


def replaced_loads(spark: SparkSession, store_dir: str) -> list[str]:
    """Folders that no reader opens any more, of replaced files and of loads that never finished.

    A load that is under way is listed, too.
    """
    loads = f"{store_dir.rstrip('/')}/loads"
    if not fs.exists(spark, loads):
        return []
    current = _current_loads(spark, store_dir)
    return [e.path for e in fs.list_children(spark, loads) if e.name.removeprefix("load=") not in current]
