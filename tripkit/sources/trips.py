"""Trip readers: fixed schema, stored schema, and drifting monthly files.

All three take columns by name. The fixed reader lets the Parquet scan read
only the eight report columns; the harmonized reader reads each group of
files that share a stored schema in one vectorized scan, casts it by name to
the fixed schema, and unions the groups.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.time import instant_to_wall_clock
from tripkit.schema import TRIP_SCHEMA, UNUSED_TRIP_COLUMNS
from tripkit.sources import fs
from tripkit.sources.footers import stored_schemas


def _not_null(column: Column, name: str) -> Column:
    """The column itself, failing the job on a null value."""
    return F.when(column.isNull(), F.raise_error(F.lit(f"null value in trip column {name}"))).otherwise(column)


def prepare_trips(df: DataFrame, on_null: str = "error", schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Take the report columns by name with their fixed types.

    ``on_null="error"`` makes any null in a selected column fail the job when
    that column is read; ``on_null="drop"`` leaves such rows out instead.
    Times are made zone-less; values are otherwise unchanged.
    """
    if on_null not in ("error", "drop"):
        raise ValueError("on_null must be 'error' or 'drop'")
    cols = [_cast_to(df, f) for f in schema.fields]
    if on_null == "drop":
        return df.select(*cols).dropna(how="any")
    return df.select(*[_not_null(c, f.name).alias(f.name) for c, f in zip(cols, schema.fields)])


def _cast_to(df: DataFrame, field: T.StructField, source: str | None = None) -> Column:
    if field.name not in df.columns:
        where = f" in {source}" if source else ""
        raise ValueError(f"trip column {field.name} is missing{where}")
    stored = df.schema[field.name].dataType
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampNTZType) and isinstance(stored, T.TimestampType):
        c = instant_to_wall_clock(c)
    elif stored != field.dataType:
        c = c.try_cast(field.dataType)
    return c.alias(field.name)


def conform_schema(df: DataFrame, schema: T.StructType = TRIP_SCHEMA, source: str | None = None) -> DataFrame:
    """Cast each target column by name and drop the rest.

    A missing target column raises (naming ``source``); a value that cannot
    be cast becomes null; instants become their UTC wall-clock reading.
    """
    return df.select(*[_cast_to(df, f, source) for f in schema.fields])


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; repeated rows are kept."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    return reduce(DataFrame.unionByName, frames)


def read_trips(spark: SparkSession, path: str, on_null: str = "error") -> DataFrame:
    """Read Parquet trips under the fixed eight-column schema.

    Only the eight columns are read from storage. With ``on_null="error"`` a
    null in a read column fails the job.
    """
    return prepare_trips(spark.read.schema(TRIP_SCHEMA).parquet(path), on_null=on_null)


def read_trips_inferred(spark: SparkSession, path: str, drop: Iterable[str] = UNUSED_TRIP_COLUMNS) -> DataFrame:
    """Read Parquet trips under their stored schema minus the named unused columns."""
    df = spark.read.parquet(path)
    present = set(df.columns)
    return df.drop(*[c for c in drop if c in present])


def list_parquet_files(spark: SparkSession, directory: str) -> list[str]:
    """Direct children of ``directory`` named ``*.parquet``; fails naming the path if none."""
    found = [
        e.path
        for e in fs.list_children(spark, directory)
        if e.name.endswith(".parquet") and not e.name.startswith((".", "_"))
    ]
    if not found:
        raise FileNotFoundError(f"no *.parquet files in {directory}")
    return found


def read_trips_harmonized(spark: SparkSession, directory: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Read every ``*.parquet`` child of a folder under the fixed schema.

    Stored schemas drift (32-bit vs 64-bit vs double ids, zoned vs zone-less
    times, reordered and extra columns). One Spark job reads all footers; files
    are grouped by stored schema, each group is scanned once and cast by name,
    and the groups are unioned. A file lacking a target column fails the job,
    naming the file.
    """
    frames = []
    for stored, paths in stored_schemas(spark, list_parquet_files(spark, directory)):
        same_layout = spark.read.schema(stored).parquet(*paths)
        frames.append(conform_schema(same_layout, schema, source=paths[0]))
    return union_all(frames)
