"""The zone lookup: location id to borough label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.schema import BOROUGH, ZONE_ID


def prepare_zones(df: DataFrame) -> DataFrame:
    """Keep the id, widened to a 64-bit integer, and the exact borough label."""
    return df.select(F.col(ZONE_ID).try_cast("long").alias(ZONE_ID), F.col(BOROUGH).cast("string").alias(BOROUGH))


def read_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the zone lookup (CSV with a header, or Parquet) by column name.

    CSV fields are read as text and cast, so no inference pass runs and
    labels keep their blanks and case; ``Unknown`` and ``N/A`` stay strings.
    The format follows the file suffix unless ``fmt`` is given.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        raw = spark.read.option("header", True).option("mode", "FAILFAST").option("escape", '"').csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return prepare_zones(raw)


def write_zones_csv(df: DataFrame, path: str) -> None:
    """Write a lookup as one quoted CSV file with a header and CRLF line ends."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
