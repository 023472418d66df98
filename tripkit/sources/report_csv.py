"""Publishing a report as one named CSV file, and reading saved reports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.schema import REPORT_SCHEMAS
from tripkit.sources import fs

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(df: DataFrame, directory: str, name: str) -> str:
    """Publish ``df`` as exactly one file ``<directory>/<name>.csv`` with a header.

    The report is staged in ``<name>.csv_temp`` (an overwrite write, which
    also replaces a staging folder left by an interrupted run), its single
    part file is moved over any earlier ``<name>.csv``, and the staging
    folder is removed. If the move fails the error propagates and the staged
    copy is kept. Works for any Hadoop URI. Reports are small aggregates, so
    writing them through one task is cheap.
    """
    directory = directory.rstrip("/")
    staging = f"{directory}/{name}.csv_temp"
    target = f"{directory}/{name}.csv"
    df.coalesce(1).write.mode("overwrite").options(**_CSV_OPTIONS).csv(staging)
    parts = [e.path for e in fs.list_children(spark_of(df), staging) if e.name.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs.rename_replacing(spark_of(df), parts[0], target)
    fs.remove(spark_of(df), staging)
    return target


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def read_report(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Load a published report ``<directory>/<name>.csv`` under its report schema."""
    path = f"{directory.rstrip('/')}/{name}.csv"
    return spark.read.schema(REPORT_SCHEMAS[name]).options(**_CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def write_report_partitioned(df: DataFrame, directory: str, name: str, by: str) -> list[str]:
    """Publish one named CSV per value of ``by``: ``<directory>/<by>=<value>/<name>.csv``.

    One Spark write stages every group at once (``partitionBy``); each
    group's single part file is then moved into its folder, replacing an
    earlier copy, and the staging folder is removed.
    """
    spark = spark_of(df)
    directory = directory.rstrip("/")
    staging = f"{directory}/{name}.csv_temp"
    df.coalesce(1).write.mode("overwrite").partitionBy(by).options(**_CSV_OPTIONS).csv(staging)
    published = []
    for group in fs.list_children(spark, staging):
        if not group.is_dir or not group.name.startswith(f"{by}="):
            continue
        parts = [e.path for e in fs.list_children(spark, group.path) if e.name.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {group.path}, found {len(parts)}")
        folder = f"{directory}/{group.name}"
        fs.make_dirs(spark, folder)
        target = f"{folder}/{name}.csv"
        fs.rename_replacing(spark, parts[0], target)
        published.append(target)
    fs.remove(spark, staging)
    return published
