"""Saved report outputs of earlier runs, stored one row per report cell.

The rows carry run id, dataset, variant, report, key, metric, value and the
time the run wrote its files. Repeated rows are copies, so every job here
first reduces them to distinct rows (a partial aggregation that collapses
copies before any exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.reconcile import compare_cells
from tripkit.schema import AVERAGE_SPEED, TRIPS_AND_SPEED_PER_HOUR, TRIPS_PER_HOUR


def latest_runs(rows: DataFrame) -> DataFrame:
    """Per dataset and variant: the run with the latest written_at (ties: larger run_id)."""
    runs = rows.groupBy("dataset", "variant", "run_id").agg(F.max("written_at").alias("written_at"))
    best = runs.groupBy("dataset", "variant").agg(
        F.max(F.struct("written_at", "run_id")).alias("best"), F.countDistinct("run_id").alias("runs")
    )
    return best.select(
        "dataset", "variant", F.col("best.run_id").alias("run_id"), F.col("best.written_at").alias("written_at"), "runs"
    )


def value_audit(rows: DataFrame) -> DataFrame:
    """Per report and metric: rows, nulls, NaN, infinities, blank-padded keys, repeated rows."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    v = F.col("value")
    return copies.groupBy("report", "metric").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("copies")).otherwise(0)).alias("null_values"),
        F.sum(F.when(F.isnan(v), F.col("copies")).otherwise(0)).alias("nan_values"),
        F.sum(F.when(F.abs(v) == F.lit(float("inf")), F.col("copies")).otherwise(0)).alias("infinite_values"),
        F.sum(F.when(F.col("key") != F.trim(F.col("key")), F.col("copies")).otherwise(0)).alias("padded_keys"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )


def saved_hourly_reports(rows: DataFrame) -> DataFrame:
    """Fused hourly reports of every run back in their schema, one row per run and hour."""
    fused = rows.where(F.col("report") == TRIPS_AND_SPEED_PER_HOUR).select("run_id", "dataset", "key", "metric", "value").distinct()
    hours = fused.select(
        "run_id", "dataset", F.trim(F.col("key")).try_cast("int").alias("hour"), "metric", "value"
    )
    return hours.groupBy("run_id", "dataset", "hour").agg(
        F.max(F.when(F.col("metric") == "trips", F.col("value"))).try_cast("long").alias("trips"),
        F.max(F.when(F.col("metric") == "avg_speed", F.col("value"))).alias("avg_speed"),
    )


def split_fused_cells(cells: DataFrame) -> DataFrame:
    """Rename fused hourly cells to the standard reports they stand for."""
    report = (
        F.when((F.col("report") == TRIPS_AND_SPEED_PER_HOUR) & (F.col("metric") == "trips"), F.lit(TRIPS_PER_HOUR))
        .when((F.col("report") == TRIPS_AND_SPEED_PER_HOUR) & (F.col("metric") == "avg_speed"), F.lit(AVERAGE_SPEED))
        .otherwise(F.col("report"))
    )
    return cells.withColumn("report", report)


def reconcile_variants(rows: DataFrame) -> DataFrame:
    """Standard against optimized run of each dataset, per standard report and metric.

    Both sides are the latest run of their variant; datasets lacking either
    variant give no rows. The fused hourly report is split before aligning.
    """
    distinct_rows = rows.distinct()
    latest = latest_runs(distinct_rows)
    std = latest.where(F.col("variant") == "standard").select("dataset", F.col("run_id").alias("base_run"))
    opt = latest.where(F.col("variant") == "optimized").select("dataset", F.col("run_id").alias("cand_run"))
    pairs = std.join(opt, "dataset")
    cells = distinct_rows.select("run_id", "dataset", "report", "key", "metric", "value")
    base = cells.join(pairs.select(F.col("base_run").alias("run_id")), "run_id", "left_semi")
    cand = cells.join(pairs.select(F.col("cand_run").alias("run_id")), "run_id", "left_semi")
    return compare_cells(base, split_fused_cells(cand), group=["dataset", "report", "metric"])
