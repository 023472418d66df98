"""Reconciliation semantics and the physical plans the jobs produce."""

import pytest
from pyspark.sql import functions as F

from tripkit.operators.reconcile import compare_cells, compare_exact, percent_deviation
from tripkit.plans import analysis, approximate, core


def test_compare_cells_reports_deviation(spark):
    # Baseline 100, 0, 50 against candidate 110, 5, 50 on the same keys.
    b = spark.createDataFrame([("r", "m", "a", 100.0), ("r", "m", "b", 0.0), ("r", "m", "c", 50.0)], "report string, metric string, key string, value double")
    c = spark.createDataFrame([("r", "m", "a", 110.0), ("r", "m", "b", 5.0), ("r", "m", "c", 50.0)], "report string, metric string, key string, value double")
    row = compare_cells(b, c, ["report", "metric"]).first()
    assert (row.only_baseline, row.only_candidate, row.exact_match) == (0, 0, False)
    assert row.avg_pct_deviation == pytest.approx(5.0)


def test_compare_cells_keys_nan_and_null(spark):
    # Made-up cells: NaN on both sides, null on both sides, and a blank-padded key.
    schema = "report string, metric string, key string, value double"
    b = spark.createDataFrame([("r", "m", "a", float("nan")), ("r", "m", "b", None), ("r", "m", " c", 1.0)], schema)
    c = spark.createDataFrame([("r", "m", "a", float("nan")), ("r", "m", "b", None), ("r", "m", "c", 1.0)], schema)
    row = compare_cells(b, c, ["report", "metric"]).first()
    assert (row.only_baseline, row.only_candidate, row.exact_match, row.avg_pct_deviation) == (1, 1, False, None)
    same = compare_cells(b, b, ["report", "metric"]).first()
    assert same.exact_match is True


def test_compare_exact_and_percent_deviation(spark):
    b = spark.createDataFrame([(0, 100, 2.0), (1, 0, 4.0)], "hour int, trips bigint, avg_speed double")
    c = spark.createDataFrame([(0, 110, 2.0), (1, 5, 4.0)], "hour int, trips bigint, avg_speed double")
    assert tuple(compare_exact(b, c).first()) == (2, 2, False)
    assert tuple(compare_exact(b, b).first()) == (0, 0, True)
    dev = {r.column: r.avg_pct_deviation for r in percent_deviation(b, c, ["hour"]).collect()}
    assert dev == {"trips": pytest.approx(10.0), "avg_speed": pytest.approx(0.0)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(core.trips_per_hour(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "yellow_trips" in line]
    assert scans and all("ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in line for line in scans)


@pytest.mark.parametrize(
    "job",
    [core.trips_per_hour, core.trips_per_month, core.trips_per_borough, core.trips_per_borough_lookup, core.hourly_profile, approximate.approx_heavy_pickup_zones],
)
def test_reports_scan_trips_once(spark, data_root, job):
    scans = [line for line in _plan(job(spark, f"{data_root}/sf0.001")).splitlines() if "FileScan parquet" in line and "yellow_trips" in line]
    assert len(scans) == 1


def test_borough_report_aggregates_before_zone_join(spark, data_root):
    df = core.trips_per_borough_lookup(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "Join Inner" in line)
    below = "\n".join(plan.splitlines()[join_line:])
    assert "Aggregate [PULocationID" in below
    assert "CartesianProduct" not in _plan(df) and "BroadcastNestedLoopJoin" not in _plan(df)


def test_no_python_evaluation_in_report_plans(spark, data_root):
    for job in (core.trips_per_borough, core.hourly_profile, core.average_tip_by_borough, analysis.borough_flow_matrix):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quarantine_broadcasts_zone_ids(spark, data_root):
    from tripkit.operators.quality import with_reasons
    from tripkit.plans import tables

    df = with_reasons(tables.raw_table(spark, f"{data_root}/sf0.001", "yellow_trips"), tables.zones(spark, f"{data_root}/sf0.001"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from tripkit.operators import reports
    from tripkit.plans import tables

    t = tables.trips(spark, f"{data_root}/sf0.001")
    z = tables.zones(spark, f"{data_root}/sf0.001")
    one = sorted(tuple(r) for r in reports.trips_per_borough(t.coalesce(1), z).collect())
    many = sorted(tuple(r) for r in reports.trips_per_borough(t.repartition(7, F.rand(3)), z).collect())
    assert one == many
