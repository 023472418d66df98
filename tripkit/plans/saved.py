"""Jobs over saved report outputs (one row per report cell of earlier runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import saved_runs
from tripkit.operators.reconcile import compare_cells, reconcile_reports
from tripkit.operators.reports import build_reports, to_long_form
from tripkit.plans import tables
from tripkit.plans.report_sql import long_form_sql
from tripkit.sources.trips import prepare_trips


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_table(spark, tables_dir, tables.REPORT_ROWS)


def latest_saved_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and variant, the current run (latest written_at, ties to the larger run id)."""
    return saved_runs.latest_runs(_rows(spark, tables_dir))


_LATEST_CTE = """runs AS (SELECT DISTINCT dataset, variant, run_id, written_at FROM report_rows),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, variant ORDER BY written_at DESC, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY dataset, variant) AS runs
  FROM runs) WHERE rn = 1)"""

LATEST_SAVED_RUNS_SQL = f"""
WITH {_LATEST_CTE}
SELECT dataset, variant, run_id, written_at, runs FROM latest
"""


def saved_report_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report and metric: values and keys that break comparison, and repeated rows."""
    return saved_runs.value_audit(_rows(spark, tables_dir))


SAVED_REPORT_VALUE_AUDIT_SQL = """
WITH g AS (SELECT run_id, dataset, variant, report, key, metric, value, written_at, count(*) AS c
           FROM report_rows GROUP BY ALL)
SELECT report, metric, CAST(sum(c) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN value IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_values,
       CAST(sum(CASE WHEN isnan(value) THEN c ELSE 0 END) AS BIGINT) AS nan_values,
       CAST(sum(CASE WHEN isinf(value) THEN c ELSE 0 END) AS BIGINT) AS infinite_values,
       CAST(sum(CASE WHEN key <> trim(key) THEN c ELSE 0 END) AS BIGINT) AS padded_keys,
       CAST(sum(c - 1) AS BIGINT) AS repeated_rows
FROM g GROUP BY report, metric
"""


def load_saved_hourly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved fused hourly reports back in their schema, one row per run and hour."""
    return saved_runs.saved_hourly_reports(_rows(spark, tables_dir))


LOAD_SAVED_HOURLY_REPORTS_SQL = """
WITH f AS (SELECT DISTINCT run_id, dataset, key, metric, value FROM report_rows
           WHERE report = '2-4_trips_and_speed_per_hour')
SELECT run_id, dataset, TRY_CAST(trim(key) AS INTEGER) AS hour,
       TRY_CAST(max(value) FILTER (WHERE metric = 'trips') AS BIGINT) AS trips,
       max(value) FILTER (WHERE metric = 'avg_speed') AS avg_speed
FROM f GROUP BY run_id, dataset, TRY_CAST(trim(key) AS INTEGER)
"""


def variant_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard against optimized saved outputs per dataset, report and metric."""
    return saved_runs.reconcile_variants(_rows(spark, tables_dir))


_COMPARE_SELECT = """
  count(*) FILTER (WHERE in_b AND NOT in_c) AS only_baseline,
  count(*) FILTER (WHERE in_c AND NOT in_b) AS only_candidate,
  (count(*) FILTER (WHERE NOT (in_b AND in_c)) = 0
   AND count(*) FILTER (WHERE in_b AND in_c AND bv IS DISTINCT FROM cv) = 0) AS exact_match,
  avg(CASE WHEN in_b AND in_c AND isfinite(bv) AND isfinite(cv) AND bv <> 0
           THEN abs(bv - cv) / abs(bv) * 100 END) AS avg_pct_deviation"""

VARIANT_RECONCILIATION_SQL = f"""
WITH report_rows AS (SELECT DISTINCT * FROM report_rows),
{_LATEST_CTE},
pairs AS (SELECT s.dataset, s.run_id AS base_run, o.run_id AS cand_run
          FROM latest s JOIN latest o ON s.dataset = o.dataset AND s.variant = 'standard' AND o.variant = 'optimized'),
b AS (SELECT r.dataset, report, metric, key, value FROM report_rows r JOIN pairs p ON r.run_id = p.base_run),
c AS (SELECT r.dataset,
             CASE WHEN report = '2-4_trips_and_speed_per_hour' AND metric = 'trips' THEN '2_trips_per_hour'
                  WHEN report = '2-4_trips_and_speed_per_hour' AND metric = 'avg_speed' THEN '4_average_speed'
                  ELSE report END AS report, metric, key, value
      FROM report_rows r JOIN pairs p ON r.run_id = p.cand_run),
j AS (SELECT coalesce(b.dataset, c.dataset) AS dataset, coalesce(b.report, c.report) AS report,
             coalesce(b.metric, c.metric) AS metric, b.key IS NOT NULL AS in_b, c.key IS NOT NULL AS in_c,
             b.value AS bv, c.value AS cv
      FROM b FULL OUTER JOIN c ON b.dataset = c.dataset AND b.report = c.report AND b.metric = c.metric AND b.key = c.key)
SELECT dataset, report, metric, {_COMPARE_SELECT}
FROM j GROUP BY dataset, report, metric
"""


def dedup_impact_on_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard reports on all trip rows against the same reports on distinct rows."""
    raw = tables.raw_table(spark, tables_dir, tables.TRIPS)
    zones = tables.zones(spark, tables_dir)
    baseline = to_long_form(build_reports(prepare_trips(raw), zones))
    candidate = to_long_form(build_reports(prepare_trips(raw.distinct()), zones))
    return compare_cells(baseline, candidate, group=["report", "metric"])


DEDUP_IMPACT_ON_REPORTS_SQL = f"""
WITH b AS ({long_form_sql()}),
c AS ({long_form_sql(trips="(SELECT DISTINCT * FROM yellow_trips)")}),
j AS (SELECT coalesce(b.report, c.report) AS report, coalesce(b.metric, c.metric) AS metric,
             b.key IS NOT NULL AS in_b, c.key IS NOT NULL AS in_c, b.value AS bv, c.value AS cv
      FROM b FULL OUTER JOIN c ON b.report = c.report AND b.metric = c.metric AND b.key = c.key)
SELECT report, metric, {_COMPARE_SELECT}
FROM j GROUP BY report, metric
"""


def report_variant_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the standard and optimized report sets on the current tables and reconcile them.

    Differences come only from zone ids listed more than once (the standard
    set counts such trips under every label) and from summation order.
    """
    trips, zones = tables.trips(spark, tables_dir), tables.zones(spark, tables_dir)
    return reconcile_reports(build_reports(trips, zones), build_reports(trips, zones, optimized=True))


REPORT_VARIANT_RECONCILIATION_SQL = f"""
WITH b AS ({long_form_sql()}),
o AS ({long_form_sql(optimized=True)}),
c AS (SELECT CASE WHEN report = '2-4_trips_and_speed_per_hour' AND metric = 'trips' THEN '2_trips_per_hour'
                  WHEN report = '2-4_trips_and_speed_per_hour' AND metric = 'avg_speed' THEN '4_average_speed'
                  ELSE report END AS report, key, metric, value FROM o),
j AS (SELECT coalesce(b.report, c.report) AS report, coalesce(b.metric, c.metric) AS metric,
             b.key IS NOT NULL AS in_b, c.key IS NOT NULL AS in_c, b.value AS bv, c.value AS cv
      FROM b FULL OUTER JOIN c ON b.report = c.report AND b.metric = c.metric AND b.key = c.key)
SELECT report, metric, {_COMPARE_SELECT}
FROM j GROUP BY report, metric
"""
