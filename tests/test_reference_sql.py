"""Every job that has reference SQL equals it, on small, odd and made-up tables."""

import os

import pytest

from tripkit.plans import analysis, completeness, core, graph, refresh, runs, saved, traffic
from tripkit.testing import diff_rows

from conftest import duck_for, trip_row, ts, write_tables

CASES = {
    "observation_span": (core.observation_span, core.OBSERVATION_SPAN_SQL),
    "trips_per_borough": (core.trips_per_borough, core.TRIPS_PER_BOROUGH_SQL),
    "trips_per_borough_lookup": (core.trips_per_borough_lookup, core.TRIPS_PER_BOROUGH_LOOKUP_SQL),
    "trips_per_hour": (core.trips_per_hour, core.TRIPS_PER_HOUR_SQL),
    "trips_per_month": (core.trips_per_month, core.TRIPS_PER_MONTH_SQL),
    "trips_per_month_number": (core.trips_per_month_number, core.TRIPS_PER_MONTH_NUMBER_SQL),
    "average_speed_by_hour": (core.average_speed_by_hour, core.AVERAGE_SPEED_BY_HOUR_SQL),
    "average_tip_by_borough": (core.average_tip_by_borough, core.AVERAGE_TIP_BY_BOROUGH_SQL),
    "average_tip_by_borough_lookup": (core.average_tip_by_borough_lookup, core.AVERAGE_TIP_BY_BOROUGH_LOOKUP_SQL),
    "hourly_profile": (core.hourly_profile, core.HOURLY_PROFILE_SQL),
    "order_tips_by_borough": (core.order_tips_by_borough, core.ORDER_TIPS_BY_BOROUGH_SQL),
    "order_months_calendar": (core.order_months_calendar, core.ORDER_MONTHS_CALENDAR_SQL),
    "trip_elapsed_units": (core.trip_elapsed_units, core.TRIP_ELAPSED_UNITS_SQL),
    "read_trips_fixed": (core.read_trips_fixed, core.READ_TRIPS_FIXED_SQL),
    "read_trips_inferred": (core.read_trips_inferred, core.READ_TRIPS_INFERRED_SQL),
    "prepare_trips_drop_nulls": (core.prepare_trips_drop_nulls, core.PREPARE_TRIPS_DROP_NULLS_SQL),
    "unmatched_zone_ids": (core.unmatched_zone_ids, core.UNMATCHED_ZONE_IDS_SQL),
    "zone_id_conflicts": (core.zone_id_conflicts, core.ZONE_ID_CONFLICTS_SQL),
    "exploration_reports": (runs.exploration_reports, runs.EXPLORATION_REPORTS_SQL),
    "yearly_reports": (runs.yearly_reports, runs.YEARLY_REPORTS_SQL),
    "publish_report_csv": (runs.publish_report_csv, runs.PUBLISH_REPORT_CSV_SQL),
    "dedup_impact_on_reports": (saved.dedup_impact_on_reports, saved.DEDUP_IMPACT_ON_REPORTS_SQL),
    "report_variant_reconciliation": (saved.report_variant_reconciliation, saved.REPORT_VARIANT_RECONCILIATION_SQL),
    "borough_hour_rates": (analysis.borough_hour_rates, analysis.BOROUGH_HOUR_RATES_SQL),
    "monthly_trips_by_year": (analysis.monthly_trips_by_year, analysis.MONTHLY_TRIPS_BY_YEAR_SQL),
    "daily_trip_counts": (analysis.daily_trip_counts, analysis.DAILY_TRIP_COUNTS_SQL),
    "borough_flow_matrix": (analysis.borough_flow_matrix, analysis.BOROUGH_FLOW_MATRIX_SQL),
    "tip_share_by_payment_type": (analysis.tip_share_by_payment_type, analysis.TIP_SHARE_BY_PAYMENT_TYPE_SQL),
    "passenger_count_distribution": (analysis.passenger_count_distribution, analysis.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "trip_duration_histogram": (analysis.trip_duration_histogram, analysis.TRIP_DURATION_HISTOGRAM_SQL),
    "same_zone_trip_share": (analysis.same_zone_trip_share, analysis.SAME_ZONE_TRIP_SHARE_SQL),
    "cumulative_trips_by_month": (analysis.cumulative_trips_by_month, analysis.CUMULATIVE_TRIPS_BY_MONTH_SQL),
    "zone_hourly_demand": (analysis.zone_hourly_demand, analysis.ZONE_HOURLY_DEMAND_SQL),
    "surcharge_totals_by_month": (analysis.surcharge_totals_by_month, analysis.SURCHARGE_TOTALS_BY_MONTH_SQL),
    "top_zone_pairs": (analysis.top_zone_pairs, analysis.TOP_ZONE_PAIRS_SQL),
    "top_pickup_zones_by_borough": (analysis.top_pickup_zones_by_borough, analysis.TOP_PICKUP_ZONES_BY_BOROUGH_SQL),
    "speed_by_borough_hour": (analysis.speed_by_borough_hour, analysis.SPEED_BY_BOROUGH_HOUR_SQL),
    "hour_of_week_profile": (analysis.hour_of_week_profile, analysis.HOUR_OF_WEEK_PROFILE_SQL),
    "busiest_hour_per_borough": (analysis.busiest_hour_per_borough, analysis.BUSIEST_HOUR_PER_BOROUGH_SQL),
    "rolling_seven_day_trips": (analysis.rolling_seven_day_trips, analysis.ROLLING_SEVEN_DAY_TRIPS_SQL),
    "longest_trips": (analysis.longest_trips, analysis.LONGEST_TRIPS_SQL),
    "fare_revenue_by_vendor_month": (analysis.fare_revenue_by_vendor_month, analysis.FARE_REVENUE_BY_VENDOR_MONTH_SQL),
    "speed_percentiles_by_hour": (analysis.speed_percentiles_by_hour, analysis.SPEED_PERCENTILES_BY_HOUR_SQL),
    "trip_quality_audit": (analysis.trip_quality_audit, analysis.TRIP_QUALITY_AUDIT_SQL),
    "quarantine_invalid_trips": (analysis.quarantine_invalid_trips, analysis.QUARANTINE_INVALID_TRIPS_SQL),
    "duplicate_trip_audit": (analysis.duplicate_trip_audit, analysis.DUPLICATE_TRIP_AUDIT_SQL),
    "distinct_trips": (analysis.distinct_trips, analysis.DISTINCT_TRIPS_SQL),
    "report_denominators": (analysis.report_denominators, analysis.REPORT_DENOMINATORS_SQL),
    "zone_service_report": (analysis.zone_service_report, analysis.ZONE_SERVICE_REPORT_SQL),
    "zone_flow_components": (graph.zone_flow_components, graph.ZONE_FLOW_COMPONENTS_SQL),
    "hub_hop_distance": (graph.hub_hop_distance, graph.HUB_HOP_DISTANCE_SQL),
    "peak_trips_in_progress": (traffic.peak_trips_in_progress, traffic.PEAK_TRIPS_IN_PROGRESS_SQL),
    "shareable_trips": (traffic.shareable_trips, traffic.SHAREABLE_TRIPS_SQL),
    "route_delay_by_hour": (traffic.route_delay_by_hour, traffic.ROUTE_DELAY_BY_HOUR_SQL),
    "public_flow_release": (traffic.public_flow_release, traffic.PUBLIC_FLOW_RELEASE_SQL),
    "delivery_gap_audit": (completeness.delivery_gap_audit, completeness.DELIVERY_GAP_AUDIT_SQL),
    "missing_fee_recovery": (completeness.missing_fee_recovery, completeness.MISSING_FEE_RECOVERY_SQL),
    "trip_store_load": (traffic.trip_store_load, traffic.TRIP_STORE_LOAD_SQL),
    "incremental_report_refresh": (refresh.incremental_report_refresh, refresh.INCREMENTAL_REPORT_REFRESH_SQL),
}
SAVED_CASES = {
    "latest_saved_runs": (saved.latest_saved_runs, saved.LATEST_SAVED_RUNS_SQL),
    "saved_report_value_audit": (saved.saved_report_value_audit, saved.SAVED_REPORT_VALUE_AUDIT_SQL),
    "load_saved_hourly_reports": (saved.load_saved_hourly_reports, saved.LOAD_SAVED_HOURLY_REPORTS_SQL),
    "variant_reconciliation": (saved.variant_reconciliation, saved.VARIANT_RECONCILIATION_SQL),
}


def _check(spark, tables_dir, job, sql):
    df = job(spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    ref = duck_for(tables_dir).execute(sql)
    assert df.columns == [d[0] for d in ref.description]
    problem = diff_rows(got, ref.fetchall())
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(SAVED_CASES))
def test_saved_reports(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.01", *SAVED_CASES[name])


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "trips_per_borough",
        "trips_per_borough_lookup",
        "average_tip_by_borough",
        "average_tip_by_borough_lookup",
        "zone_id_conflicts",
        "borough_flow_matrix",
        "trip_quality_audit",
        "duplicate_trip_audit",
        "distinct_trips",
        "quarantine_invalid_trips",
        "top_pickup_zones_by_borough",
        "peak_trips_in_progress",
        "shareable_trips",
        "public_flow_release",
        "delivery_gap_audit",
        "missing_fee_recovery",
        "trip_store_load",
        "incremental_report_refresh",
    ],
)
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, *CASES[name])


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory):
    # Made-up trips: repeats, a duplicated zone id with two labels, a label with a
    # trailing blank, zero/negative durations, unmatched ids and a null fee.
    t = [
        trip_row(ts("2019-01-01 00:10:00"), ts("2019-01-01 00:40:00"), 5, 1, 2, 2.0),
        trip_row(ts("2019-01-01 00:10:00"), ts("2019-01-01 00:40:00"), 5, 1, 2, 2.0),
        trip_row(ts("2019-06-30 23:59:59"), ts("2019-06-30 23:59:59"), 0, 3, 3, 0.0),
        trip_row(ts("2020-02-29 12:00:00"), ts("2020-02-29 11:00:00"), 1, 4, 999, -1.0, fare=-5.0),
        trip_row(ts("2020-03-01 08:00:00"), ts("2020-03-04 08:00:00"), 250000, 0, 1, 3.0, congestion_surcharge=None),
        trip_row(ts("2021-02-28 12:00:00"), ts("2021-02-28 12:30:00"), 2.5, 2, 4, 1.25, passengers=None),
    ]
    zones = [(1, "Calder", "North"), (2, "Calder ", "South"), (3, "Eastmere", None), (3, "AIRFIELD", "Field"), (4, "N/A", "  odd  ")]
    return write_tables(str(tmp_path_factory.mktemp("made_up")), t, zones)


@pytest.mark.parametrize(
    "name",
    [
        "observation_span",
        "trips_per_borough",
        "trips_per_borough_lookup",
        "trips_per_hour",
        "trips_per_month",
        "average_speed_by_hour",
        "average_tip_by_borough",
        "average_tip_by_borough_lookup",
        "hourly_profile",
        "order_tips_by_borough",
        "trip_elapsed_units",
        "unmatched_zone_ids",
        "zone_id_conflicts",
        "borough_flow_matrix",
        "trip_quality_audit",
        "quarantine_invalid_trips",
        "duplicate_trip_audit",
        "speed_percentiles_by_hour",
        "rolling_seven_day_trips",
        "exploration_reports",
        "yearly_reports",
        "report_variant_reconciliation",
        "peak_trips_in_progress",
        "shareable_trips",
        "route_delay_by_hour",
    ],
)
def test_made_up_tables(spark, made_up_dir, name):
    _check(spark, made_up_dir, *CASES[name])


@pytest.mark.parametrize("name", sorted(SAVED_CASES))
def test_saved_reports_odd(spark, odd_dir, name):
    _check(spark, odd_dir, *SAVED_CASES[name])
