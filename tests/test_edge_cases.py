"""Report semantics on a hand-made fixture, with expected values stated here."""

import pytest
from pyspark.sql import functions as F

from tripkit.functions.time import elapsed_days, elapsed_seconds, elapsed_years
from tripkit.operators import reports
from tripkit.operators.span import observation_span
from tripkit.sources.trips import prepare_trips

from conftest import trip_row, ts, write_tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    # Made-up trips covering boundary cases: hour crossings, midnight, negative and
    # sub-second durations, unknown zones and a span one second short of three days.
    trips = [
        trip_row(ts("2020-01-01 08:00:00"), ts("2020-01-01 08:30:00"), 10, 4, 2, 2),
        trip_row(ts("2020-01-01 08:15:00"), ts("2020-01-01 09:45:00"), 6, 4, 2, 0),
        trip_row(ts("2020-01-01 23:50:00"), ts("2020-01-02 00:20:00"), 5, 4, 265, 4),
        trip_row(ts("2020-01-02 08:00:00"), ts("2020-01-02 07:30:00"), 2, 999, 4, -1),
        trip_row(ts("2020-01-02 12:00:00.900"), ts("2020-01-02 12:00:01.100"), 1, 2, 999, 9),
        trip_row(ts("2020-01-04 07:59:59"), ts("2020-01-04 08:59:59"), 20, 264, 4, 3),
    ]
    zones = [(1, "EWR"), (2, "Queens"), (4, "Manhattan"), (264, "Unknown"), (265, "N/A")]
    folder = write_tables(str(tmp_path_factory.mktemp("edge")), trips, zones)
    t = prepare_trips(spark.read.parquet(f"{folder}/yellow_trips.parquet"))
    z = spark.read.parquet(f"{folder}/taxi_zones.parquet").select(F.col("LocationID").cast("long"), "Borough")
    return t, z


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_span(edge):
    row = observation_span(edge[0]).first()
    assert (row.span_days, row.span_years) == (2, 0)


def test_trips_per_borough(edge):
    assert as_dict(reports.trips_per_borough(edge[0], edge[1])) == {"Manhattan": 1, "Queens": 0, "Unknown": 0}


def test_trips_per_hour(edge):
    got = as_dict(reports.trips_per_hour(edge[0]))
    assert got == {7: 0, 8: 1, 12: 0, 23: 0}


def test_trips_per_month_is_null_under_one_year(edge):
    assert as_dict(reports.trips_per_month(edge[0])) == {"JANUARY": None}


def test_average_speed(edge):
    got = as_dict(reports.average_speed_by_hour(edge[0]))
    assert got[7] == pytest.approx(20.0)
    assert got[8] == pytest.approx(12.0)
    assert got[12] is None
    assert got[23] == pytest.approx(10.0)


def test_average_tip(edge):
    got = as_dict(reports.average_tip_by_borough(edge[0], edge[1]))
    assert got == pytest.approx({"Manhattan": 1.0, "N/A": 4.0, "Queens": 1.0})


def test_fused_profile_equals_reports_two_and_four(edge):
    fused = {r.hour: (r.trips, r.avg_speed) for r in reports.hourly_profile(edge[0]).collect()}
    counts = as_dict(reports.trips_per_hour(edge[0]))
    speeds = as_dict(reports.average_speed_by_hour(edge[0]))
    assert fused == {h: (counts[h], speeds[h]) for h in counts}


def test_standard_equals_optimized_without_duplicate_ids(edge):
    std = reports.build_reports(edge[0], edge[1], materialize=False)
    opt = reports.build_reports(edge[0], edge[1], optimized=True, materialize=False)
    assert as_dict(std["1_trips_per_borough"]) == as_dict(opt["1_trips_per_borough"])
    assert as_dict(std["5_average_tips_by_borough"]) == as_dict(opt["5_average_tips_by_borough"])


def test_duplicate_zone_id_counts_twice_in_standard_once_in_lookup(spark, edge):
    zones = edge[1].unionByName(spark.createDataFrame([(4, "Brooklyn")], "LocationID long, Borough string"))
    std = spark_counts = as_dict(reports.trips_per_borough(edge[0], zones))
    opt = as_dict(reports.trips_per_borough(edge[0], zones, lookup=True))
    assert std["Brooklyn"] == std["Manhattan"] == 1
    assert "Manhattan" not in opt and opt["Brooklyn"] == 1
    assert spark_counts is std


def test_empty_trips_give_empty_reports(spark, edge):
    empty = edge[0].limit(0)
    assert observation_span(empty).first().span_days is None
    assert reports.trips_per_borough(empty, edge[1]).count() == 0
    assert reports.average_speed_by_hour(empty).count() == 0


ELAPSED = [
    ("2020-01-01 23:00:00", "2020-01-03 01:00:00", 1, 0, 93600),
    ("2019-06-15 12:00:00", "2020-06-15 11:59:59", 365, 0, 31622399),
    ("2019-06-15 12:00:00", "2020-06-15 12:00:00", 366, 1, 31622400),
    ("2020-02-29 00:00:00", "2021-02-28 00:00:00", 365, 0, 31536000),
    ("2020-02-29 00:00:00", "2021-03-01 00:00:00", 366, 1, 31622400),
    ("2019-12-31 00:00:00", "2020-01-01 00:00:00", 1, 0, 86400),
    ("2020-01-01 00:00:00.900", "2020-01-01 00:00:02.100", 0, 0, 1),
    ("2020-01-01 00:00:02.100", "2020-01-01 00:00:00.900", 0, 0, -1),
    ("2019-03-10 01:30:00", "2019-03-10 03:30:00", 0, 0, 7200),
    ("2019-03-10 02:30:00", "2019-03-10 03:45:00", 0, 0, 4500),
    ("2021-02-28 00:00:00", "2020-02-29 00:00:00", -365, 0, -31536000),
    ("2021-03-01 00:00:00", "2020-02-29 00:00:00", -366, -1, -31622400),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_units_ignore_session_zone(spark, zone):
    rows = [(ts(a), ts(b)) for a, b, *_ in ELAPSED]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = df.select(elapsed_days("a", "b"), elapsed_years("a", "b"), elapsed_seconds("a", "b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [tuple(e[2:]) for e in ELAPSED]


def test_rates_with_counts(edge):
    rows = {r.borough: (r.trips, r.n_trips, r.span_days) for r in reports.trips_per_borough(edge[0], edge[1], with_counts=True).collect()}
    assert rows == {"Manhattan": (1, 3, 2), "Queens": (0, 1, 2), "Unknown": (0, 1, 2)}
    months = reports.trips_per_month(edge[0], with_counts=True).first()
    assert (months.month, months.trips, months.n_trips, months.span_years) == ("JANUARY", None, 6, 0)


def test_yearly_reports_publish_one_folder_per_year(spark, data_root, tmp_path):
    import os

    from tripkit.plans import runs

    out = str(tmp_path / "yearly")
    long = runs.yearly_reports(spark, f"{data_root}/sf0.001", out)
    years = sorted(r.year for r in long.select("year").distinct().collect())
    assert sorted(os.listdir(out)) == [f"year={y}" for y in years]
    for y in years:
        files = sorted(f for f in os.listdir(f"{out}/year={y}") if not f.startswith("."))
        assert files == sorted(
            ["1_trips_per_borough.csv", "2_trips_per_hour.csv", "3_trips_per_month.csv", "4_average_speed.csv", "5_average_tips_by_borough.csv"]
        )
