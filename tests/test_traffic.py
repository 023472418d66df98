"""Trips in progress, shareable trips, route delays and daily rhythms against plain counts over made-up trips."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripkit.operators import rhythms, traffic

from conftest import TRIP_ARROW_SCHEMA, trip_row, ts

SECOND, DAY = dt.timedelta(seconds=1), dt.timedelta(days=1)


@pytest.fixture(scope="module")
def frame(spark):
    import pyarrow as pa

    def make(rows):
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema=TRIP_ARROW_SCHEMA)).withColumns(
            {c: F.col(c).cast("timestamp_ntz") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
        )

    return make


def random_trips(seed, count, days=3):
    rng = random.Random(seed)
    start = ts("2020-02-27 00:00:00")
    rows = []
    for _ in range(count):
        pickup = start + SECOND * rng.randrange(days * 86400)
        length = rng.choice([-50, 0, 300, 900, 4000, 40_000, 86_400 * 4])
        rows.append(trip_row(pickup, pickup + SECOND * length, rng.choice([1, 2]), rng.choice([1, 1, 1, 2]), rng.choice([3, 4]), 0))
    return rows


def pairs(rows):
    return [(r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"]) for r in rows]


def plain_peaks(rows):
    """Count the trips under way at every pickup and every midnight."""
    trips = [(p, d) for p, d in pairs(rows) if d > p]
    midnight = lambda t: dt.datetime.combine(t.date(), dt.time())
    moments = {p for p, _ in trips}
    for p, d in trips:
        day = midnight(p)
        while day < d:
            moments.add(day)
            day += DAY
    peaks = {}
    for moment in sorted(moments):
        level = sum(p <= moment < d for p, d in trips)
        if level > peaks.get(moment.date(), (0, None))[0]:
            peaks[moment.date()] = (level, moment)
    return {(day, *peak) for day, peak in peaks.items()}


def test_peaks_equal_a_plain_count(frame):
    rows = random_trips(1, 300)
    rows += [
        trip_row(ts("2020-03-20 23:00:00"), ts("2020-03-25 01:00:00"), 1, 1, 3, 0),  # dates without any start or end
        trip_row(ts("2020-04-01 22:00:00"), ts("2020-04-02 00:00:00"), 1, 1, 3, 0),  # ends at midnight
        trip_row(ts("2020-04-05 00:00:00"), ts("2020-04-05 00:00:01"), 1, 1, 3, 0),
    ]
    assert set(map(tuple, traffic.peak_trips(frame(rows)).collect())) == plain_peaks(rows)
    assert traffic.peak_trips(frame([])).count() == 0


def test_shareable_trips_equal_a_comparison_of_all_pairs(frame):
    rows = random_trips(2, 250, days=1)
    midnight = ts("2020-03-05 00:00:00")
    for before, after, zone in ((150, 150, 7), (150, 151, 8), (0, 300, 9), (300, 0, 10)):
        rows += [trip_row(midnight - SECOND * before, midnight + DAY, 1, zone, 3, 0), trip_row(midnight + SECOND * after, midnight + DAY, 1, zone, 3, 0)]
    rows += [rows[0], {**rows[5], "fare_amount": -10.0}]  # a repeat, and a refund of the same trip
    key = lambda r: (r["PULocationID"], r["DOLocationID"], r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"], r["trip_distance"])
    trips = {key(r) for r in rows}
    shared = lambda t: any(o != t and o[:2] == t[:2] and abs(o[2] - t[2]) <= 300 * SECOND for o in trips)
    expected = {}
    for trip in trips:
        count = expected.setdefault(trip[2].hour, [0, 0])
        count[0] += 1
        count[1] += shared(trip)
    found = traffic.shareable_by_hour(frame(rows)).collect()
    assert {r["hour"]: [r["trips"], r["shareable_trips"]] for r in found} == expected
    assert all(r["share"] == r["shareable_trips"] / r["trips"] for r in found)


def test_both_totals_of_delays_agree(frame):
    trips = frame(random_trips(3, 400))
    found = traffic.route_delays(trips).collect()
    seconds = trips.select((F.col("tpep_dropoff_datetime") - F.col("tpep_pickup_datetime")).cast("long").alias("s")).where("s > 0 and s <= 10800")
    assert sum(r["trips"] for r in found) == seconds.count()
    plan = traffic.route_delays(trips)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation") + plan.count("LogicalRDD") <= 1


def distance(one, two):
    return sum((a - b) ** 2 for a, b in zip(one, two))


@pytest.mark.parametrize("zones", [1, 3, 60])
def test_clusters_are_settled(frame, zones):
    rng = random.Random(zones)
    rows = []
    for zone in range(zones):
        for _ in range(rng.randrange(1, 40)):
            pickup = ts("2020-01-01 00:00:00") + SECOND * 3600 * (rng.choice([8, 9, 18, 23]) if zone % 3 else rng.randrange(24))
            rows.append(trip_row(pickup, pickup + SECOND, 1, zone, 3, 0))
    trips = frame(rows)
    profiles = {r["location_id"]: r for r in rhythms.zone_profiles(trips).collect()}
    found = {r["location_id"]: r["cluster"] for r in rhythms.cluster_rhythms(trips).collect()}
    distinct = {tuple(r["profile"]) for r in profiles.values()}
    assert found.keys() == profiles.keys() and set(found.values()) == set(range(min(5, len(distinct))))
    centers = {}
    for cluster in set(found.values()):
        counts = [sum(x) for x in zip(*(profiles[z]["counts"] for z, c in found.items() if c == cluster))]
        centers[cluster] = [n / sum(counts) for n in counts]
    for zone, cluster in found.items():
        own = distance(profiles[zone]["profile"], centers[cluster])
        assert all(own <= distance(profiles[zone]["profile"], center) + 1e-9 for center in centers.values())


def test_no_trips_no_clusters(frame):
    assert rhythms.cluster_rhythms(frame([])).count() == 0
