"""Waiting taxis against a queue per zone, over made-up trips."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from tripkit.operators import waiting
from tripkit.plans import tables

from conftest import trip_row, ts, write_tables

HOUR = dt.timedelta(hours=1)


def plain_waits(rows):
    trips = {(r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"], r["PULocationID"], r["DOLocationID"], r["trip_distance"]) for r in rows}
    events = []
    for pickup, dropoff, start, end, _ in trips:
        if dropoff > pickup:
            events += [(pickup, 1, start), (dropoff, 0, end)]  # drop-offs come first
    queues, counts, waits = defaultdict(deque), defaultdict(lambda: [0, 0]), defaultdict(list)
    for at, is_pickup, zone in sorted(events):
        counts[zone][1 - is_pickup] += 1
        queue = queues[zone]
        if not is_pickup:
            queue.append(at)
            continue
        while queue and at - queue[0] > HOUR:
            queue.popleft()
        if queue:
            waits[zone].append((at - queue.popleft()).total_seconds())
    return {z: (p, d, len(waits[z]), pytest.approx(sum(waits[z]) / len(waits[z])) if waits[z] else None) for z, (p, d) in counts.items()}


def check(spark, folder, rows):
    write_tables(str(folder), rows, [(1, "A")])
    found = waiting.taxi_waits(tables.trips(spark, str(folder)))
    assert found.columns == ["location_id", "pickups", "dropoffs", "served", "avg_wait"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_waits(rows)


def test_waits_equal_a_queue_per_zone(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    # Zone 1 loses more taxis than it gets, zone 2 gathers them, zone 3 is quiet; many moments are shared.
    for _ in range(900):
        pickup = ts("2020-02-28 20:00:00") + dt.timedelta(seconds=60 * rng.randrange(3000))
        length = rng.choice([-60, 0, 60, 600, 600, 3600, 90_000])
        rows.append(trip_row(pickup, pickup + dt.timedelta(seconds=length), rng.choice([1, 2]), rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 2, 2, 2]), 0))
    check(spark, tmp_path / "mixed", rows + rows[:50])


def test_the_last_moment_of_a_wait_and_no_trips(spark, tmp_path):
    at = ts("2020-03-01 23:30:00")
    second = dt.timedelta(seconds=1)
    rows = [
        trip_row(at - HOUR, at, 1, 9, 1, 0),
        trip_row(at + HOUR, at + 2 * HOUR, 1, 1, 2, 0),  # after 3600 seconds, past midnight
        trip_row(at + 3 * HOUR + second, at + 4 * HOUR, 1, 2, 3, 0),  # a second too late
        trip_row(at + 4 * HOUR, at + 5 * HOUR, 1, 3, 4, 0),  # at the moment of the drop-off
    ]
    check(spark, tmp_path / "edges", rows)
    check(spark, tmp_path / "none", [])


def test_more_trips_take_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(waiting, "ROWS_PER_TASK", 20)
    at = ts("2020-02-01 06:00:00")
    minute = dt.timedelta(minutes=1)
    rows = [trip_row(at + 97 * i * minute, at + (97 * i + 30) * minute, 1, 1 + i % 3, 1 + i % 2, 0) for i in range(200)]
    check(spark, tmp_path / "spread", rows)
    moments = waiting._zone_moments(tables.trips(spark, str(tmp_path / "spread")), 3600)
    assert moments.rdd.getNumPartitions() == 30 > int(spark.conf.get("spark.sql.shuffle.partitions"))
