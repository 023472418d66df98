"""Shifts in demand against a search of all divisions, and the release of flows at all its levels."""

import datetime as dt
import random
from fractions import Fraction

import numpy as np

from tripkit.operators import shifts
from tripkit.plans import tables, traffic
from tripkit.testing import diff_rows

from conftest import duck_for, trip_row, ts, write_tables

DAY = dt.timedelta(days=1)


def all_divisions(n, shortest, start=0):
    yield [start]
    for place in range(start + shortest, n - shortest + 1):
        for rest in all_divisions(n, shortest, place):
            yield [start, *rest]


def plain_division(demand, shortest, share):
    def spread(part):
        return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

    def cost(places):
        parts = [demand[a:b] for a, b in zip(places, [*places[1:], len(demand)])]
        return sum(map(spread, parts)) + (len(places) - 1) * share * spread(demand)

    return min(all_divisions(len(demand), shortest), key=lambda places: (cost(places), len(places), places))


def test_the_division_is_the_cheapest_of_all():
    rng = random.Random(5)
    for _ in range(150):
        # Few different values, so that equal costs are common.
        demand = [rng.choice([0, 0, 1, 4]) for _ in range(rng.randrange(1, 13))]
        found = shifts.cheapest_division(np.array(demand), 2, 0.125)
        assert found == (plain_division(demand, 2, Fraction(1, 8)) if len(demand) > 1 else [0]), demand


def test_stretches_cover_the_period(spark, tmp_path):
    first, last = dt.date(2020, 1, 1), dt.date(2020, 4, 9)
    noon = ts("2020-01-01 12:00:00")
    # Zone 1 falls from three trips a day to one on day 40; zone 2 has one trip; zone 3 has none in the period.
    rows = [trip_row(noon + DAY * d, noon + DAY * d, 1, 1, 9, 0) for d in range(100) for _ in range(3 if d < 40 else 1)]
    rows += [trip_row(noon + DAY * 99, noon + DAY * 99, 1, 2, 9, 0), trip_row(noon + DAY * 100, noon + DAY * 100, 1, 3, 9, 0)]
    write_tables(str(tmp_path), rows, [(1, "A")])
    found = shifts.demand_stretches(tables.trips(spark, str(tmp_path)), first, last)
    assert sorted(map(tuple, found.collect())) == [
        (1, first, first + 39 * DAY, 120, 3.0),
        (1, first + 40 * DAY, last, 60, 1.0),
        (2, first, last, 1, 0.01),
    ]


def test_flows_are_released_at_every_level(spark, tmp_path):
    at = ts("2020-03-05 08:00:00")
    minute = dt.timedelta(minutes=1)
    journey = lambda day, k, pu, do: trip_row(at + DAY * day + k * minute, at + DAY * day + 2 * k * minute, 1, pu, do, 0)
    rows = [journey(0, k, 1, 2) for k in range(10)]  # enough by zone
    rows += [journey(0, k, 1, 3) for k in range(6)] + [journey(0, k, 2, 3) for k in range(4)]  # enough by borough
    rows += [journey(day, k, 3, 99) for day in range(5) for k in range(2)]  # enough by month
    rows += [journey(0, k, 3, 1) for k in range(9)] * 2  # too few, as copies don't count
    write_tables(str(tmp_path), rows, [(1, "B"), (1, "A"), (2, "A"), (3, "C")])
    found = [tuple(r) for r in traffic.public_flow_release(spark, str(tmp_path)).collect()]
    assert sorted(r[:5] for r in found) == [
        (1, at.date(), "1", "2", 10),
        (2, at.date(), "A", "C", 10),
        (3, dt.date(2020, 3, 1), "C", "Unknown", 10),
    ]
    assert diff_rows(found, duck_for(str(tmp_path)).execute(traffic.PUBLIC_FLOW_RELEASE_SQL).fetchall()) is None
