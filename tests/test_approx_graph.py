"""Approximations within their stated bounds, and graph jobs against direct computations."""

import math

import duckdb
import numpy as np
import pytest

from tripkit.operators import approx, graph
from tripkit.plans import approximate


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _duck(sql):
    return duckdb.sql(sql).fetchall()


def test_speed_quantiles_within_rank_error(spark, sf):
    got = {r.hour: r for r in approximate.approx_speed_quantiles_by_hour(spark, sf).collect()}
    rows = _duck(
        f"""SELECT hour(tpep_pickup_datetime) h, list(trip_distance / (d / 3600.0)) FROM (
              SELECT *, date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) d FROM '{sf}/yellow_trips.parquet')
            WHERE d > 0 GROUP BY 1"""
    )
    for hour, speeds in rows:
        speeds = sorted(speeds)
        n = len(speeds)
        r = got[hour]
        assert r.n_trips == n
        for value, p in ((r.median_speed, 0.5), (r.p90_speed, 0.9)):
            lo = sum(1 for s in speeds if s < value)
            hi = sum(1 for s in speeds if s <= value)
            assert value in speeds
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_distinct_pairs_within_five_percent(spark, sf):
    got = {r.borough: r.distinct_pairs for r in approximate.approx_distinct_zone_pairs(spark, sf).collect()}
    exact = _duck(
        f"""SELECT z.Borough, count(DISTINCT (t.PULocationID, t.DOLocationID))
            FROM '{sf}/yellow_trips.parquet' t JOIN (SELECT LocationID, min(Borough) Borough FROM '{sf}/taxi_zones.parquet' GROUP BY 1) z
            ON t.PULocationID = z.LocationID GROUP BY 1"""
    )
    assert set(got) == {b for b, _ in exact}
    for b, n in exact:
        assert abs(got[b] - n) <= 0.05 * n


def test_heavy_values_skip_nulls_and_rare_values(spark):
    rows = spark.range(1000).selectExpr("case when id < 300 then null when id < 500 then 7 else id end as v")
    assert [tuple(r) for r in approx.heavy_hitters(rows, "v").collect()] == [(7, 200)]
    assert approx.heavy_hitters(rows.limit(0), "v").collect() == []


def test_heavy_pickup_zones(spark, sf):
    got = {r.location_id: r.est_trips for r in approximate.approx_heavy_pickup_zones(spark, sf).collect()}
    counts = dict(_duck(f"SELECT PULocationID, count(*) FROM '{sf}/yellow_trips.parquet' GROUP BY 1"))
    n = sum(counts.values())
    for zone, c in counts.items():
        if c >= 0.012 * n:
            assert zone in got
        if c < 0.008 * n:
            assert zone not in got
    for zone, est in got.items():
        assert abs(est - counts[zone]) <= 0.002 * n


def test_median_tip_within_rank_error(spark, sf):
    got = {r.destination_borough: r for r in approximate.approx_median_tip_by_borough(spark, sf).collect()}
    rows = _duck(
        f"""SELECT z.Borough, list(t.tip_amount) FROM '{sf}/yellow_trips.parquet' t
            JOIN (SELECT LocationID, min(Borough) Borough FROM '{sf}/taxi_zones.parquet' GROUP BY 1) z
            ON t.DOLocationID = z.LocationID GROUP BY 1"""
    )
    for borough, tips in rows:
        tips, n, r = sorted(tips), len(tips), got[borough]
        assert r.n_trips == n and r.median_tip in tips
        lo, hi = sum(1 for t in tips if t < r.median_tip), sum(1 for t in tips if t <= r.median_tip)
        assert lo - 0.01 * n <= 0.5 * n <= hi + 0.01 * n


def test_sampled_counts_are_repeatable_and_scaled(spark, sf):
    a = {r.borough: r.est_trips for r in approximate.sampled_trips_per_borough(spark, sf, seed=5).collect()}
    b = {r.borough: r.est_trips for r in approximate.sampled_trips_per_borough(spark, sf, seed=5).collect()}
    assert a == b
    assert all(math.isclose(v * 0.1, round(v * 0.1)) for v in a.values())


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long, w long")


def test_pagerank_matches_power_iteration(spark):
    # Made-up graph with a self-loop and a dangling node (4 has no out-links).
    rows = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (3, 4, 5), (1, 4, 1)]
    got = {r.id: r.r for r in graph.pagerank(_edges(spark, rows)).collect()}
    ids = [1, 2, 3, 4]
    m = np.zeros((4, 4))
    for s, d, w in rows:
        m[ids.index(s), ids.index(d)] += w
    out = m.sum(1)
    r = np.full(4, 0.25)
    for _ in range(2000):
        contrib = sum(r[i] * m[i] / out[i] for i in range(4) if out[i] > 0)
        r = 0.15 / 4 + 0.85 * (contrib + sum(r[i] for i in range(4) if out[i] == 0) / 4)
    assert sum(got.values()) == pytest.approx(1.0)
    for i, v in enumerate(ids):
        assert got[v] == pytest.approx(r[i], abs=1e-12)


def test_components_and_hops(spark):
    rows = [(1, 2, 1), (2, 3, 1), (5, 4, 1), (6, 6, 1), (3, 1, 1)]
    comps = {r.id: r.component for r in graph.connected_components(_edges(spark, rows)).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    hops = {r.id: r.hops for r in graph.hop_distances(_edges(spark, rows), 1).collect()}
    assert hops == {1: 0, 2: 1, 3: 2}


def test_graph_loops_end_only_when_done(spark):
    chain = spark.createDataFrame([(i, i + 1, 1) for i in range(30)], "src long, dst long, w long")
    assert {r.component for r in graph.connected_components(chain).collect()} == {0}
    assert {r.id: r.hops for r in graph.hop_distances(chain, 0).collect()} == {i: i for i in range(31)}
    with pytest.raises(RuntimeError, match="not settled"):
        graph.pagerank(chain, tol=0.0, max_iter=2, check_every=2)
    assert graph.pagerank(chain.limit(0)).collect() == []
