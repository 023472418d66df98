"""Streaming jobs: results equal batch computations whatever the batches and restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripkit.streaming import jobs
from tripkit.streaming.sinks import VersionedTable

from conftest import TRIP_ARROW_SCHEMA, trip_row, ts

# Made-up deliveries: a repeat inside one file, a repeat in a later file, a late
# row for an earlier day, and a row whose drop-off zone is unknown.
DELIVERIES = [
    [
        trip_row(ts("2020-01-01 08:00:00"), ts("2020-01-01 08:30:00"), 3, 1, 2, 1.0),
        trip_row(ts("2020-01-01 08:00:00"), ts("2020-01-01 08:30:00"), 3, 1, 2, 1.0),
        trip_row(ts("2020-01-01 09:10:00"), ts("2020-01-01 09:10:00"), 0, 2, 1, 0.0),
    ],
    [
        trip_row(ts("2020-01-02 10:00:00"), ts("2020-01-02 10:20:00"), 2, 2, 999, 2.0),
        trip_row(ts("2020-01-01 08:00:00"), ts("2020-01-01 08:30:00"), 3, 1, 2, 1.0),
    ],
    [trip_row(ts("2020-01-01 23:00:00"), ts("2020-01-01 23:40:00"), 6, 1, 1, 3.0)],
]
ALL = [r for d in DELIVERIES for r in d]


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(1, "Calder"), (2, "Norwick"), (2, "Eastmere")], "LocationID long, Borough string")


def _deliver(folder, index):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(DELIVERIES[index], schema=TRIP_ARROW_SCHEMA), f"{folder}/trips-{index:03d}.parquet")


def _dirs(tmp_path):
    return str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "out")


def test_borough_counts_survive_restarts(spark, tmp_path, zones):
    src, ckpt, out = _dirs(tmp_path)
    for i in range(len(DELIVERIES)):
        _deliver(src, i)
        result = jobs.borough_counts(spark, src, zones, ckpt, out)
    again = jobs.borough_counts(spark, src, zones, ckpt, out)
    expected = {"Calder": 4, "Eastmere": 2}
    assert {r.borough: r.n_trips for r in result.collect()} == expected
    assert {r.borough: r.n_trips for r in again.collect()} == expected


def test_dedup_equals_distinct(spark, tmp_path):
    src, ckpt, out = _dirs(tmp_path)
    for i in range(len(DELIVERIES)):
        _deliver(src, i)
    got = jobs.distinct_rows(spark, src, ckpt, out)
    assert got.count() == len({tuple(sorted(r.items(), key=str)) for r in (dict(x) for x in ALL)})


def test_daily_totals_upsert_applies_each_batch_once(spark, tmp_path):
    src, ckpt, out = _dirs(tmp_path)
    for i in range(len(DELIVERIES)):
        _deliver(src, i)
        result = jobs.daily_totals_upsert(spark, src, ckpt, out)
    got = {str(r.pickup_date): r.trips for r in result.collect()}
    assert got == {"2020-01-01": 5, "2020-01-02": 1}


def test_versioned_table_replay_is_idempotent(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"))
    merge = table.add(["k"], ["n"])
    batch = spark.createDataFrame([("a", 1)], "k string, n bigint")
    merge(batch, 0)
    merge(batch, 1)
    merge(batch, 1)
    assert [tuple(r) for r in table.latest(spark).collect()] == [("a", 2)]


def test_versioned_table_keeps_what_a_replay_needs(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"))
    merge = table.add(["k"], ["n"])
    batch = spark.createDataFrame([("a", 1)], "k string, n bigint")
    for batch_id in (0, 1, 2, 3, 3, 3):
        merge(batch, batch_id)
    assert sorted(os.listdir(table.path)) == ["v=000000000002", "v=000000000003"]
    # A later run leaves alone what an earlier run wrote.
    later = VersionedTable(table.path)
    later.add(["k"], ["n"])(batch, 4)
    assert len(os.listdir(table.path)) == 3
    assert [tuple(r) for r in later.latest(spark).collect()] == [("a", 5)]


def test_totals_are_right_after_a_stop_between_write_and_commit(spark, tmp_path, monkeypatch):
    src, ckpt, out = _dirs(tmp_path)
    for i in range(len(DELIVERIES)):
        _deliver(src, i)
    write = VersionedTable.write_version

    def write_and_stop(table, df, batch_id):
        write(table, df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(VersionedTable, "write_version", write_and_stop)
    with pytest.raises(Exception, match="stopped before the commit"):
        jobs.daily_totals_upsert(spark, src, ckpt, out)
    monkeypatch.undo()
    assert not os.path.exists(f"{ckpt}/commits/1")
    got = {str(r.pickup_date): r.trips for r in jobs.daily_totals_upsert(spark, src, ckpt, out).collect()}
    assert got == {"2020-01-01": 5, "2020-01-02": 1}


def test_dedup_without_files_is_empty(spark, tmp_path):
    src, ckpt, out = _dirs(tmp_path)
    os.makedirs(src)
    got = jobs.distinct_rows(spark, src, ckpt, out)
    assert got.count() == 0 and "tpep_pickup_datetime" in got.columns


def test_hourly_profile_and_quarantine(spark, tmp_path, zones):
    src, ckpt, out = _dirs(tmp_path)
    for i in range(len(DELIVERIES)):
        _deliver(src, i)
    profile = {r.hour: r.n_trips for r in jobs.hourly_profile(spark, src, ckpt, out).collect()}
    assert profile == {8: 3, 9: 1, 10: 1, 23: 1}
    q = jobs.quarantine(spark, src, zones, str(tmp_path / "qc"), str(tmp_path / "qo")).collect()
    assert sorted(tuple(r.reasons) for r in q) == [("unmatched_dropoff_zone",), ("zero_distance", "zero_duration")]
    clean = spark.read.parquet(str(tmp_path / "qo" / "clean"))
    assert clean.count() + len(q) == len(ALL)


def test_window_counts_keep_late_rows(spark, tmp_path, zones):
    src, ckpt, out = _dirs(tmp_path)
    for i in range(len(DELIVERIES)):
        _deliver(src, i)
    got = {(str(r.window_start), r.borough): r.trips for r in jobs.hourly_window_counts(spark, src, zones, ckpt, out).collect()}
    assert got[("2020-01-01 08:00:00", "Calder")] == 3
    assert got[("2020-01-01 23:00:00", "Calder")] == 1


def test_watermark_drops_rows_later_than_a_day(spark, tmp_path, zones):
    # Made-up stream: a trip on day 3, then one back on day 1 (more than a day late), then day 3 again.
    src, ckpt, out = _dirs(tmp_path)
    batches = [
        [trip_row(ts("2020-01-03 10:00:00"), ts("2020-01-03 10:10:00"), 1, 1, 1, 0.0)],
        [trip_row(ts("2020-01-01 10:00:00"), ts("2020-01-01 10:10:00"), 1, 1, 1, 0.0)],
        [trip_row(ts("2020-01-03 10:30:00"), ts("2020-01-03 10:40:00"), 1, 1, 1, 0.0)],
    ]
    os.makedirs(src)
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, schema=TRIP_ARROW_SCHEMA), f"{src}/trips-{i:03d}.parquet")
        got = jobs.windowed_counts_with_watermark(spark, src, zones, ckpt, out)
    counts = {str(r.window_start): r.trips for r in got.collect()}
    assert counts == {"2020-01-03 10:00:00": 2}


def test_borough_counts_with_rocksdb_state(spark, tmp_path, zones):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        src, ckpt, out = _dirs(tmp_path)
        for i in range(len(DELIVERIES)):
            _deliver(src, i)
            result = jobs.borough_counts(spark, src, zones, ckpt, out)
        window = jobs.hourly_window_counts(spark, src, zones, str(tmp_path / "wc"), str(tmp_path / "wo"))
    finally:
        spark.conf.set(key, before)
    assert {r.borough: r.n_trips for r in result.collect()} == {"Calder": 4, "Eastmere": 2}
    assert window.count() == 4
