"""Trip files that arrive over time: report refreshes, the trip store, and footers read by tasks."""

import itertools
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripkit.operators.reports import build_reports, to_long_form
from tripkit.plans import refresh
from tripkit.sources import footers
from tripkit.sources.trip_store import load_trips, read_trip_store, replaced_loads
from tripkit.sources.trips import read_trips, read_trips_harmonized
from tripkit.testing import diff_rows

from conftest import TRIP_ARROW_SCHEMA, trip_row, ts


def write_trips(path, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=TRIP_ARROW_SCHEMA), path)
    return str(path)


@pytest.fixture
def deliveries(tmp_path):
    # Made-up trips in three deliveries; the last one brings a late trip and repeats a row.
    row = lambda at, distance, zone, tip: trip_row(ts(at), ts(at).replace(minute=50), distance, zone, 3 - zone, tip)
    parts = {
        "january": [row("2019-01-05 10:00:00", 3, 1, 1.5), row("2019-01-06 11:20:00", 2, 2, 0.5)],
        "february": [row("2019-02-05 10:10:00", 7, 1, 2.5)] * 3,
        "march": [row("2020-03-05 10:00:00", 1, 2, 0.0), row("2019-01-05 10:00:00", 3, 1, 1.5)],
    }
    return {name: write_trips(tmp_path / f"{name}.parquet", rows) for name, rows in parts.items()}


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([(1, "Calder"), (2, "Eastmere")], "LocationID long, Borough string")


def cells(frame):
    return [tuple(r) for r in frame.collect()]


def test_refreshed_reports_equal_a_full_run(spark, tmp_path, deliveries, zones):
    expected = cells(to_long_form(build_reports(read_trips(spark, str(tmp_path / "*.parquet")), zones)))
    for k, order in enumerate(itertools.islice(itertools.permutations(deliveries), 0, None, 2)):
        state, out = str(tmp_path / f"state{k}"), str(tmp_path / f"out{k}")
        for name in [*order, order[0]]:  # the first one is handed in twice
            found = refresh.refresh_reports(read_trips(spark, deliveries[name]), name, zones, state, out)
        assert diff_rows(cells(found), expected) is None
        assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == [
            "1_trips_per_borough.csv",
            "2_trips_per_hour.csv",
            "3_trips_per_month.csv",
            "4_average_speed.csv",
            "5_average_tips_by_borough.csv",
        ]


def test_refresh_survives_a_stop_and_reads_no_old_trips(spark, tmp_path, deliveries, zones, monkeypatch):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    hand_in = lambda name: refresh.refresh_reports(read_trips(spark, deliveries[name]), name, zones, state, out)
    hand_in("january")
    before = cells(refresh.applied_sums(spark, state))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.fs, "publish", stop)  # before the delivery counts
        with pytest.raises(RuntimeError):
            hand_in("february")
    assert cells(refresh.applied_sums(spark, state)) == before
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "publish_reports", stop)  # after it counts, before the reports appear
        with pytest.raises(RuntimeError):
            hand_in("february")
    sums = refresh.applied_sums(spark, state)
    assert all("/deliveries/" in path for path in sums.inputFiles()) and len(sums.inputFiles()) == 2
    os.truncate(deliveries["january"], 0)  # an old delivery that can't be read any more
    both = spark.createDataFrame(read_trips(spark, deliveries["february"]).collect(), read_trips(spark, deliveries["february"]).schema)
    found = {(r["report"], r["key"]): r["value"] for r in hand_in("february").collect()}
    assert both.count() == 3 and found[("4_average_speed", "10")] == pytest.approx((3 + 3 * 7) / ((50 + 3 * 40) / 60))


def test_store_replaces_a_changed_file(spark, tmp_path):
    store = str(tmp_path / "store")
    assert read_trip_store(spark, store).count() == 0 and replaced_loads(spark, store) == []
    row = lambda at: trip_row(ts(at), ts(at), 1, 1, 2, 0)
    table = lambda *times: spark.read.parquet(write_trips(tmp_path / f"{abs(hash(times))}.parquet", [row(t) for t in times]))
    months = lambda: sorted(str(r["pickup_month"]) for r in read_trip_store(spark, store).collect())
    load_trips(table("2020-01-31 23:59:59", "2020-02-01 00:00:00", "2003-05-05 00:00:00"), "a file/1.parquet", store)
    load_trips(table("2020-02-10 00:00:00"), "b", store)
    assert months() == ["2003-05-01", "2020-01-01", "2020-02-01", "2020-02-01"]
    load_trips(table("2020-03-01 00:00:00"), "a file/1.parquet", store)
    assert months() == ["2020-02-01", "2020-03-01"]
    assert len(replaced_loads(spark, store)) == 1


def test_store_reads_only_the_months_asked_for(spark, data_root, tmp_path):
    store = str(tmp_path / "store")
    for name in ("yellow_trips", "yellow_trips_export"):
        load_trips(spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet"), name, store)
    one = read_trip_store(spark, store).where(F.col("pickup_month") == F.lit("2020-03-01").cast("date"))
    assert one.count() > 0
    read = one.select(F.input_file_name().alias("file")).distinct().collect()
    assert read and all("pickup_month=2020-03-01" in r["file"] for r in read)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan


def test_store_takes_columns_by_name(spark, tmp_path):
    trips = spark.sql("select timestamp '2020-01-01 05:00:00' as TPEP_pickup_datetime, 7.0D as VendorID, 1.5D as airport_fee, 2.5D as Airport_fee, 'x' as other")
    load_trips(trips, "t", str(tmp_path / "store"))
    found = read_trip_store(spark, str(tmp_path / "store")).first()
    assert found["tpep_pickup_datetime"] == ts("2020-01-01 05:00:00") and found["VendorID"] == 7 and found["Airport_fee"] == 2.5
    assert found["tip_amount"] is None and "other" not in found


def jobs_of(spark, name, run):
    """How many Spark jobs ``run`` starts in this thread."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_footers_take_no_job_per_file(spark, tmp_path):
    counts = []
    # Spark lists more than 32 files in a job of its own.
    for files in (40, 120):
        folder = tmp_path / f"files{files}"
        folder.mkdir()
        for k in range(files):
            write_trips(folder / f"{k}.parquet", [trip_row(ts("2020-01-01 00:00:00"), ts("2020-01-01 00:10:00"), k, 1, 2, 0)])
        found = []
        counts.append(jobs_of(spark, f"footers-{files}", lambda: found.append(read_trips_harmonized(spark, str(folder)))))
        assert found[0].count() == files
    assert counts[0] == counts[1]


def test_unreadable_files_are_left_to_spark(spark, tmp_path, deliveries):
    assert footers.layout_of(deliveries["january"]) == footers.layout_of("file:" + deliveries["january"])
    assert footers.layout_of("viewfs://store/in/file.parquet") is None
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception, match="broken.parquet"):
        read_trips_harmonized(spark, str(tmp_path))
