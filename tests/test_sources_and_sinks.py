"""Readers and the named-CSV sink: drift, nulls, CSV text fidelity, replacement and failures."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripkit.schema import TRIP_COLUMNS
from tripkit.sources.report_csv import read_report, write_report
from tripkit.sources.trips import read_trips, read_trips_harmonized, read_trips_inferred
from tripkit.sources.zones import read_zones, write_zones_csv

from conftest import TRIP_ARROW_SCHEMA, trip_row, ts


def _drifted_folder(tmp_path):
    # Made-up files: one trip written by three exporters with drifting column types.
    rows = [trip_row(ts("2019-01-05 10:00:00"), ts("2019-01-05 10:20:00"), 3, 7, 8, 1.5)]
    base = pa.Table.from_pylist(rows, schema=TRIP_ARROW_SCHEMA)
    folder = tmp_path / "drift"
    folder.mkdir()
    pq.write_table(base, folder / "current.parquet")
    legacy = base.select(["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount", "tip_amount", "total_amount"])
    legacy = legacy.append_column("PULocationID", pa.array([7], pa.int32())).append_column("DOLocationID", pa.array([8], pa.int32()))
    pq.write_table(legacy, folder / "legacy.parquet")
    export = pa.table(
        {
            "extra_column": pa.array(["x"]),
            "tpep_pickup_datetime": pa.array([ts("2019-01-05 10:00:00")], pa.timestamp("us", tz="UTC")),
            "tpep_dropoff_datetime": pa.array([ts("2019-01-05 10:20:00")], pa.timestamp("us", tz="UTC")),
            "trip_distance": [3.0],
            "PULocationID": [7.0],
            "DOLocationID": [8.0],
            "fare_amount": [10.0],
            "tip_amount": [1.5],
            "total_amount": [12.8],
        }
    )
    pq.write_table(export, folder / "export.parquet")
    (folder / "notes.txt").write_text("not a trip file")
    return folder


def test_harmonized_reader_conforms_every_file(spark, tmp_path):
    folder = _drifted_folder(tmp_path)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = read_trips_harmonized(spark, str(folder))
        rows = {tuple(r) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.columns == TRIP_COLUMNS
    assert df.count() == 3
    assert len({r[:5] for r in rows}) == 1
    assert next(iter(rows))[:5] == (ts("2019-01-05 10:00:00"), ts("2019-01-05 10:20:00"), 3.0, 7, 8)


def test_harmonized_reader_names_file_missing_a_column(spark, tmp_path):
    folder = _drifted_folder(tmp_path)
    pq.write_table(pa.table({"trip_distance": [1.0]}), folder / "broken.parquet")
    with pytest.raises(ValueError, match="broken.parquet"):
        read_trips_harmonized(spark, str(folder))


def test_harmonized_reader_needs_parquet_files(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "readme.txt").write_text("x")
    with pytest.raises(FileNotFoundError, match="empty"):
        read_trips_harmonized(spark, str(tmp_path / "empty"))


def test_fixed_reader_fails_on_null(spark, tmp_path):
    rows = [trip_row(ts("2019-01-05 10:00:00"), ts("2019-01-05 10:20:00"), 3, 7, 8, 0.0, tip_amount=None)]
    pq.write_table(pa.Table.from_pylist(rows, schema=TRIP_ARROW_SCHEMA), tmp_path / "t.parquet")
    df = read_trips(spark, str(tmp_path / "t.parquet"))
    with pytest.raises(Exception, match="tip_amount"):
        df.collect()
    assert read_trips(spark, str(tmp_path / "t.parquet"), on_null="drop").count() == 0
    assert df.select("trip_distance").count() == 1


def test_fixed_reader_reads_only_eight_columns(spark, data_root):
    plan = read_trips(spark, f"{data_root}/sf0.001/yellow_trips.parquet")._jdf.queryExecution().executedPlan().toString()
    assert "payment_type" not in plan and "VendorID" not in plan


def test_inferred_reader_drops_unused_columns(spark, data_root):
    df = read_trips_inferred(spark, f"{data_root}/sf0.001/yellow_trips.parquet")
    assert df.columns == TRIP_COLUMNS


def test_zone_csv_keeps_text_exactly(spark, tmp_path):
    zones = spark.createDataFrame(
        [(1, "Calder ", " Zone, with comma", None), (2, "N/A", None, "Core"), (2, "Unknown", "Ünïcode", "x")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )
    write_zones_csv(zones, str(tmp_path / "z"))
    part = [f for f in os.listdir(tmp_path / "z") if f.endswith(".csv")][0]
    raw = (tmp_path / "z" / part).read_bytes()
    assert b"\r\n" in raw and raw.startswith(b'"LocationID"')
    got = sorted(tuple(r) for r in read_zones(spark, str(tmp_path / "z" / part)).collect())
    assert got == [(1, "Calder "), (2, "N/A"), (2, "Unknown")]


def test_write_report_single_file_replaced(spark, tmp_path):
    out = str(tmp_path / "out")
    first = spark.createDataFrame([(0, 5), (1, None)], "hour int, trips bigint")
    write_report(first, out, "2_trips_per_hour")
    write_report(first.limit(1).withColumn("trips", F.lit(7).cast("long")), out, "2_trips_per_hour")
    visible = sorted(f for f in os.listdir(out) if not f.startswith("."))
    assert visible == ["2_trips_per_hour.csv"]
    assert (tmp_path / "out" / "2_trips_per_hour.csv").read_text().splitlines() == ["hour,trips", "0,7"]
    assert [tuple(r) for r in read_report(spark, out, "2_trips_per_hour").collect()] == [(0, 7)]


def test_write_report_empty_has_header(spark, tmp_path):
    write_report(spark.createDataFrame([], "hour int, trips bigint"), str(tmp_path), "2_trips_per_hour")
    assert (tmp_path / "2_trips_per_hour.csv").read_text().strip() == "hour,trips"


def test_write_report_keeps_staging_when_move_fails(spark, tmp_path):
    blocker = tmp_path / "2_trips_per_hour.csv"
    blocker.mkdir()
    (blocker / "keep").write_text("a folder in the way")
    with pytest.raises(Exception):
        write_report(spark.createDataFrame([(0, 5)], "hour int, trips bigint"), str(tmp_path), "2_trips_per_hour")
    assert (tmp_path / "2_trips_per_hour.csv_temp").is_dir()


def test_write_report_replaces_leftover_staging(spark, tmp_path):
    (tmp_path / "2_trips_per_hour.csv_temp").mkdir()
    (tmp_path / "2_trips_per_hour.csv_temp" / "part-00000-stale.csv").write_text("hour,trips\n9,9\n")
    (tmp_path / "unrelated.txt").write_text("keep me")
    write_report(spark.createDataFrame([(0, 5)], "hour int, trips bigint"), str(tmp_path), "2_trips_per_hour")
    assert sorted(f for f in os.listdir(tmp_path) if not f.startswith(".")) == ["2_trips_per_hour.csv", "unrelated.txt"]
    assert (tmp_path / "unrelated.txt").read_text() == "keep me"


def test_schema_drift_counts_failing_casts(spark, tmp_path):
    from tripkit.operators.quality import schema_drift

    good = spark.createDataFrame([(1.0, 2.0), (3.0, None)], "PULocationID double, DOLocationID double")
    bad = spark.createDataFrame([(1.5, 2.0), (float("nan"), 4.0), (7.0, 8.0)], "PULocationID double, DOLocationID double")
    rows = {(r.source, r.column): r for r in schema_drift({"good": good, "bad": bad}).collect()}
    assert len(rows) == 16
    assert (rows[("good", "PULocationID")].source_type, rows[("good", "PULocationID")].failed_casts) == ("double", 0)
    assert rows[("bad", "PULocationID")].failed_casts == 2
    assert rows[("bad", "DOLocationID")].failed_casts == 0
    missing = rows[("bad", "trip_distance")]
    assert (missing.present, missing.source_type, missing.failed_casts) == (False, None, None)


def test_command_line_publishes_reports(spark, data_root, tmp_path, capsys):
    from tripkit.__main__ import main

    out = tmp_path / "out"
    sf = f"{data_root}/sf0.001"
    assert main(["report", "--trips", f"{sf}/yellow_trips.parquet", "--zones", f"{sf}/taxi_zones.parquet", "--out", str(out), "--optimized"]) == 0
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == [
        "1_trips_per_borough.csv",
        "2-4_trips_and_speed_per_hour.csv",
        "3_trips_per_month.csv",
        "5_average_tips_by_borough.csv",
    ]
    assert "2-4_trips_and_speed_per_hour" in capsys.readouterr().out


def test_quoted_labels_survive_a_csv_lookup(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('LocationID,Borough\r\n1,"Say ""hi"", you"\r\n')
    from tripkit.sources.zones import read_zones, write_zones_csv

    zones = read_zones(spark, str(path))
    write_zones_csv(zones, str(tmp_path / "again.csv"))
    assert [r.Borough for r in zones.collect()] == [r.Borough for r in read_zones(spark, str(tmp_path / "again.csv")).collect()] == ['Say "hi", you']


def test_a_report_leaves_no_other_file(spark, tmp_path):
    from tripkit.sources.report_csv import write_report

    for _ in range(2):
        write_report(spark.range(2), str(tmp_path / "out"), "2_trips_per_hour")
        assert [p.name for p in (tmp_path / "out").iterdir()] == ["2_trips_per_hour.csv"]
