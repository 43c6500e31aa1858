"""Delivered files with odd lines, old dates, no rows or a missing column. All lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tripmart.plans.context import LoadedInputs
from tripmart.sources import load, resume
from tripmart.sources.layers import Layers
from tripmart.streaming.ingest import TripFileStream

FHV = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
ROW = "B00001,2021-01-05 08:00:00,2021-01-05 08:30:00,7,9,,B00002"


def deliver(folder, month: str, *lines: str):
    path = folder / f"fhv_tripdata_{month}.csv"
    path.write_bytes("\n".join(lines).encode() + b"\n")
    return str(path)


def test_resumable_ingest_records_files_without_rows(spark, tmp_path):
    files = [deliver(tmp_path, "2021-01", FHV), deliver(tmp_path, "2021-02", FHV, ROW, ROW), deliver(tmp_path, "2021-03", "no,header")]
    for _ in range(2):
        ledger = resume.resumable_ingest(spark, files, str(tmp_path / "landed"), str(tmp_path / "ledger"), str(tmp_path))
        assert sorted(tuple(r) for r in ledger.collect()) == [("fhv_tripdata_2021-01.csv", 0), ("fhv_tripdata_2021-02.csv", 2)]


def test_unreadable_ledger_stops_the_ingest(spark, tmp_path):
    ledger = tmp_path / "ledger"
    ledger.mkdir()
    (ledger / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        resume.resumable_ingest(spark, [], str(tmp_path / "landed"), str(ledger))


def test_stream_takes_files_last_written_long_ago(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream = TripFileStream(spark, str(tmp_path / "landed"), str(inbox))
    for month, age_days in (("2021-01", 0), ("2021-02", 400)):
        path = deliver(inbox, month, FHV, ROW)
        written = os.stat(path).st_mtime - age_days * 86_400
        os.utime(path, (written, written))
        stream.start(f"{inbox}/*.csv", str(tmp_path / "checkpoint")).awaitTermination()
    assert stream.landed().count() == 2


def test_stream_takes_many_small_files_in_one_batch(spark, tmp_path):
    inbox, landed = tmp_path / "inbox", tmp_path / "landed"
    inbox.mkdir()
    for month in range(1, 7):
        deliver(inbox, f"2021-{month:02}", FHV, ROW)
    for name, size, batches in (("few", {}, 1), ("many", {"bytes_per_batch": 1}, 6)):
        stream = TripFileStream(spark, str(landed / name), str(inbox))
        stream.start(f"{inbox}/*.csv", str(tmp_path / name), **size).awaitTermination()
        assert len([p for p in (tmp_path / name / "commits").iterdir() if p.name.isdigit()]) == batches
        assert stream.landed().count() == 6


def test_every_delivered_column_reaches_the_valid_trips(spark, tmp_path):
    header = (
        "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,"
        "PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,"
        "total_amount,congestion_surcharge"
    )
    trip = "1,2021-01-05 08:00:00,2021-01-05 08:30:00,1,4.5,2.0,N,7,9,1,20,0.5,0.5,3.25,6.12,0.3,30.67,0"
    for name, lines in {
        "yellow_tripdata_2021-01.csv": (header, trip),
        "yellow_tripdata_2021-02.csv": (header.replace("RatecodeID", "other"), trip),
        "fhv_tripdata_2021-01.csv": (FHV, ROW, ROW),
        "taxi_zone_lookup.csv": ('"LocationID","Borough","Zone","service_zone"', '7,"Queens","Astoria, North","Boro Zone"'),
    }.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    for _ in range(2):
        loaded = load.load_delivered_files(spark, f"{tmp_path}/*_tripdata_*", f"{tmp_path}/taxi_zone_lookup.csv", "delivered_test")
        assert sorted((r["service"], r["yearmonth"]) for r in loaded.collect()) == [("fhv", 202101), ("fhv", 202101), ("yellow", 202101)]
    inputs = LoadedInputs(Layers(spark), raw_layer="delivered_test")
    valid = inputs.valid("yellow").first()
    assert (float(valid["tip_amount"]), float(valid["tolls_amount"]), valid["ratecodeid"]) == (3.25, 6.12, 2)
    assert [tuple(r) for r in inputs.zones.collect()] == [(7, "Queens", "Astoria, North", "Green Zone")]
