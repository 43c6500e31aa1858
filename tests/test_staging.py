"""Dedup, keys and quality rules on small hand-built rows, odd rows included."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tripmart.functions import surrogate_key
from tripmart.operators.validation import DROP, WARN
from tripmart.plans import staging
from tripmart.services import FHV_RAW, GREEN_RAW

AS_OF = "2024-01-01 00:00:00"


def _green_row(**overrides):
    row = {f.name: None for f in GREEN_RAW.fields}
    row.update(
        VendorID=2,
        lpep_pickup_datetime=datetime(2021, 3, 1, 8, 0, 0),
        lpep_dropoff_datetime=datetime(2021, 3, 1, 8, 20, 0),
        store_and_fwd_flag="N",
        RatecodeID=1,
        PULocationID=74,
        DOLocationID=75,
        passenger_count=1,
        trip_distance=2.5,
        fare_amount=10.0,
        extra=0.5,
        mta_tax=0.5,
        tip_amount=1.0,
        tolls_amount=0.0,
        improvement_surcharge=0.3,
        total_amount=12.3,
        payment_type=1,
        trip_type=1,
        congestion_surcharge=0.0,
        yearmonth=202103,
    )
    row.update(overrides)
    return tuple(row[f.name] for f in GREEN_RAW.fields)


def _green(spark, rows):
    return spark.createDataFrame(rows, GREEN_RAW)


def test_each_metered_rule_fires_alone(spark):
    cases = {
        "pickup_datetime_null": dict(lpep_pickup_datetime=None),
        "dropoff_datetime_null": dict(lpep_dropoff_datetime=None),
        "fare_amount_negative": dict(fare_amount=-1.0),
        "passenger_count_zero": dict(passenger_count=0),
        "trip_distance_negative": dict(trip_distance=-0.1),
        "total_amount_negative": dict(total_amount=-2.0),
        "pickup_datetime_invalid": dict(
            lpep_pickup_datetime=datetime(2050, 1, 1), lpep_dropoff_datetime=datetime(2050, 1, 2)
        ),
        "dropoff_datetime_invalid": dict(lpep_dropoff_datetime=datetime(2060, 1, 1)),
        "pickup_dropoff_invalid": dict(lpep_dropoff_datetime=datetime(2021, 3, 1, 7, 0, 0)),
        "fare_amount_null": dict(fare_amount=None),
        "total_amount_null": dict(total_amount=None),
    }
    for i, (rule, change) in enumerate(cases.items()):
        # Distinct pickup ids keep every case its own trip.
        row = _green_row(PULocationID=i + 1, **change)
        tagged = staging.tag_trips(staging.stage_trips(_green(spark, [row]), "green"), "green", AS_OF)
        r = tagged.select(WARN, DROP).first()
        names = list(r[WARN]) + list(r[DROP])
        # A future pickup needs a later (so also future) dropoff to be otherwise clean.
        expected = [rule, "dropoff_datetime_invalid"] if rule == "pickup_datetime_invalid" else [rule]
        assert names == expected, (rule, names)


def test_null_comparisons_do_not_fire_and_arrays_are_empty(spark):
    row = _green_row(passenger_count=None, trip_distance=None, payment_type=None)
    tagged = staging.tag_trips(staging.stage_trips(_green(spark, [row]), "green"), "green", AS_OF)
    r = tagged.first()
    assert list(r[WARN]) == [] and list(r[DROP]) == [] and list(r["fixes_applied"]) == []
    assert r["payment_type"] == 0 and r["payment_type_description"] == "EMPTY"
    assert staging.valid_trips(tagged).count() == 1


def test_dedup_keeps_earliest_file_then_smallest_values(spark):
    rows = [
        _green_row(yearmonth=202104, tip_amount=0.0),
        _green_row(yearmonth=202103, tip_amount=3.0, total_amount=14.3),
        _green_row(yearmonth=202103, tip_amount=1.0),
        _green_row(yearmonth=202103, tip_amount=1.0),
    ]
    staged = staging.stage_trips(_green(spark, rows), "green")
    assert staged.count() == 1
    r = staged.first()
    assert r["yearmonth"] == 202103 and float(r["tip_amount"]) == 1.0


def test_dedup_treats_null_keys_as_equal(spark):
    rows = [
        _green_row(PULocationID=None, lpep_dropoff_datetime=None),
        _green_row(PULocationID=None, lpep_dropoff_datetime=None, fare_amount=5.0),
    ]
    assert staging.stage_trips(_green(spark, rows), "green").count() == 1


def test_valid_plus_quarantine_is_staged(spark, odd_dir):
    from tripmart.sources.raw import read_raw_trips

    for service in ("yellow", "green", "fhv", "fhvhv"):
        tagged = staging.tag_trips(staging.stage_trips(read_raw_trips(spark, odd_dir, service), service), service, AS_OF)
        total = tagged.count()
        assert staging.valid_trips(tagged).count() + staging.quarantined_trips(tagged).count() == total


def test_dedup_is_idempotent_and_independent_of_partitioning(spark, odd_dir):
    from tripmart.sources.raw import read_raw_trips

    raw = read_raw_trips(spark, odd_dir, "fhvhv")
    once = staging.stage_trips(raw, "fhvhv")
    reshuffled = staging.stage_trips(raw.repartition(7), "fhvhv")
    assert sorted(once.collect()) == sorted(reshuffled.collect())
    # Deduplicating survivors again removes nothing.
    raw_again = once.select(
        F.col("dispatching_base_num"),
        F.col("hvfhs_license_num"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("pickup_locationid").alias("PULocationID"),
        F.col("dropoff_locationid").alias("DOLocationID"),
        F.col("sr_flag").alias("SR_Flag"),
        "yearmonth",
    )
    assert staging.dedup_trips(raw_again, "fhvhv").count() == once.count()


def test_trip_id_is_stable_null_safe_and_order_sensitive(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a bigint, b bigint")
    keys = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert len(set(keys)) == 2 and all(len(k) == 32 for k in keys)
    again = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert keys == again


def test_for_hire_location_rules(spark):
    row = {f.name: None for f in FHV_RAW.fields}
    row.update(
        dispatching_base_num=" b01031",
        pickup_datetime=datetime(2020, 5, 1, 9, 0),
        dropOff_datetime=datetime(2020, 5, 1, 9, 30),
        PUlocationID=-1,
        DOlocationID=None,
        yearmonth=202005,
    )
    df = spark.createDataFrame([tuple(row[f.name] for f in FHV_RAW.fields)], FHV_RAW)
    tagged = staging.tag_trips(staging.stage_trips(df, "fhv"), "fhv", AS_OF)
    r = tagged.first()
    assert list(r[WARN]) == ["pickup_locationid_negative"] and list(r[DROP]) == []
    # Text is carried unchanged.
    assert r["dispatching_base_num"] == " b01031"
