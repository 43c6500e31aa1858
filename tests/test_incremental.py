"""Refreshing facts month by month, in any order of delivery, against a full build."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.operators.refresh import stored_partitions
from tripmart.plans import incremental, staging
from tripmart.plans.context import TripInputs
from tripmart.services import SERVICE_ORDER, SERVICES
from tripmart.session import checkpoint_dir
from tripmart.sources.layers import Layers

AS_OF = "2022-06-01 00:00:00"


def keys(facts) -> list:
    return sorted((tuple(r) for r in incremental.fact_trip_keys(facts).collect()), key=repr)


def test_months_delivered_late_leave_what_a_full_build_gives(spark, small_dir):
    inputs = TripInputs(spark, small_dir, AS_OF)
    layers = Layers(spark)
    late = F.col("yearmonth").between(202003, 202008)
    for part in (~late, late, late):
        raw = {s: inputs.raw(s).where(part) for s in SERVICE_ORDER}
        facts = incremental.refresh_facts(layers, raw, AS_OF, "late_staging", "late_dwh")
    full = {"metered": inputs.fact_metered(), "for_hire": inputs.fact_for_hire()}
    assert keys(facts) == keys(full)


def test_copy_from_an_earlier_month_takes_the_place_of_the_stored_one(spark):
    # Made-up trips: "a" is stored from March only and comes again in the file of January.
    layers = Layers(spark)
    schema = "tripid string, yearmonth bigint"
    stored = layers.publish_table(spark.createDataFrame([("a", 202103), ("b", 202104), ("c", 202104)], schema), "late_test", "trips", ["yearmonth"])
    new = spark.createDataFrame([("a", 202101), ("b", 202105)], schema)
    months = [202101, 202105]
    fresh = incremental.first_deliveries(new, stored, months)
    assert [tuple(r) for r in fresh.collect()] == [("a", 202101)]
    withdrawn = incremental.displaced_trips(fresh, stored, months)
    assert [tuple(r) for r in withdrawn.collect()] == [("a", 202103)]
    incremental.withdraw_trips(layers, "late_test", "trips", withdrawn.checkpoint())
    assert sorted(tuple(r) for r in layers.read("late_test", "trips").collect()) == [("b", 202104), ("c", 202104)]
    assert stored_partitions(layers, "late_test", "trips", "yearmonth") == [202104]


def test_refresh_moves_raw_rows_and_stored_keys_only(spark, small_dir):
    """A delivery's rows are compared with stored trips and among themselves in one exchange, before they get their ids."""
    inputs = TripInputs(spark, small_dir, AS_OF)
    spec = SERVICES["fhvhv"]
    raw, months = inputs.raw("fhvhv"), [202107, 202108]
    checkpoint_dir(spark)
    new, stored = raw.where(F.col("yearmonth").isin(months)), staging.dedup_trips(raw.where("yearmonth < 202107"), spec)
    fresh = incremental.first_deliveries(new, stored.checkpoint(), months, spec.key_columns, spec.tiebreak_columns)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    expected = staging.dedup_trips(raw.where("yearmonth <= 202108"), spec).where(F.col("yearmonth").isin(months))
    assert fresh.count() == expected.count() > 0
    assert fresh.exceptAll(expected.select(*fresh.columns)).count() == 0


def test_refreshed_month_is_written_in_one_file_and_packed_like_the_others(spark, small_dir):
    inputs, layers = TripInputs(spark, small_dir, AS_OF), Layers(spark)
    for part in ("yearmonth < 202107", "yearmonth between 202107 and 202109"):
        incremental.refresh_facts(layers, {s: inputs.raw(s).where(part) for s in SERVICE_ORDER}, AS_OF, "packed_staging", "packed_dwh")
    files = layers.read("packed_staging", "tag_fhvhv_trips").where("yearmonth = 202108").inputFiles()
    assert len(files) == 1 and files[0].endswith(".zstd.parquet")
