"""Data checks on small made-up tables that break each of them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.jobs import check_jobs
from tripmart.operators import checks
from tripmart.plans import quality, reports
from tripmart.plans.context import TripInputs
from tripmart.sources.layers import Layers

RESULT = "table_name string, column_name string, check_name string, severity string, failures bigint, status string"


@pytest.fixture(scope="module")
def trips(spark):
    rows = [(1, 7, 5.0), (1, 8, -2.0), (1, None, None), (2, 99, 1.0), (3, 99, 0.0), (None, 7, 3.0), (None, 7, 3.0)]
    return spark.createDataFrame(rows, "tripid bigint, zone bigint, fare double")


def test_repeated_keys_are_counted_by_value_and_by_row(trips):
    assert tuple(checks.check_unique(trips, "t", "tripid").first()) == ("t", "tripid", 1, 3)


def test_missing_keys_are_counted(trips):
    assert tuple(checks.check_not_null(trips, "t", "tripid").first()) == ("t", "tripid", 2)


@pytest.mark.parametrize("small", [True, False])
def test_rows_without_a_parent_are_counted_and_missing_values_are_not(spark, trips, small):
    zones = spark.createDataFrame([(7,), (8,), (8,), (None,)], "locationid bigint")
    found = checks.check_relationship(trips, "t", "zone", zones, "zones", "locationid", small_parent=small).first()
    assert tuple(found) == ("t", "zone", "zones", 2, "warn")


def test_columns_with_one_growing_parent_are_grouped_once_and_not_joined(spark, trips):
    parent = spark.createDataFrame([(7,), (7,), (1,), (None,)], "id bigint")
    found = checks.check_shared_parent([(trips, "t", "zone"), (trips, "t", "tripid"), (trips.limit(0), "u", "zone")], parent, "p", "id")
    assert [tuple(r) for r in found.collect()] == [("t", "zone", "p", 3, "warn"), ("t", "tripid", "p", 2, "warn"), ("u", "zone", "p", 0, "warn")]
    plan = checks.check_relationship(trips, "t", "zone", parent, "p", "id", small_parent=False)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan


def test_facts_are_read_from_the_stored_valid_trips(spark, small_dir):
    inputs = TripInputs(spark, small_dir, "2022-01-01 00:00:00")
    planned = inputs.fact_for_hire()
    stored = inputs.store_marts().fact_for_hire()
    assert {f.split("/")[-2] for f in stored.inputFiles()} == {"valid_fhv", "valid_fhvhv"}
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, map(tuple, planned.collect())))


def test_expressions_fail_on_false_and_not_on_missing_values(trips):
    spec = [("fare", "not_null", None), ("fare", "expression", F.col("fare") >= 0)]
    assert [r["failing_rows"] for r in checks.check_expressions(trips, "t", spec).collect()] == [1, 1]


def test_suite_stops_on_an_error_and_reports_a_warning(spark, small_dir, monkeypatch):
    inputs, layers = TripInputs(spark, small_dir), Layers(spark)
    warning = ("fact", "zone", "relationships", "warn", 3, "warn")
    monkeypatch.setattr(quality, "suite", lambda _: spark.createDataFrame([warning], RESULT))
    assert [tuple(r) for r in check_jobs.run_check_suite(inputs, layers).collect()] == [warning]
    error = ("fact", "tripid", "unique", "error", 2, "error")
    monkeypatch.setattr(quality, "suite", lambda _: spark.createDataFrame([warning, error], RESULT))
    with pytest.raises(checks.DataCheckFailure, match="unique:fact.tripid"):
        check_jobs.run_check_suite(inputs, layers)


def test_relationships_of_stored_tables_equal_those_computed_from_raw_trips(spark, small_dir):
    as_of = "2022-01-01 00:00:00"
    stored = check_jobs.check_fact_relationships(spark, small_dir, as_of)
    assert not [f for f in stored.inputFiles() if "raw_" in f]
    planned = quality.fact_relationships(TripInputs(spark, small_dir, as_of))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, planned.collect()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_checks_count_rows_of_the_reports(spark, request, folder):
    inputs = TripInputs(spark, request.getfixturevalue(folder), "2024-01-01 00:00:00")
    trips, zones = inputs.trips().cache(), inputs.zones
    tables = {
        "monthly_trips_by_industry": (reports.monthly_trips_by_industry(trips, zones, inputs.dim_industry_type()), 2, trips.where("yearmonth div 100 = 2021")),
        "monthly_trips_by_zone_pair": (reports.monthly_trips_by_zone_pair(trips, zones), 10, trips),
        "yearly_trips_by_zone_pair": (reports.yearly_trips_by_zone_pair(trips, zones), 10, trips),
    }
    expected = {}
    for name, (report, key, due) in tables.items():
        rows = [tuple(row) for row in report.collect()]
        keys = Counter(row[:key] for row in rows)
        expected[name, "not_null"] = sum(None in row for row in rows)
        expected[name, "unique"] = sum(n for n in keys.values() if n > 1)
        expected[name, "complete"] = due.count() - sum(row[2 if key == 2 else -1] for row in rows)
    assert {tuple(row)[:2]: row[2] for row in quality.report_tables(inputs).collect()} == expected
