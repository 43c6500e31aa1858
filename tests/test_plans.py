"""Physical plans: no Python evaluation, broadcast lookups, early group limits, pruned scans."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.plans import analytics, flow_rank, reports
from tripmart.plans.context import TripInputs
from tripmart.sources.layers import Layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_and_broadcast_the_zones(spark, small_dir):
    inputs = TripInputs(spark, small_dir)
    report = reports.monthly_trips_by_zone_pair(inputs.trips(), inputs.zones)
    plan = _plan(report)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_dedup_limits_each_group_before_the_shuffle(spark, small_dir):
    inputs = TripInputs(spark, small_dir)
    plan = inputs.staged("fhvhv")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_stored_facts_are_pruned_by_file_month(spark, small_dir):
    inputs = TripInputs(spark, small_dir)
    layers = Layers(spark)
    fact = layers.publish_table(inputs.fact_for_hire(), "dwh_test", "fact_for_hire_trips", ["yearmonth"])
    month = fact.where(F.col("yearmonth") == 202101)
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(yearmonth" in plan or "PartitionFilters: [(yearmonth" in plan


def test_flow_rank_matches_a_direct_solve(spark):
    # A made-up graph: zone 4 only receives trips (its share is spread evenly),
    # zone 5 has no trip at all, and zone 1 has a self-loop.
    trips = spark.createDataFrame(
        [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 1, 5), (1, 1, 1), (3, 4, 2), (9, 1, 4), (1, None, 2)],
        "pickup_locationid bigint, dropoff_locationid bigint, trip_count bigint",
    )
    nodes = spark.createDataFrame([(i,) for i in range(1, 6)], "locationid bigint")
    got = {r.locationid: r.rank for r in flow_rank.zone_flow_rank(trips, nodes).collect()}
    n, d = 5, 0.85
    w = np.zeros((n, n))
    for a, b, c in [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 1, 5), (1, 1, 1), (3, 4, 2)]:
        w[a - 1, b - 1] += c
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.maximum(out, 1)[:, None], 1.0 / n)
    g = d * p + (1 - d) / n
    a = g.T - np.eye(n)
    a[-1, :] = 1.0
    b = np.zeros(n)
    b[-1] = 1.0
    want = np.linalg.solve(a, b)
    assert abs(sum(got.values()) - 1.0) < 1e-12
    for i in range(1, n + 1):
        assert abs(got[i] - want[i - 1]) < 1e-10


def test_flow_rank_that_has_not_settled_is_an_error(spark):
    trips = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 1, 5)], "pickup_locationid bigint, dropoff_locationid bigint, trip_count bigint")
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "locationid bigint")
    with pytest.raises(ArithmeticError, match="after 2 steps"):
        flow_rank.zone_flow_rank(trips, nodes, max_steps=2, steps_per_check=2)


def test_column_profile_groups_each_column_by_itself(spark, small_dir):
    """Counting all columns in one grouping would copy every row once per column."""
    assert "Expand" not in _plan(analytics.profile_raw_columns(TripInputs(spark, small_dir)))
