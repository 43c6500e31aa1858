"""Each job against its independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb
import pytest

from tripmart.jobs import analysis_jobs, check_jobs, report_jobs, staging_jobs, warehouse_jobs
from tripmart.jobs.pipeline_jobs import full_warehouse_build
from tripmart.plans import oracle

JOBS = {
    "stage_zones": staging_jobs.stage_zones,
    "dim_zones": staging_jobs.dim_zones,
    "monthly_trips_by_industry": report_jobs.monthly_trips_by_industry,
    "monthly_trips_by_zone_pair": report_jobs.monthly_trips_by_zone_pair,
    "yearly_trips_by_zone_pair": report_jobs.yearly_trips_by_zone_pair,
}
for _name in (
    "dedup_audit_by_month",
    "late_arrival_counts",
    "quarantine_rate_by_month",
    "rule_violation_counts",
    "unmatched_zone_ids",
    "monthly_fare_totals_by_industry",
    "hourly_pickup_profile",
    "borough_flow_matrix",
    "busiest_pickup_zones",
    "zone_pair_yoy_change",
    "trip_duration_stats_by_industry",
    "zone_label_collisions",
    "airport_trips_by_month",
    "payment_mix_by_month",
    "base_activity_by_month",
    "base_number_variants",
    "zone_pair_report_reconciliation",
    "approx_top_zone_pairs",
    "peak_trips_on_road",
    "profile_raw_columns",
    "fare_benchmarks",
):
    JOBS[_name] = getattr(analysis_jobs, _name)
JOBS["check_raw_row_counts"] = check_jobs.check_raw_row_counts
for _name in ("dim_datetime", "dim_trip_status", "dim_base_num_sr", "fact_metered_trips", "fact_for_hire_trips"):
    JOBS[_name] = getattr(warehouse_jobs, _name)
for _s in ("yellow", "green", "fhv", "fhvhv"):
    for _kind in ("stage", "tag", "valid", "quarantine"):
        _name = f"{_kind}_{_s}_trips"
        JOBS[_name] = getattr(staging_jobs, _name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def test_full_build_returns_the_industry_report(spark, small_dir):
    got = _rows(full_warehouse_build(spark, small_dir).collect())
    want = _rows(_duck(small_dir).sql(oracle.load("full_warehouse_build")).fetchall())
    assert got == want
    # A second run replaces every stored table and returns the same rows.
    assert _rows(full_warehouse_build(spark, small_dir).collect()) == got
