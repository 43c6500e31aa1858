"""The warehouse's data checks, wired to its tables.

Key checks cover the declared keys of two dimensions and two facts;
relationship checks cover every foreign key of both facts (severity warn);
expectation checks cover valid metered trips; row-count checks cover the raw
metered tables.  ``check_suite`` runs them all and stops on an error.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import year_of
from ..operators import checks
from . import reports
from .context import TripInputs
from .staging import as_of_column

# Earliest timestamp a metered trip is expected to have.
EARLIEST_EXPECTED = "2000-01-01 00:00:00"


def _key_tables(inputs: TripInputs):
    return [
        ("dim_base_num_sr", "base_num_sr_id", inputs.dim_base_num_sr()),
        ("dim_datetime", "datetime_id", inputs.dim_datetime()),
        ("fact_metered_trips", "tripid", inputs.fact_metered()),
        ("fact_for_hire_trips", "tripid", inputs.fact_for_hire()),
    ]


def unique_keys(inputs: TripInputs) -> DataFrame:
    return checks.union_all([checks.check_unique(df, t, c) for t, c, df in _key_tables(inputs)])


def not_null_keys(inputs: TripInputs) -> DataFrame:
    return checks.union_all([checks.check_not_null(df, t, c) for t, c, df in _key_tables(inputs)])


def fact_relationships(inputs: TripInputs) -> DataFrame:
    small = {
        "dim_zones": (inputs.dim_zones(), "locationid"),
        "dim_industry_type": (inputs.dim_industry_type(), "industry_type_id"),
        "dim_trip_status": (inputs.dim_trip_status(), "trip_status_id"),
        "dim_base_num_sr": (inputs.dim_base_num_sr(), "base_num_sr_id"),
    }
    plan = [
        ("pickup_locationid", "dim_zones"),
        ("dropoff_locationid", "dim_zones"),
        ("industry_type_id", "dim_industry_type"),
    ]
    prepared = {name: checks.parent_keys(pdf, field) for name, (pdf, field) in small.items()}
    out, times = [], []
    for table, fact, own in (
        ("fact_metered_trips", inputs.fact_metered(), ("trip_status_id", "dim_trip_status")),
        ("fact_for_hire_trips", inputs.fact_for_hire(), ("base_num_sr_id", "dim_base_num_sr")),
    ):
        times += [(fact, table, column) for column in ("pickup_datetime_id", "dropoff_datetime_id")]
        for column, parent in plan + [own]:
            pdf, field = small[parent]
            out.append(checks.check_relationship(fact, table, column, pdf, parent, field, keys=prepared[parent]))
    # The datetime dimension grows with the facts: all columns that refer to it are checked together.
    return checks.union_all([*out, checks.check_shared_parent(times, inputs.dim_datetime(), "dim_datetime", "datetime_id")])


def raw_expectations(inputs: TripInputs) -> DataFrame:
    as_of = as_of_column(inputs.as_of)
    lo = F.lit(EARLIEST_EXPECTED).cast("timestamp")
    frames = []
    for service in ("green", "yellow"):
        spec = [
            ("pickup_datetime", "not_null", None),
            ("dropoff_datetime", "not_null", None),
            ("fare_amount", "not_null", None),
            ("total_amount", "not_null", None),
            ("pickup_datetime", "expression", F.col("pickup_datetime").between(lo, as_of)),
            ("dropoff_datetime", "expression", F.col("dropoff_datetime").between(lo, as_of)),
            ("fare_amount", "expression", F.col("fare_amount") >= 0),
            ("total_amount", "expression", F.col("total_amount") >= 0),
            ("passenger_count", "expression", F.col("passenger_count") >= 0),
            ("trip_distance", "expression", F.col("trip_distance") >= 0),
        ]
        frames.append(checks.check_expressions(inputs.valid(service), f"valid_{service}_trips", spec))
    return checks.union_all(frames)


def raw_row_counts(inputs: TripInputs) -> DataFrame:
    return checks.union_all(
        [checks.check_row_count(inputs.raw(s), f"raw_{s}_trips") for s in ("green", "yellow")]
    )


def _status(failures, severity):
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def suite(inputs: TripInputs) -> DataFrame:
    """Every check as ``(table, column, check, severity, failures, status)``."""
    parts = [
        unique_keys(inputs).select(
            "table_name", "column_name", F.lit("unique").alias("check_name"), F.lit("error").alias("severity"),
            F.col("failing_rows").alias("failures"),
        ),
        not_null_keys(inputs).select(
            "table_name", "column_name", F.lit("not_null").alias("check_name"), F.lit("error").alias("severity"),
            F.col("null_rows").alias("failures"),
        ),
        fact_relationships(inputs).select(
            "table_name", "column_name", F.lit("relationships").alias("check_name"), "severity",
            F.col("orphan_rows").alias("failures"),
        ),
        raw_expectations(inputs).select(
            "table_name", "column_name", "check_name", F.lit("error").alias("severity"),
            F.col("failing_rows").alias("failures"),
        ),
        raw_row_counts(inputs).select(
            "table_name", F.lit(None).cast("string").alias("column_name"), F.lit("row_count").alias("check_name"),
            F.lit("error").alias("severity"),
            F.when(F.col("row_count") > 0, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("failures"),
        ),
    ]
    out = checks.union_all(parts)
    return out.withColumn("status", _status(F.col("failures"), F.col("severity")))


def report_tables(inputs: TripInputs, baseline_year: int = 2019, current_year: int = 2021) -> DataFrame:
    """Rows with a NULL, rows that share their key, and valid trips left out, for each of the three reports.

    A report is read once: its rows are grouped by key, and all three numbers
    follow from the groups.
    """
    trips, zones = inputs.trips(), inputs.zones
    by_industry = reports.monthly_trips_by_industry(trips, zones, inputs.dim_industry_type(), baseline_year, current_year)
    tables = {
        "monthly_trips_by_industry": (by_industry, ["yearmonth", "industry_type"], "trip_count", year_of("yearmonth") == current_year),
        "monthly_trips_by_zone_pair": (reports.monthly_trips_by_zone_pair(trips, zones), None, "trip_cnt", F.lit(True)),
        "yearly_trips_by_zone_pair": (reports.yearly_trips_by_zone_pair(trips, zones), None, "trip_cnt", F.lit(True)),
    }
    # Trips that belong in a report count up, those that it counts down; nothing has to be joined.
    found = [trips.agg(*[F.sum(F.when(due, F.col("trip_count"))).alias(name) for name, (*_, due) in tables.items()]).select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit("complete").alias("check_name"), F.col(name).alias("failures")) for name in tables])).alias("f")
    ).select("f.*")]
    for name, (report, key, counted, _) in tables.items():
        incomplete = reduce(or_, (F.col(c).isNull() for c in report.columns)).cast("long")
        keys = report.groupBy(*(key or [c for c in report.columns if c != counted])).agg(
            F.count("*").alias("rows"), F.sum(incomplete).alias("nulls"), F.sum(counted).alias("trips")
        )
        totals = {"not_null": F.sum("nulls"), "unique": F.sum(F.when(F.col("rows") > 1, F.col("rows"))), "complete": -F.sum("trips")}
        listed = F.explode(F.array(*[F.struct(F.lit(check).alias("check_name"), F.col(check).alias("failures")) for check in totals])).alias("f")
        found.append(keys.agg(*[total.alias(check) for check, total in totals.items()]).select(F.lit(name).alias("table_name"), listed).select("table_name", "f.*"))
    return reduce(DataFrame.unionByName, found).groupBy("table_name", "check_name").agg(F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"))
