"""Report jobs: the three trip reports written to the ``rpt`` layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import refresh
from ..plans import reports
from ..plans.context import TripInputs
from ..session import checkpoint_dir
from ..sources.layers import REPORTING, Layers

# Months the monthly zone-pair report replaces on each load.
REPLACED_RANGE = (202101, 202112)


def build_monthly_trips_by_industry(inputs: TripInputs, baseline_year=2019, current_year=2021) -> DataFrame:
    return reports.monthly_trips_by_industry(
        inputs.trips(), inputs.zones, inputs.dim_industry_type(), baseline_year, current_year
    )


def monthly_trips_by_industry(
    spark: SparkSession, data_dir: str, as_of=None, baseline_year: int = 2019, current_year: int = 2021
) -> DataFrame:
    """Current-year monthly trips per service against the baseline year; replaces the stored report."""
    inputs = TripInputs(spark, data_dir, as_of)
    report = build_monthly_trips_by_industry(inputs, baseline_year, current_year)
    stored = refresh.truncate_reload(Layers(spark), report, REPORTING, "monthly_trips_by_industry", ["yearmonth"])
    return stored.select(*report.columns)


def monthly_trips_by_zone_pair(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly trips per service and zone-label pair; months 202101-202112 replaced, others kept."""
    inputs = TripInputs(spark, data_dir, as_of)
    checkpoint_dir(spark)
    report = reports.monthly_trips_by_zone_pair(inputs.trips(), inputs.zones).checkpoint()
    refresh.replace_range(
        Layers(spark), report, REPORTING, "monthly_trips_by_zone_pair", "yearmonth", *REPLACED_RANGE
    )
    return report


def yearly_trips_by_zone_pair(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yearly trips per service and zone id pair with labels; the stored report is emptied and reloaded."""
    inputs = TripInputs(spark, data_dir, as_of)
    report = reports.yearly_trips_by_zone_pair(inputs.trips(), inputs.zones)
    return refresh.truncate_reload(Layers(spark), report, REPORTING, "yearly_trips_by_zone_pair")


# Key of the monthly industry report, used when merging a fresh report in.
INDUSTRY_REPORT_KEY = ("yearmonth", "industry_type")


def upsert_monthly_industry_report(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    baseline_year: int = 2019,
    current_year: int = 2021,
    name: str = "monthly_trips_by_industry",
) -> DataFrame:
    """Merge the report of ``current_year`` into the stored monthly industry report.

    Stored rows whose (yearmonth, industry_type) the fresh report also has are
    replaced, all others kept; only the touched month partitions are rewritten.
    """
    inputs = TripInputs(spark, data_dir, as_of)
    fresh = build_monthly_trips_by_industry(inputs, baseline_year, current_year)
    return merge_monthly_industry_report(Layers(spark), fresh, name)


def merge_monthly_industry_report(layers: Layers, fresh: DataFrame, name: str = "monthly_trips_by_industry"):
    merged = refresh.merge_by_key(layers, fresh, REPORTING, name, list(INDUSTRY_REPORT_KEY), "yearmonth")
    return merged.select(*fresh.columns)


def replace_zone_pair_months(
    layers: Layers, fresh: DataFrame, lo: int = REPLACED_RANGE[0], hi: int = REPLACED_RANGE[1],
    name: str = "monthly_trips_by_zone_pair",
) -> DataFrame:
    """Delete the stored months ``lo``..``hi`` of the monthly zone-pair report, then load ``fresh``."""
    stored = refresh.replace_range(layers, fresh, REPORTING, name, "yearmonth", lo, hi)
    return stored.select(*fresh.columns)


def reload_yearly_zone_pairs(layers: Layers, fresh: DataFrame, name: str = "yearly_trips_by_zone_pair") -> DataFrame:
    """Empty the stored yearly zone-pair report and load ``fresh`` in its place."""
    return refresh.truncate_reload(layers, fresh, REPORTING, name).select(*fresh.columns)
