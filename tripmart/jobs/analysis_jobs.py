"""Analysis jobs: data-quality, revenue, activity and sketch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import analytics, flow_rank
from ..plans.context import TripInputs


def rule_violation_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Staged trips breaking each quality rule per service and file month."""
    return analytics.rule_violation_counts(TripInputs(spark, data_dir, as_of))


def dedup_audit_by_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw, surviving and removed rows per service and file month."""
    return analytics.dedup_audit_by_month(TripInputs(spark, data_dir, as_of))


def late_arrival_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Raw trips whose pickup month is before or after their file's month."""
    return analytics.late_arrival_counts(TripInputs(spark, data_dir, as_of))


def unmatched_zone_ids(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid trips with a NULL or unknown location id, per service, role and id."""
    return analytics.unmatched_zone_ids(TripInputs(spark, data_dir, as_of))


def zone_pair_report_reconciliation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yearly totals of the monthly and the yearly zone-pair reports side by side."""
    return analytics.zone_pair_report_reconciliation(TripInputs(spark, data_dir, as_of))


def quarantine_rate_by_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of staged trips quarantined per service and file month."""
    return analytics.quarantine_rate_by_month(TripInputs(spark, data_dir, as_of))


def base_number_variants(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Dispatching base numbers written several ways in the raw for-hire tables."""
    return analytics.base_number_variants(TripInputs(spark, data_dir, as_of))


def zone_label_collisions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Zone ids sharing all three labels."""
    return analytics.zone_label_collisions(TripInputs(spark, data_dir, as_of))


def monthly_fare_totals_by_industry(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly trips and exact money sums of valid metered trips per service."""
    return analytics.monthly_fare_totals_by_industry(TripInputs(spark, data_dir, as_of))


def hourly_pickup_profile(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid trips per service by pickup weekday and hour."""
    return analytics.hourly_pickup_profile(TripInputs(spark, data_dir, as_of))


def payment_mix_by_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid metered trips and totals per month, service and payment label."""
    return analytics.payment_mix_by_month(TripInputs(spark, data_dir, as_of))


def base_activity_by_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid for-hire trips per month, service and base, with the base's share."""
    return analytics.base_activity_by_month(TripInputs(spark, data_dir, as_of))


def busiest_pickup_zones(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Top ten pickup zones per month and service."""
    return analytics.busiest_pickup_zones(TripInputs(spark, data_dir, as_of))


def zone_pair_yoy_change(
    spark: SparkSession, data_dir: str, as_of=None, baseline_year: int = 2019, current_year: int = 2021
) -> DataFrame:
    """Valid trips per service and location pair, current year against baseline."""
    return analytics.zone_pair_yoy_change(TripInputs(spark, data_dir, as_of), baseline_year, current_year)


def borough_flow_matrix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid trips per month between pickup and dropoff boroughs."""
    return analytics.borough_flow_matrix(TripInputs(spark, data_dir, as_of))


def airport_trips_by_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid metered trips at the JFK and Newark rates per month and service."""
    return analytics.airport_trips_by_month(TripInputs(spark, data_dir, as_of))


def trip_duration_stats_by_industry(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Trip duration count, min, max and mean per month and service."""
    return analytics.trip_duration_stats_by_industry(TripInputs(spark, data_dir, as_of))


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Estimated distinct location pairs per month and service."""
    return analytics.approx_distinct_zone_pairs(TripInputs(spark, data_dir, as_of))


def approx_duration_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Estimated median and 95th-percentile duration per month and service."""
    return analytics.approx_duration_quantiles(TripInputs(spark, data_dir, as_of))


def approx_top_zone_pairs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The twenty heaviest location pairs per service."""
    return analytics.approx_top_zone_pairs(TripInputs(spark, data_dir, as_of))


def zone_flow_rank(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Stationary share of a damped random walk over the pickup-to-dropoff trip graph."""
    inputs = TripInputs(spark, data_dir, as_of)
    return flow_rank.zone_flow_rank(inputs.trips(), inputs.raw_zones)


def peak_trips_on_road(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Greatest number of valid trips under way at once, per service and day."""
    return analytics.peak_trips_on_road(TripInputs(spark, data_dir, as_of))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every raw column per service and file month."""
    return analytics.profile_raw_columns(TripInputs(spark, data_dir))


def fare_benchmarks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Usual fares per trip and per hour between every two zones."""
    return analytics.fare_benchmarks(TripInputs(spark, data_dir, as_of))
