"""Warehouse jobs: dimensions and facts, written to the ``dwh`` layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.context import TripInputs
from ..sources.layers import WAREHOUSE, Layers


def dim_datetime(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct observed seconds of valid trips with calendar parts."""
    inputs = TripInputs(spark, data_dir, as_of)
    return Layers(spark).publish_table(inputs.dim_datetime(), WAREHOUSE, "dim_datetime")


def dim_trip_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct code combinations of valid metered trips with labels and hashed key."""
    inputs = TripInputs(spark, data_dir, as_of)
    return Layers(spark).publish_table(inputs.dim_trip_status(), WAREHOUSE, "dim_trip_status")


def dim_base_num_sr(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct base tuples of valid for-hire trips with hashed key."""
    inputs = TripInputs(spark, data_dir, as_of)
    return Layers(spark).publish_table(inputs.dim_base_num_sr(), WAREHOUSE, "dim_base_num_sr")


def dim_industry_type(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The four services with their ids."""
    inputs = TripInputs(spark, data_dir, as_of)
    return Layers(spark).publish_table(inputs.dim_industry_type(), WAREHOUSE, "dim_industry_type")


def fact_metered_trips(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid yellow and green trips with keys and measures, partitioned by file month."""
    inputs = TripInputs(spark, data_dir, as_of)
    fact = inputs.fact_metered()
    return Layers(spark).publish_table(fact, WAREHOUSE, "fact_metered_trips", ["yearmonth"]).select(*fact.columns)


def fact_for_hire_trips(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Valid FHV and FHVHV trips with keys, partitioned by file month."""
    inputs = TripInputs(spark, data_dir, as_of)
    fact = inputs.fact_for_hire()
    return Layers(spark).publish_table(fact, WAREHOUSE, "fact_for_hire_trips", ["yearmonth"]).select(*fact.columns)
