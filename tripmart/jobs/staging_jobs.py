"""Staging jobs: zones and the four services from raw rows to valid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.context import TripInputs
from ..services import SERVICE_ORDER
from ..sources.layers import STAGING, WAREHOUSE, Layers


class StagingMismatch(RuntimeError):
    """Valid plus quarantined rows differ from the staged rows."""


def stage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup with ``Boro`` relabelled ``Green``, published as a staging view."""
    inputs = TripInputs(spark, data_dir)
    return Layers(spark).publish_view(inputs.zones, STAGING, "stage_zones")


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged zones written as the warehouse zone dimension."""
    inputs = TripInputs(spark, data_dir)
    return Layers(spark).publish_table(inputs.dim_zones(), WAREHOUSE, "dim_zones")


def _stage(service: str):
    def job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
        layers = Layers(spark)
        inputs = TripInputs(spark, data_dir, as_of, layers=layers)
        inputs.tagged(service)
        return layers.publish_view(inputs.staged(service), STAGING, f"stage_{service}_trips", source=f"tag_{service}_trips")

    job.__name__ = f"stage_{service}_trips"
    job.__doc__ = f"Deduplicated, conformed {service} trips with a stable trip id, as a staging view of the tagged trips."
    return job


def _tag(service: str):
    def job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
        inputs = TripInputs(spark, data_dir, as_of, layers=Layers(spark))
        return inputs.tagged(service)

    job.__name__ = f"tag_{service}_trips"
    job.__doc__ = f"Staged {service} trips tagged with the rules they break, stored once in staging."
    return job


def store_valid(inputs: TripInputs, service: str, layers: Layers, layer: str = STAGING) -> DataFrame:
    """Store the valid trips of one service by file month, as the tagged table that they are read from."""
    valid = inputs.valid(service)
    return layers.publish_table(valid, layer, f"valid_{service}_trips", ["yearmonth"], grouped=True).select(*valid.columns)


def split_service(inputs: TripInputs, service: str, layers: Layers):
    """Store the valid and quarantine tables of one service and check the split.

    The tagged table is stored once (``inputs`` has ``layers``); both splits
    read it.  Raises ``StagingMismatch`` if valid + quarantined != staged.
    """
    tagged = inputs.tagged(service)
    valid = store_valid(inputs, service, layers)
    bad = layers.publish_table(inputs.quarantined(service), STAGING, f"quarantine_{service}_trips")
    staged_rows, valid_rows, bad_rows = tagged.count(), valid.count(), bad.count()
    if valid_rows + bad_rows != staged_rows:
        raise StagingMismatch(f"{service}: valid {valid_rows} + quarantined {bad_rows} != staged {staged_rows}")
    return valid, bad, (staged_rows, valid_rows, bad_rows)


def _valid(service: str):
    def job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
        layers = Layers(spark)
        inputs = TripInputs(spark, data_dir, as_of, layers=layers)
        valid, _, _ = split_service(inputs, service, layers)
        return valid

    job.__name__ = f"valid_{service}_trips"
    job.__doc__ = f"The {service} staging job: store tagged, valid and quarantine tables; return valid rows."
    return job


def _quarantine(service: str):
    def job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
        layers = Layers(spark)
        inputs = TripInputs(spark, data_dir, as_of, layers=layers)
        return layers.publish_table(inputs.quarantined(service), STAGING, f"quarantine_{service}_trips")

    job.__name__ = f"quarantine_{service}_trips"
    job.__doc__ = f"Staged {service} trips breaking at least one rule, arrays kept, stored in staging."
    return job


stage_yellow_trips = _stage("yellow")
stage_green_trips = _stage("green")
stage_fhv_trips = _stage("fhv")
stage_fhvhv_trips = _stage("fhvhv")
tag_yellow_trips = _tag("yellow")
tag_green_trips = _tag("green")
tag_fhv_trips = _tag("fhv")
tag_fhvhv_trips = _tag("fhvhv")
valid_yellow_trips = _valid("yellow")
valid_green_trips = _valid("green")
valid_fhv_trips = _valid("fhv")
valid_fhvhv_trips = _valid("fhvhv")
quarantine_yellow_trips = _quarantine("yellow")
quarantine_green_trips = _quarantine("green")
quarantine_fhv_trips = _quarantine("fhv")
quarantine_fhvhv_trips = _quarantine("fhvhv")


def run_staging_layer(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All four services raw -> tagged -> valid/quarantine, with control totals."""
    layers = Layers(spark)
    inputs = TripInputs(spark, data_dir, as_of, layers=layers)
    layers.publish_view(inputs.zones, STAGING, "stage_zones")
    rows = []
    for service in SERVICE_ORDER:
        _, _, (staged_rows, valid_rows, bad_rows) = split_service(inputs, service, layers)
        rows.append((service, inputs.raw(service).count(), staged_rows, valid_rows, bad_rows))
    return spark.createDataFrame(
        rows, "service string, raw_rows bigint, staged_rows bigint, valid_rows bigint, invalid_rows bigint"
    )
