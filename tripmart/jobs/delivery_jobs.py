"""Jobs over delivered for-hire files (``trip_deliveries`` and ``delivered_for_hire_trips``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import redeliveries
from ..session import ensure_utc
from ..sources.deliveries import trips_in_force
from ..sources.raw import read_table


def delivered(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The deliveries and their trips."""
    ensure_utc(spark)
    return read_table(spark, data_dir, "trip_deliveries"), read_table(spark, data_dir, "delivered_for_hire_trips")


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each delivery kept, added, removed and repeated, against the file's delivery before it."""
    return redeliveries.redelivery_changes(*delivered(spark, data_dir))


def base_affiliation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affiliated bases and licences that for-hire bases start or stop using between file months."""
    return redeliveries.base_affiliation_changes(trips_in_force(*delivered(spark, data_dir)))


def fill_missing_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHV trips in force, with the affiliated base that their dispatching base last used where it is missing."""
    return redeliveries.fill_missing_affiliations(trips_in_force(*delivered(spark, data_dir)))


def base_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of FHV bases joined by affiliation, with their bases and trips, per file month."""
    return redeliveries.base_groups(trips_in_force(*delivered(spark, data_dir)))
