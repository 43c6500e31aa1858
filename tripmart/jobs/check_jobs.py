"""Data-check jobs over the warehouse tables as built for the same inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import DataCheckFailure
from ..plans import quality
from ..plans.context import TripInputs
from ..sources.layers import REPORTING, Layers

log = logging.getLogger(__name__)


def check_unique_keys(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Repeated non-NULL values of the declared dimension and fact keys."""
    return quality.unique_keys(TripInputs(spark, data_dir, as_of).store_marts())


def check_not_null_keys(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """NULLs in the declared dimension and fact keys."""
    return quality.not_null_keys(TripInputs(spark, data_dir, as_of).store_marts())


def check_fact_relationships(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fact rows whose foreign key has no dimension row (severity warn)."""
    return quality.fact_relationships(TripInputs(spark, data_dir, as_of).store_marts())


def check_raw_expectations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Not-NULL and range expectations on valid metered trips."""
    return quality.raw_expectations(TripInputs(spark, data_dir, as_of))


def check_raw_row_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The raw green and yellow tables must not be empty."""
    return quality.raw_row_counts(TripInputs(spark, data_dir, as_of))


def run_check_suite(inputs: TripInputs, layers: Layers) -> DataFrame:
    """Run every check, store the results, then raise on an error-level failure."""
    results = layers.publish_table(quality.suite(inputs), REPORTING, "data_check_results")
    failed = results.where(F.col("status") == "error").collect()
    for r in results.where(F.col("status") != "pass").collect():
        log.warning("data check %s on %s.%s: %s failures (%s)", r.check_name, r.table_name, r.column_name, r.failures, r.status)
    if failed:
        names = ", ".join(f"{r.check_name}:{r.table_name}.{r.column_name}" for r in failed)
        raise DataCheckFailure(f"{len(failed)} error-level data checks failed: {names}")
    return results


def data_check_suite(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All data checks as one suite; results are stored, then errors stop the run."""
    return run_check_suite(TripInputs(spark, data_dir, as_of).store_marts(), Layers(spark))


def check_report_tables(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """NULLs, repeated keys and missing trips of the three reports."""
    return quality.report_tables(TripInputs(spark, data_dir, as_of))
