"""Results kept up to date from the streaming changelog of each service.

Every result is an aggregation of signed changes (+1 admitted, -1 retracted),
so it reflects every batch landed so far, counts a late row of any age in
its own month or window, and never counts a repeat twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.validation import DROP, WARN
from ..services import SERVICE_ORDER, SERVICES
from .staging import CHANGE_COLUMNS, clean, conformed_changes, read_changes, read_quarantine, read_signed, still_live


def _changes(spark: SparkSession, root: str, services) -> list[tuple[str, DataFrame]]:
    out = []
    for s in services:
        df = read_changes(spark, root, s)
        if df is not None:
            out.append((s, df))
    return out


def _union(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def deduplicated_trips(spark: SparkSession, root: str, service: str) -> DataFrame:
    """The live staged rows of one service (tags and change columns removed)."""
    admitted = conformed_changes(read_signed(spark, root, service, 1), service)
    return still_live(admitted, root, service).drop(*CHANGE_COLUMNS)


def monthly_valid_counts(spark: SparkSession, root: str, services=SERVICE_ORDER) -> DataFrame:
    """Valid trips per file month and industry, summed from the signed changes."""
    frames = [
        clean(df).select("yearmonth", F.lit(SERVICES[s].industry_type_id).cast("long").alias("industry_type_id"), "sign")
        for s, df in _changes(spark, root, services)
    ]
    return (
        _union(frames)
        .groupBy("yearmonth", "industry_type_id")
        .agg(F.sum("sign").cast("long").alias("trip_count"))
        .where(F.col("trip_count") != 0)
    )


def windowed_pickups(spark: SparkSession, root: str, minutes: int = 15, services=SERVICE_ORDER) -> DataFrame:
    """Valid pickups per fixed event-time window (aligned to midnight), industry and zone."""
    frames = [
        clean(df)
        .where(F.col("pickup_locationid").isNotNull())
        .select(
            F.window("pickup_datetime", f"{minutes} minutes").start.alias("window_start"),
            F.lit(SERVICES[s].industry_type_id).cast("long").alias("industry_type_id"),
            "pickup_locationid",
            "sign",
        )
        for s, df in _changes(spark, root, services)
    ]
    return (
        _union(frames)
        .groupBy("window_start", "industry_type_id", "pickup_locationid")
        .agg(F.sum("sign").cast("long").alias("pickups"))
        .where(F.col("pickups") != 0)
    )


def quarantined_trips(spark: SparkSession, root: str, services=SERVICE_ORDER) -> DataFrame:
    """Live trips of every service that break at least one rule, with the rule names.

    Read from the quarantine sink, less any row a smaller copy later replaced.
    """
    frames = []
    for s in services:
        sink = read_quarantine(spark, root, s)
        if sink is None:
            continue
        rows = still_live(sink, root, s)
        frames.append(
            rows.select(
                F.lit(s).alias("service"),
                "pickup_datetime",
                "dropoff_datetime",
                "pickup_locationid",
                "dropoff_locationid",
                "yearmonth",
                WARN,
                DROP,
            )
        )
    return _union(frames)
