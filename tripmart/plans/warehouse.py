"""Star schema: dimensions and facts built from valid staged trips.

Facts compute their foreign keys from their own columns (epoch seconds and
hashed code tuples), so building them needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar_parts, epoch_key, surrogate_key
from ..services import DECIMAL, INDUSTRIES, SERVICES

# Trip type given to yellow rows, which carry none.
YELLOW_TRIP_TYPE = 9999
# Stand-in for the attribute a for-hire service does not have.
MISSING_ATTRIBUTE = "NA"

METERED_MEASURES = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)


def trip_status_key(service: str):
    """Green rows hash five codes; yellow rows four (no trip type)."""
    if service == "green":
        return surrogate_key("payment_type", "trip_type", "vendorid", "store_and_fwd_flag", "ratecodeid")
    return surrogate_key("payment_type", "vendorid", "store_and_fwd_flag", "ratecodeid")


def base_key(service: str):
    """Dispatching base, affiliated base (FHV) or licence (FHVHV), shared-ride flag."""
    second = "affiliated_base_number" if service == "fhv" else "hvfhs_license_num"
    return surrogate_key("dispatching_base_num", second, "sr_flag")


def dim_zones(staged_zones: DataFrame) -> DataFrame:
    return staged_zones.select("locationid", "borough", "zone", "service_zone")


def dim_industry_type(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(INDUSTRIES), "industry_type_id bigint, industry_type string")


def dim_datetime(valid: dict[str, DataFrame]) -> DataFrame:
    """Every distinct pickup or dropoff second of a valid trip.

    Grows with the facts (one row per observed second), so it is built with
    a shuffled distinct and never broadcast. Each partition is in order of
    time, so that stored files pack well.
    """
    stamps = None
    for df in valid.values():
        one = df.select(F.explode(F.array("pickup_datetime", "dropoff_datetime")).alias("datestamptime"))
        stamps = one if stamps is None else stamps.unionByName(one)
    stamps = stamps.where(F.col("datestamptime").isNotNull()).distinct()
    parts = calendar_parts("datestamptime")
    return stamps.select(
        epoch_key("datestamptime").alias("datetime_id"),
        "datestamptime",
        *[parts[k].alias(k) for k in ("year", "month", "day", "hour", "minute", "weekday")],
    ).sortWithinPartitions("datetime_id")


def dim_trip_status(valid_green: DataFrame, valid_yellow: DataFrame) -> DataFrame:
    """Distinct code combinations of valid metered trips, with labels and key."""
    cols = [
        "payment_type",
        "trip_type",
        "vendorid",
        "store_and_fwd_flag",
        "ratecodeid",
        "payment_type_description",
        "final_rate_code_description",
        "lpep_provider",
    ]
    green = valid_green.select(*cols).distinct().withColumn("trip_status_id", trip_status_key("green"))
    yellow = (
        valid_yellow.withColumn("trip_type", F.lit(YELLOW_TRIP_TYPE).cast("long"))
        .select(*cols)
        .distinct()
        .withColumn("trip_status_id", trip_status_key("yellow"))
    )
    return green.unionByName(yellow).select("trip_status_id", *cols)


def dim_base_num_sr(valid_fhv: DataFrame, valid_fhvhv: DataFrame) -> DataFrame:
    """Distinct base tuples of valid for-hire trips; the key has no service tag."""
    cols = ["dispatching_base_num", "affiliated_base_number", "hvfhs_license_num", "sr_flag"]
    fhv = valid_fhv.withColumn("hvfhs_license_num", F.lit(MISSING_ATTRIBUTE)).select(*cols).distinct()
    fhv = fhv.withColumn("base_num_sr_id", base_key("fhv"))
    fhvhv = valid_fhvhv.withColumn("affiliated_base_number", F.lit(MISSING_ATTRIBUTE)).select(*cols).distinct()
    fhvhv = fhvhv.withColumn("base_num_sr_id", base_key("fhvhv"))
    return fhv.unionByName(fhvhv).distinct().select("base_num_sr_id", *cols)


def _fact_head(df: DataFrame) -> list:
    return [
        "tripid",
        "pickup_locationid",
        "dropoff_locationid",
        epoch_key("pickup_datetime").alias("pickup_datetime_id"),
        epoch_key("dropoff_datetime").alias("dropoff_datetime_id"),
        "yearmonth",
    ]


def fact_metered_trips(valid_yellow: DataFrame, valid_green: DataFrame) -> DataFrame:
    """One row per valid yellow (0) or green (1) trip with keys and measures."""
    out = None
    for service, df in (("yellow", valid_yellow), ("green", valid_green)):
        if service == "yellow":
            df = df.withColumn("ehail_fee", F.lit(None).cast(DECIMAL))
        one = df.select(
            *_fact_head(df),
            trip_status_key(service).alias("trip_status_id"),
            F.lit(SERVICES[service].industry_type_id).cast("long").alias("industry_type_id"),
            *METERED_MEASURES,
            F.lit(1).cast("long").alias("trip_count"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def fact_for_hire_trips(valid_fhv: DataFrame, valid_fhvhv: DataFrame) -> DataFrame:
    """One row per valid FHV (2) or FHVHV (3) trip with keys."""
    out = None
    for service, df in (("fhv", valid_fhv), ("fhvhv", valid_fhvhv)):
        one = df.select(
            *_fact_head(df),
            base_key(service).alias("base_num_sr_id"),
            F.lit(SERVICES[service].industry_type_id).cast("long").alias("industry_type_id"),
            F.lit(1).cast("long").alias("trip_count"),
        )
        out = one if out is None else out.unionByName(one)
    return out
