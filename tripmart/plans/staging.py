"""Staging: deduplicate, conform, tag and split the raw trips of one service.

The steps run in this order for every service: repeats are collapsed first
(so an invalid survivor can displace a clean twin), the survivor is renamed,
typed and decoded, then tagged with the rules it breaks, and finally split
into valid and quarantined rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    decode_payment_type,
    decode_rate_code,
    decode_trip_type,
    decode_vendor,
    relabel_service_zone,
    surrogate_key,
)
from ..operators.dedup import dedup_rows
from ..operators.validation import (
    for_hire_rules,
    keep_quarantined,
    keep_valid,
    metered_rules,
    tag_rules,
)
from ..services import DECIMAL, SERVICES, ServiceSpec


def _spec(service) -> ServiceSpec:
    return SERVICES[service] if isinstance(service, str) else service


def as_of_column(as_of_text: str) -> Column:
    """The run's reference time as a timestamp literal (UTC wall clock)."""
    return F.lit(as_of_text).cast("timestamp")


def stage_zones(zones: DataFrame) -> DataFrame:
    """Zone lookup with the outer-borough service zone relabelled."""
    return zones.select(
        "locationid", "borough", "zone", relabel_service_zone("service_zone").alias("service_zone")
    )


def dedup_trips(raw: DataFrame, service) -> DataFrame:
    """One raw row per (pickup, dropoff, pickup id, dropoff id), NULLs equal.

    The survivor has the smallest file month, then the smallest remaining
    columns in delivered order, NULLs last.
    """
    spec = _spec(service)
    return dedup_rows(raw, spec.key_columns, spec.tiebreak_columns)


def conform_trips(deduped: DataFrame, service, keep: Sequence[str] = ()) -> DataFrame:
    """Rename, type and decode the survivors and add the stable ``tripid``; columns in ``keep`` stay as they are."""
    spec = _spec(service)
    pickup, dropoff = F.col(spec.pickup), F.col(spec.dropoff)
    pu, do = F.col(spec.pickup_location), F.col(spec.dropoff_location)
    tripid = surrogate_key(pickup, dropoff, pu, do, F.lit(spec.name)).alias("tripid")
    base = [
        tripid,
        pu.try_cast("long").alias("pickup_locationid"),
        do.try_cast("long").alias("dropoff_locationid"),
        pickup.cast("timestamp").alias("pickup_datetime"),
        dropoff.cast("timestamp").alias("dropoff_datetime"),
        F.col("yearmonth").cast("long").alias("yearmonth"),
    ]
    if not spec.metered:
        return deduped.select(*base, *[F.col(src).alias(dst) for dst, src in spec.carried], *keep)

    def money(name):
        return F.col(name).cast(DECIMAL).alias(name)

    payment = F.coalesce(F.col("payment_type").try_cast("long"), F.lit(0).cast("long"))
    cols = [
        tripid,
        F.col("VendorID").try_cast("long").alias("vendorid"),
        F.col("RatecodeID").try_cast("long").alias("ratecodeid"),
        *base[1:],
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").try_cast("long").alias("passenger_count"),
        money("trip_distance"),
    ]
    if spec.name == "green":
        cols += [
            F.col("trip_type").try_cast("long").alias("trip_type"),
            decode_trip_type(F.col("trip_type")).alias("trip_type_description"),
        ]
    cols += [money("fare_amount"), money("extra"), money("mta_tax"), money("tip_amount"), money("tolls_amount")]
    if spec.name == "green":
        cols.append(money("ehail_fee"))
    cols += [
        money("improvement_surcharge"),
        money("total_amount"),
        money("congestion_surcharge"),
        payment.alias("payment_type"),
        decode_payment_type(payment).alias("payment_type_description"),
        decode_rate_code(F.col("RatecodeID")).alias("final_rate_code_description"),
        decode_vendor(F.col("VendorID")).alias("lpep_provider"),
    ]
    return deduped.select(*cols, *keep)


def stage_trips(raw: DataFrame, service) -> DataFrame:
    """Raw rows of one service to its staged rows (dedup, then conform)."""
    return conform_trips(dedup_trips(raw, service), service)


def rules_for(service, as_of_text: str):
    spec = _spec(service)
    as_of = as_of_column(as_of_text)
    return metered_rules(as_of) if spec.metered else for_hire_rules(as_of)


def tag_trips(staged: DataFrame, service, as_of_text: str) -> DataFrame:
    """Staged rows plus ``quality_warn``, ``quality_drop`` and ``fixes_applied``."""
    warn, drop = rules_for(service, as_of_text)
    return tag_rules(staged, warn, drop)


def valid_trips(tagged: DataFrame) -> DataFrame:
    return keep_valid(tagged)


def quarantined_trips(tagged: DataFrame) -> DataFrame:
    return keep_quarantined(tagged)


def valid_from_raw(raw: DataFrame, service, as_of_text: str) -> DataFrame:
    """Valid staged rows straight from raw rows, without storing anything."""
    return keep_valid(tag_trips(stage_trips(raw, service), service, as_of_text))
