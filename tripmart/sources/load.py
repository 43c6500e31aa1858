"""Load typed trip rows into the raw tables, partitioned by pickup day.

Rows come from stored raw tables or from delivered files; the zone lookup of
a delivery becomes a table beside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..services import SERVICE_ORDER, SERVICES
from ..session import ensure_utc, new_run_id, warehouse_root
from .ingest import TRIP_COLUMNS, ingest_trip_files, ingest_zone_file, landed_name
from .layers import Layers
from .raw import read_raw_trips

RAW_LAYER = "base"
ZONE_TABLE = "taxi_zone_lookup"

# Column descriptions stored with the raw tables.
DESCRIPTIONS = {
    "vendorid": "Provider that sent the record (1, 2 documented)",
    "tpep_pickup_datetime": "Meter engaged, local wall clock",
    "tpep_dropoff_datetime": "Meter disengaged, local wall clock",
    "lpep_pickup_datetime": "Meter engaged, local wall clock",
    "lpep_dropoff_datetime": "Meter disengaged, local wall clock",
    "pickup_datetime": "Pickup time, local wall clock",
    "dropoff_datetime": "Dropoff time, local wall clock",
    "passenger_count": "Passengers reported by the driver",
    "trip_distance": "Trip distance in miles",
    "ratecodeid": "Final rate code (1-6)",
    "store_and_fwd_flag": "Y when the record was held before sending, else N",
    "pulocationid": "Pickup taxi zone id",
    "dolocationid": "Dropoff taxi zone id",
    "payment_type": "How the passenger paid (1-6)",
    "fare_amount": "Time-and-distance fare",
    "extra": "Extras and surcharges",
    "mta_tax": "MTA tax",
    "tip_amount": "Tip (card tips only)",
    "tolls_amount": "Tolls paid",
    "ehail_fee": "E-hail fee",
    "improvement_surcharge": "Improvement surcharge",
    "total_amount": "Total charged, cash tips excluded",
    "congestion_surcharge": "Congestion surcharge",
    "trip_type": "1 street-hail, 2 dispatch",
    "dispatching_base_num": "Base that dispatched the trip",
    "affiliated_base_number": "Base the vehicle is affiliated with",
    "hvfhs_license_num": "High-volume licence number",
    "sr_flag": "1 for a shared ride, else NULL",
    "yearmonth": "Year*100+month of the delivering file",
    "pickup_date": "Calendar date of the pickup time",
}


def load_day_partitioned(layers: Layers, rows: DataFrame, service: str, layer: str = RAW_LAYER) -> DataFrame:
    """Make ``rows`` the contents of the raw table of ``service``, one partition per pickup day.

    They are written to a new folder, and the table then switches to it: a
    load that fails leaves the table as it was, and two loads at once don't
    meet. A busy day is split over several tasks; trips without a pickup time
    go to the NULL partition. Every column carries its description.
    """
    spec = SERVICES[service]
    with_day = rows.select(*[F.col(f.name) for f in spec.raw_schema], F.to_date(F.col(spec.pickup)).alias("pickup_date"))
    return layers.publish_table(with_day, layer, spec.raw_table, ["pickup_date"], DESCRIPTIONS)


def load_raw_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the four raw tables from landed rows; rows per service and pickup day."""
    layers = Layers(spark)
    out = None
    for s in SERVICE_ORDER:
        table = load_day_partitioned(layers, read_raw_trips(spark, data_dir, s), s)
        counts = table.groupBy("pickup_date").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        one = counts.select(F.lit(s).alias("service"), "pickup_date", "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def load_delivered_files(
    spark: SparkSession, trip_files: str | Sequence[str], zone_file: str, layer: str = RAW_LAYER
) -> DataFrame:
    """Fill the four raw trip tables and the zone lookup from delivered CSV files, replacing what they held.

    The files are landed as typed Parquet first, in a new folder under the
    warehouse root.  A file that lacks a column of its service is logged and
    left out.  Returns ``loaded_trips``.
    """
    ensure_utc(spark)
    layers = Layers(spark)
    landing = f"{warehouse_root(spark)}/landing/{new_run_id()}"
    landed = ingest_trip_files(spark, trip_files, f"{landing}/trips")
    for s in SERVICE_ORDER:
        spec = SERVICES[s]
        rows = landed.where(F.col("service") == s)
        load_day_partitioned(layers, rows.select(*[F.col(landed_name(spec, f.name)).alias(f.name) for f in spec.raw_schema]), s, layer)
    layers.publish_table(ingest_zone_file(spark, zone_file, f"{landing}/zones"), layer, ZONE_TABLE)
    return loaded_trips(layers, layer)


def loaded_trips(layers: Layers, layer: str = RAW_LAYER) -> DataFrame:
    """The four raw tables stacked, with the column names of landed files; NULL where a service lacks a column."""
    out = None
    for s in SERVICE_ORDER:
        spec = SERVICES[s]
        delivered = {landed_name(spec, f.name): f.name for f in spec.raw_schema}
        one = layers.read(layer, spec.raw_table).select(
            F.lit(s).alias("service"),
            "yearmonth",
            *[F.col(delivered[c]).alias(c) if c in delivered else F.lit(None).cast(typ).alias(c) for c, (typ, _) in TRIP_COLUMNS.items()],
        )
        out = one if out is None else out.unionByName(one)
    return out
