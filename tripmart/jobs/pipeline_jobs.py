"""Whole-layer entry points: staging, marts, publishing and the full build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import refresh
from ..plans import reports
from ..plans.context import LoadedInputs, TripInputs
from ..services import SERVICE_ORDER
from ..sources.layers import REPORTING, STAGING, WAREHOUSE, Layers, layer_name
from ..sources.load import load_delivered_files
from .check_jobs import run_check_suite
from .staging_jobs import split_service, store_valid


def _stage_all(inputs: TripInputs, layers: Layers) -> dict:
    """Store tagged, valid and quarantine tables of every service."""
    layers.publish_view(inputs.zones, STAGING, "stage_zones")
    counts = {}
    stored = {}
    for s in SERVICE_ORDER:
        valid, bad, n = split_service(inputs, s, layers)
        layers.publish_view(inputs.staged(s), STAGING, f"stage_{s}_trips", source=f"tag_{s}_trips")
        stored[s] = valid
        counts[s] = n
    return stored, counts


class StoredInputs(TripInputs):
    """Inputs whose valid trips are read back from stored staging tables."""

    def __init__(self, base: TripInputs, valid: dict):
        super().__init__(base.spark, base.data_dir, base.as_of)
        self.raw_zones = base.raw_zones
        self._memo.update({("valid", s): df for s, df in valid.items()})
        self._memo.update({k: v for k, v in base._memo.items() if k[0] in ("raw", "staged", "tagged")})


def _build_marts(inputs: TripInputs, layers: Layers, baseline_year: int, current_year: int) -> dict:
    """Dimensions and facts first (stored), then checks, then the three reports."""
    built = {
        "dim_datetime": layers.publish_table(inputs.dim_datetime(), WAREHOUSE, "dim_datetime"),
        "dim_trip_status": layers.publish_table(inputs.dim_trip_status(), WAREHOUSE, "dim_trip_status"),
        "dim_base_num_sr": layers.publish_table(inputs.dim_base_num_sr(), WAREHOUSE, "dim_base_num_sr"),
        "dim_industry_type": layers.publish_table(inputs.dim_industry_type(), WAREHOUSE, "dim_industry_type"),
        "dim_zones": layers.publish_table(inputs.dim_zones(), WAREHOUSE, "dim_zones"),
        "fact_metered_trips": layers.publish_table(
            inputs.fact_metered(), WAREHOUSE, "fact_metered_trips", ["yearmonth"], grouped=True
        ),
        "fact_for_hire_trips": layers.publish_table(
            inputs.fact_for_hire(), WAREHOUSE, "fact_for_hire_trips", ["yearmonth"], grouped=True
        ),
    }
    # Later steps read the stored tables, not their plans.
    for key, name in (
        ("dim_datetime", "dim_datetime"),
        ("dim_trip_status", "dim_trip_status"),
        ("dim_base_num_sr", "dim_base_num_sr"),
        ("dim_industry_type", "dim_industry_type"),
        ("fact_metered", "fact_metered_trips"),
        ("fact_for_hire", "fact_for_hire_trips"),
    ):
        inputs._memo[key] = built[name]
    run_check_suite(inputs, layers)
    trips, zones = inputs.trips(), inputs.zones
    industry = reports.monthly_trips_by_industry(
        trips, zones, built["dim_industry_type"], baseline_year, current_year
    )
    built["monthly_trips_by_industry"] = refresh.truncate_reload(
        layers, industry, REPORTING, "monthly_trips_by_industry", ["yearmonth"]
    ).select(*industry.columns)
    built["monthly_trips_by_zone_pair"] = refresh.truncate_reload(
        layers, reports.monthly_trips_by_zone_pair(trips, zones), REPORTING, "monthly_trips_by_zone_pair", ["yearmonth"]
    )
    built["yearly_trips_by_zone_pair"] = refresh.truncate_reload(
        layers, reports.yearly_trips_by_zone_pair(trips, zones), REPORTING, "yearly_trips_by_zone_pair"
    )
    return built


def run_marts_layer(
    spark: SparkSession, data_dir: str, as_of=None, baseline_year: int = 2019, current_year: int = 2021
) -> DataFrame:
    """Valid staging tables to dimensions, facts, checks and reports; row counts per table."""
    layers = Layers(spark)
    inputs = TripInputs(spark, data_dir, as_of, layers=layers)
    valid, _ = _stage_all(inputs, layers)
    built = _build_marts(StoredInputs(inputs, valid), layers, baseline_year, current_year)
    rows = [(name, df.count()) for name, df in built.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def full_warehouse_build(
    spark: SparkSession, data_dir: str, as_of=None, baseline_year: int = 2019, current_year: int = 2021
) -> DataFrame:
    """Raw tables to staging, warehouse, checks and reports; returns the monthly industry report."""
    layers = Layers(spark)
    inputs = TripInputs(spark, data_dir, as_of, layers=layers)
    valid, _ = _stage_all(inputs, layers)
    built = _build_marts(StoredInputs(inputs, valid), layers, baseline_year, current_year)
    return built["monthly_trips_by_industry"]


def warehouse_from_files(
    spark: SparkSession,
    trip_files: str | Sequence[str],
    zone_file: str,
    as_of=None,
    baseline_year: int = 2019,
    current_year: int = 2021,
) -> DataFrame:
    """Delivered trip and zone files to raw tables, staging, warehouse, checks and reports; returns the yearly zone-pair report."""
    load_delivered_files(spark, trip_files, zone_file)
    layers = Layers(spark)
    inputs = LoadedInputs(layers, as_of)
    valid, _ = _stage_all(inputs, layers)
    built = _build_marts(StoredInputs(inputs, valid), layers, baseline_year, current_year)
    return built["yearly_trips_by_zone_pair"]


def publish_layer_tables(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    staging_layer: str = "staging",
    warehouse_layer: str = "dwh",
    reporting_layer: str = "rpt",
) -> DataFrame:
    """Publish every model in its layer (views and tables); one row per model."""
    layers = Layers(spark)
    st, wh, rp = layer_name(staging_layer), layer_name(warehouse_layer), layer_name(reporting_layer)
    inputs = TripInputs(spark, data_dir, as_of, layers=None)
    published = []

    def add(layer, name, kind, df):
        published.append((layer, name, kind, df))

    add(st, "stage_zones", "view", layers.publish_view(inputs.zones, st, "stage_zones"))
    valid = {}
    for s in SERVICE_ORDER:
        tagged = inputs.store_tagged(s, layers, st)
        add(st, f"stage_{s}_trips", "view", layers.publish_view(inputs.staged(s), st, f"stage_{s}_trips", source=f"tag_{s}_trips"))
        inputs._memo[("tagged", s)] = tagged
        add(st, f"tag_{s}_trips", "table", tagged)
        valid[s] = store_valid(inputs, s, layers, st)
        add(st, f"valid_{s}_trips", "table", valid[s])
        add(st, f"quarantine_{s}_trips", "table", layers.publish_table(inputs.quarantined(s), st, f"quarantine_{s}_trips"))
    stored = StoredInputs(inputs, valid)
    for name, df, parts in (
        ("dim_datetime", stored.dim_datetime(), []),
        ("dim_trip_status", stored.dim_trip_status(), []),
        ("dim_base_num_sr", stored.dim_base_num_sr(), []),
        ("dim_industry_type", stored.dim_industry_type(), []),
        ("dim_zones", stored.dim_zones(), []),
        ("fact_metered_trips", stored.fact_metered(), ["yearmonth"]),
        ("fact_for_hire_trips", stored.fact_for_hire(), ["yearmonth"]),
    ):
        # Facts are partitioned like the valid trips that they are read from.
        add(wh, name, "table", layers.publish_table(df, wh, name, parts, grouped=True))
    trips = stored.trips()
    add(rp, "monthly_trips_by_industry", "table", layers.publish_table(
        reports.monthly_trips_by_industry(trips, stored.zones, stored.dim_industry_type()), rp, "monthly_trips_by_industry"))
    add(rp, "monthly_trips_by_zone_pair", "table", layers.publish_table(
        reports.monthly_trips_by_zone_pair(trips, stored.zones), rp, "monthly_trips_by_zone_pair", ["yearmonth"]))
    add(rp, "yearly_trips_by_zone_pair", "table", layers.publish_table(
        reports.yearly_trips_by_zone_pair(trips, stored.zones), rp, "yearly_trips_by_zone_pair"))
    rows = [(layer, name, kind, df.count()) for layer, name, kind, df in published]
    return spark.createDataFrame(rows, "layer string, name string, kind string, row_count bigint")
