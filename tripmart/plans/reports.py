"""The three published trip reports.

All three start from the same narrow union of trips (file month, industry,
both location ids, trip count) and aggregate before any zone lookup, so the
joins only see one row per (month, industry, location pair).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import CITY_BOROUGHS, classify_borough, minutes_in_month, month_of, year_of
from ..operators.joins import bounded_broadcast

TRIP_COLUMNS = ("yearmonth", "industry_type_id", "pickup_locationid", "dropoff_locationid", "trip_count")


def union_trips(*facts: DataFrame) -> DataFrame:
    """Both facts (or any trip tables with these columns) stacked narrow."""
    out = None
    for df in facts:
        one = df.select(*TRIP_COLUMNS)
        out = one if out is None else out.unionByName(one)
    return out


def filter_periods(df: DataFrame, ranges, column: str = "yearmonth") -> DataFrame:
    """Keep rows whose ``column`` falls in any inclusive ``(lo, hi)`` range."""
    cond = None
    for lo, hi in ranges:
        c = F.col(column).between(lo, hi)
        cond = c if cond is None else (cond | c)
    return df.where(cond)


def year_range(year: int) -> tuple[int, int]:
    return (year * 100 + 1, year * 100 + 12)


def monthly_trips_by_industry(
    trips: DataFrame, zones: DataFrame, industries: DataFrame, baseline_year: int = 2019, current_year: int = 2021
) -> DataFrame:
    """Per current-year month and industry: trips, baseline trips, ratio, minutes, city dropoffs.

    One pass: trips of both years are grouped by (month number, industry) with
    conditional sums for the current count, the baseline count and the
    current city dropoffs, so the trips are read and shuffled once and no
    self-join is needed.  A month with no current trip, no baseline trip or
    no city dropoff gives no row.
    """
    city_ids = (
        zones.where(F.col("borough").isin(*CITY_BOROUGHS))
        .select(F.col("locationid").alias("dropoff_locationid"))
        .distinct()
        .withColumn("is_city", F.lit(True))
    )
    scoped = filter_periods(trips, [year_range(baseline_year), year_range(current_year)])
    is_current = year_of("yearmonth") == current_year
    counted = (
        scoped.join(bounded_broadcast(city_ids), "dropoff_locationid", "left")
        .groupBy(month_of("yearmonth").alias("month"), "industry_type_id")
        .agg(
            F.sum(F.when(is_current, F.col("trip_count")).otherwise(0)).alias("trip_count"),
            F.sum(F.when(~is_current, F.col("trip_count")).otherwise(0)).alias("prepan_count"),
            F.sum(F.when(is_current & F.col("is_city"), F.col("trip_count")).otherwise(0)).alias("nyc_dropoff_trip"),
        )
        .where((F.col("trip_count") > 0) & (F.col("prepan_count") > 0) & (F.col("nyc_dropoff_trip") > 0))
        .withColumn("yearmonth", (F.lit(current_year * 100) + F.col("month")).cast("long"))
    )
    out = counted.join(bounded_broadcast(industries), "industry_type_id", "inner")
    return out.select(
        "yearmonth",
        "industry_type",
        F.col("trip_count").cast("long").alias("trip_count"),
        F.col("prepan_count").cast("long").alias("prepan_count"),
        F.try_divide(F.col("trip_count").cast("double"), F.col("prepan_count").cast("double")).alias(
            "trip_relv_prepan"
        ),
        minutes_in_month("yearmonth").alias("minutes_in_month"),
        F.col("nyc_dropoff_trip").cast("long").alias("nyc_dropoff_trip"),
    )


def zone_roles(zones: DataFrame):
    """The zone table twice, prefixed for the dropoff and the pickup role."""
    drop = zones.select(
        F.col("locationid").alias("dropoff_locationid"),
        F.col("borough").alias("drop_borough"),
        F.col("zone").alias("drop_zone"),
        F.col("service_zone").alias("drop_service_zone"),
    )
    pick = zones.select(
        F.col("locationid").alias("pickup_locationid"),
        F.col("borough").alias("pick_borough"),
        F.col("zone").alias("pick_zone"),
        F.col("service_zone").alias("pick_service_zone"),
    )
    return bounded_broadcast(drop), bounded_broadcast(pick)


LABELS = (
    "drop_borough",
    "drop_zone",
    "drop_service_zone",
    "drop_is_nyc",
    "pick_borough",
    "pick_zone",
    "pick_service_zone",
    "pick_is_nyc",
)


def _with_zone_labels(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    drop, pick = zone_roles(zones)
    joined = pairs.join(drop, "dropoff_locationid", "inner").join(pick, "pickup_locationid", "inner")
    return joined.withColumns(
        {"drop_is_nyc": classify_borough("drop_borough"), "pick_is_nyc": classify_borough("pick_borough")}
    )


def monthly_trips_by_zone_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per month, industry and the six zone labels of both ends.

    Pre-aggregates by location ids (partial aggregation before the shuffle),
    joins the broadcast zones, then regroups by labels so ids with equal
    labels merge.  Trips with a NULL or unmatched id drop out in the join.
    """
    pairs = trips.groupBy("yearmonth", "industry_type_id", "pickup_locationid", "dropoff_locationid").agg(
        F.sum("trip_count").alias("trip_cnt")
    )
    labelled = _with_zone_labels(pairs, zones)
    return labelled.groupBy("yearmonth", "industry_type_id", *LABELS).agg(
        F.sum("trip_cnt").cast("long").alias("trip_cnt")
    ).select(
        F.col("yearmonth").cast("long").alias("yearmonth"),
        F.col("industry_type_id").cast("long").alias("industry_type_id"),
        *LABELS,
        "trip_cnt",
    )


def yearly_trips_by_zone_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per year, industry and location id pair, shown with zone labels.

    A yearly total (not a running one).  Ids are grouped on but not output, so
    two ids with equal labels give two look-alike rows.
    """
    pairs = trips.groupBy(
        year_of("yearmonth").alias("year"), "industry_type_id", "pickup_locationid", "dropoff_locationid"
    ).agg(F.sum("trip_count").alias("trip_cnt"))
    labelled = _with_zone_labels(pairs, zones)
    return labelled.select(
        F.col("year").cast("long").alias("year"),
        F.col("industry_type_id").cast("long").alias("industry_type_id"),
        *LABELS,
        F.col("trip_cnt").cast("long").alias("trip_cnt"),
    )
