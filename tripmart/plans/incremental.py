"""Add newly delivered file months to the stored facts without a full rebuild.

A trip is identified by its ``tripid``, a hash of its grouping values
(pickup, dropoff, both location ids) and service.  The copy in the earliest
file month survives, exactly as in a full rebuild: a new copy adds nothing if
an earlier month holds the trip, and takes the place of a stored copy if it
comes from an earlier month, delivered late.

Only the new file-month partitions of the tagged tables and of both facts are
written, and those later months that lose a trip to a late delivery.
Rerunning the same delivery replaces the same partitions with the same rows.
A delivery holds its file months whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import refresh
from ..operators.dedup import dedup_rows
from ..operators.joins import on_days_of
from ..operators.validation import keep_valid
from ..services import SERVICE_ORDER, SERVICES
from ..session import checkpoint_dir
from ..sources.layers import STAGING, WAREHOUSE, Layers, rebalanced
from . import staging, warehouse

FACT_KEY_COLUMNS = (
    "industry_type_id",
    "pickup_datetime_id",
    "dropoff_datetime_id",
    "pickup_locationid",
    "dropoff_locationid",
    "yearmonth",
    "trip_count",
)

# The grouping values of a trip in the tagged tables, in the order of a service's key columns.
STAGED_KEYS = ("pickup_datetime", "dropoff_datetime", "pickup_locationid", "dropoff_locationid")


def delivered_months(new_raw: dict[str, DataFrame]) -> list[int]:
    """File months present in a delivery (a short list: one entry per month)."""
    months = None
    for df in new_raw.values():
        one = df.select("yearmonth").distinct()
        months = one if months is None else months.union(one)
    return sorted({r.yearmonth for r in months.distinct().collect()})


def first_deliveries(
    new: DataFrame, stored: DataFrame, months: list[int], keys: Sequence[str] = ("tripid",), order: Sequence[str] = ("yearmonth",)
) -> DataFrame:
    """The smallest row by ``order`` of each trip of a new delivery that no earlier file month delivered.

    ``keys`` tell trips apart, and ``order`` begins with the file month.
    Stored trips compete as rows of their keys and month alone, so that rows
    move once, for repeats within the delivery and earlier deliveries alike.
    """
    others = stored.where(~F.col("yearmonth").isin(months) & (F.col("yearmonth") < max(months, default=0)))
    held = others.select(*keys, "yearmonth", F.lit(True).alias("_held"))
    rows = new.withColumn("_held", F.lit(False)).unionByName(held, allowMissingColumns=True)
    return dedup_rows(rows, keys, order).where(~F.col("_held")).drop("_held")


def displaced_trips(fresh: DataFrame, stored: DataFrame, months: list[int]) -> DataFrame:
    """Stored (tripid, yearmonth) of which ``fresh`` holds a copy from an earlier file month."""
    others = stored.where(~F.col("yearmonth").isin(months)).select("tripid", "yearmonth")
    earlier = (fresh["tripid"] == others["tripid"]) & (fresh["yearmonth"] < others["yearmonth"])
    return others.join(fresh, earlier, "left_semi")


def withdraw_trips(layers: Layers, layer: str, name: str, withdrawn: DataFrame) -> None:
    """Take the trips ``withdrawn`` (tripid, yearmonth) out of a stored table, rewriting only their months."""
    months = {r.yearmonth for r in withdrawn.select("yearmonth").distinct().collect()}
    if not months or not layers.exists(layer, name):
        return
    touched = layers.read(layer, name).where(F.col("yearmonth").isin(*months))
    kept = touched.join(withdrawn, ["tripid", "yearmonth"], "left_anti")
    refresh.replace_partitions(layers, kept, layer, name, "yearmonth", sorted(months))


def refresh_facts(
    layers: Layers,
    new_raw: dict[str, DataFrame],
    as_of_text: str,
    staging_layer: str = STAGING,
    warehouse_layer: str = WAREHOUSE,
) -> dict[str, DataFrame]:
    """Stage, tag and load the new file months of every service into both facts.

    ``new_raw`` maps each service to its newly delivered raw rows.  Returns the
    stored facts after the refresh.
    """
    months = delivered_months(new_raw)
    checkpoint_dir(layers.spark)
    valid = {}
    for s in SERVICE_ORDER:
        spec, name = SERVICES[s], f"tag_{s}_trips"
        fact = "fact_metered_trips" if spec.metered else "fact_for_hire_trips"
        later = []
        if layers.exists(staging_layer, name):
            # Copies of a trip share its pickup time: no other stored trip can meet the delivery.
            stored = on_days_of(layers.read(staging_layer, name), "pickup_datetime", new_raw[s], spec.pickup)
            as_raw = stored.withColumnsRenamed(dict(zip(STAGED_KEYS, spec.key_columns)))
            fresh = first_deliveries(new_raw[s], as_raw, months, spec.key_columns, spec.tiebreak_columns)
            later = [m for m in refresh.stored_partitions(layers, staging_layer, name, "yearmonth") if m > min(months, default=m)]
        else:
            fresh = staging.dedup_trips(new_raw[s], s)
        # Brought together by month while they are raw, which is a third as wide; all tables below are written from these rows.
        # The lineage is cut, as the writes replace partitions of the table read above.
        fresh = staging.conform_trips(rebalanced(fresh, ["yearmonth"]), s)
        tagged = staging.tag_trips(fresh, s, as_of_text).checkpoint()
        if set(later) - set(months):
            withdrawn = displaced_trips(tagged, stored, months).checkpoint()
            withdraw_trips(layers, staging_layer, name, withdrawn)
            withdraw_trips(layers, warehouse_layer, fact, withdrawn)
        _replace_months(layers, tagged, staging_layer, name, months)
        valid[s] = keep_valid(tagged)
    metered = warehouse.fact_metered_trips(valid["yellow"], valid["green"])
    for_hire = warehouse.fact_for_hire_trips(valid["fhv"], valid["fhvhv"])
    return {
        "fact_metered_trips": _replace_months(layers, metered, warehouse_layer, "fact_metered_trips", months),
        "fact_for_hire_trips": _replace_months(layers, for_hire, warehouse_layer, "fact_for_hire_trips", months),
    }


def _replace_months(layers: Layers, df: DataFrame, layer: str, name: str, months: list[int]) -> DataFrame:
    """Make ``df``, which comes month by month, the stored rows of the delivered months, also where a month has none left."""
    if not layers.exists(layer, name):
        return layers.publish_table(df, layer, name, ["yearmonth"], grouped=True)
    refresh.replace_partitions(layers, df, layer, name, "yearmonth", months, grouped=True)
    return layers.read(layer, name)


def extend_dim_datetime(layers: Layers, months: list[int], staging_layer: str = STAGING, warehouse_layer: str = WAREHOUSE) -> DataFrame:
    """Add the seconds of newly loaded file months to the stored datetime dimension.

    Run it after ``refresh_facts`` with the months of that delivery: only their
    partitions of the tagged tables are read, and only missing seconds are
    written. Returns the whole dimension with ``is_new``, true for the rows
    added now; a second run adds none.
    """
    fresh = {}
    for s in SERVICE_ORDER:
        tagged = layers.read(staging_layer, f"tag_{s}_trips")
        fresh[s] = keep_valid(tagged.where(F.col("yearmonth").isin(months)))
    checkpoint_dir(layers.spark)
    stored = layers.read(warehouse_layer, "dim_datetime")
    missing = warehouse.dim_datetime(fresh).join(stored, "datetime_id", "left_anti").checkpoint()
    refresh.append_rows(layers, missing, warehouse_layer, "dim_datetime", [])
    added = missing.select("datetime_id", F.lit(True).alias("is_new"))
    whole = layers.read(warehouse_layer, "dim_datetime").join(added, "datetime_id", "left")
    return whole.withColumn("is_new", F.coalesce("is_new", F.lit(False)))


def fact_trip_keys(facts: dict[str, DataFrame]) -> DataFrame:
    """Both facts stacked on their service, time keys, location ids, month and count."""
    out = None
    for df in facts.values():
        one = df.select(*FACT_KEY_COLUMNS)
        out = one if out is None else out.unionByName(one)
    return out
