"""What follows when for-hire files are delivered again: a corrected fact, and reports of what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import surrogate_key
from ..operators import refresh
from ..operators.joins import bounded_broadcast
from ..services import SERVICES
from ..session import checkpoint_dir
from ..sources.deliveries import FILE, LEDGER, TRIP_COLUMNS, DeliveredTrips
from ..sources.layers import WAREHOUSE, Layers
from ..sources.raw import conform_to_schema
from . import staging, warehouse

FOR_HIRE = ("fhv", "fhvhv")
TRIP_KEY = ("service", "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid")


def for_hire_fact(trips: DataFrame, as_of_text: str) -> DataFrame:
    """The for-hire fact of delivered trips (service, yearmonth and trip columns), all senders together."""
    raw = {s: conform_to_schema(trips.where(F.col("service") == s), SERVICES[s].raw_schema) for s in FOR_HIRE}
    return warehouse.fact_for_hire_trips(*(staging.valid_from_raw(raw[s], s, as_of_text) for s in FOR_HIRE))


def correct_for_hire_fact(layers: Layers, store: DeliveredTrips, as_of_text: str, layer: str = WAREHOUSE, name: str = "fact_for_hire_trips") -> DataFrame:
    """Bring the stored fact in line with the trips in force; returns it.

    Only trips with a copy that came or went are looked at again. All copies
    in force of such a trip take part, so that the next one steps in when the
    surviving copy is withdrawn. Of the fact, only those file months are
    written in which a trip appears, disappears or changes.

    The ledger that the fact reflects is stored beside it, as its last step.
    So a stopped run is made good by the next one, and a second run changes
    nothing. A missing fact is built whole. ``as_of_text`` has to stay the one
    that the fact was built with.
    """
    checkpoint_dir(layers.spark)
    record, now = f"{name}_deliveries", store.ledger().checkpoint()
    if not (layers.exists(layer, name) and layers.exists(layer, record)):
        layers.publish_table(for_hire_fact(store.in_force(), as_of_text), layer, name, ["yearmonth"])
    else:
        changed = store.changed_trips(layers.read(layer, record), now).select(*TRIP_KEY).distinct()
        changed = changed.withColumn("tripid", surrogate_key(*TRIP_KEY[1:], "service")).checkpoint()
        copies, same = store.in_force(), None
        for column in TRIP_KEY:
            equal = copies[column].eqNullSafe(changed[column])
            same = equal if same is None else same & equal
        fresh = for_hire_fact(copies.join(changed, same, "left_semi"), as_of_text).checkpoint()
        stored = layers.read(layer, name)
        fresh = fresh.select(*stored.columns)
        stale = stored.join(changed, "tripid", "left_semi")
        different = stale.exceptAll(fresh).union(fresh.exceptAll(stale))
        months = [row["yearmonth"] for row in different.select("yearmonth").distinct().collect()]
        concerned = F.col("yearmonth").isin(months)
        kept = stored.where(concerned).join(changed, "tripid", "left_anti")
        refresh.replace_partitions(layers, kept.unionByName(fresh.where(concerned)), layer, name, "yearmonth", months)
    layers.publish_table(now, layer, record)
    return layers.read(layer, name)


def redelivery_changes(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """What each delivery of a file kept, added and removed of the one before, copies counted one by one.

    Every row counts for its own delivery and, as a former one, for the next
    delivery of the file, so that one grouping compares them.
    """
    in_order = Window.partitionBy(*FILE).orderBy("arrived_at", "delivery_id")
    order = deliveries.select(
        "delivery_id",
        F.lag("delivery_id").over(in_order).alias("previous_delivery_id"),
        F.lead("delivery_id").over(in_order).alias("next_delivery_id"),
    )
    uses = F.array(
        F.struct(F.col("delivery_id").alias("compared"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(F.col("next_delivery_id").alias("compared"), F.lit(0).alias("now"), F.lit(1).alias("before")),
    )
    rows = trips.join(bounded_broadcast(order), "delivery_id").select(*TRIP_COLUMNS, F.explode(uses).alias("use")).select(*TRIP_COLUMNS, "use.*")
    copies = rows.where("compared is not null").groupBy("compared", *TRIP_COLUMNS).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    kept = F.least("now", "before")
    totals = copies.groupBy(F.col("compared").alias("delivery_id")).agg(
        F.sum(kept).alias("kept_rows"),
        F.sum(F.col("now") - kept).alias("added_rows"),
        F.sum(F.col("before") - kept).alias("removed_rows"),
        F.sum(F.greatest(F.col("now") - 1, F.lit(0))).alias("repeated_rows"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("kept_rows", "added_rows", "removed_rows", "repeated_rows")]
    return order.join(totals, "delivery_id", "left").select("delivery_id", "previous_delivery_id", *counts)


def base_spelling(column: str) -> Column:
    """A base or licence number without outer white space, in capitals; NULL if nothing is left."""
    plain = F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))
    return F.when(plain != "", plain)


def base_affiliation_changes(in_force: DataFrame) -> DataFrame:
    """Affiliated bases and licences that a base takes up or gives up from one of its file months to the next.

    Each month of a base is compared with its latest earlier month that has an
    affiliation at all. Every affiliation counts for its own month and, as a
    former one, for the base's next month; those that count once have changed.
    """
    affiliation = F.when(F.col("service") == "fhv", base_spelling("affiliated_base_number")).otherwise(base_spelling("hvfhs_license_num"))
    used = in_force.select("service", base_spelling("dispatching_base_num").alias("base_num"), "yearmonth", affiliation.alias("affiliation"))
    used = used.where("base_num is not null and affiliation is not null").distinct()
    by_month = Window.partitionBy("service", "base_num").orderBy("yearmonth")
    neighbours = used.select(
        "*",
        F.max("yearmonth").over(by_month.rangeBetween(Window.unboundedPreceding, -1)).alias("previous"),
        F.min("yearmonth").over(by_month.rangeBetween(1, Window.unboundedFollowing)).alias("next"),
    )
    uses = F.array(
        F.struct(F.col("yearmonth").alias("month"), F.col("previous").alias("previous_yearmonth"), F.lit("started").alias("change")),
        F.struct(F.col("next").alias("month"), F.col("yearmonth").alias("previous_yearmonth"), F.lit("ended").alias("change")),
    )
    compared = neighbours.select("service", "base_num", "affiliation", F.explode(uses).alias("use")).select("service", "base_num", "affiliation", "use.*")
    compared = compared.where("month is not null and previous_yearmonth is not null")
    once = compared.groupBy("service", "base_num", F.col("month").alias("yearmonth"), "affiliation", "previous_yearmonth").agg(F.count("*").alias("uses"), F.first("change").alias("change"))
    return once.where("uses = 1").select("service", "base_num", "yearmonth", "affiliation", "previous_yearmonth", "change")


def fill_missing_affiliations(in_force: DataFrame) -> DataFrame:
    """FHV trips with the affiliated base that their dispatching base last used, where they came without one.

    Only trips picked up no later count, the smallest base number if several
    come from the same moment. A day's trips look at that day first; what the
    days before it leave is one value per base and day. So the trips of a busy
    base spread over as many tasks as it has days.
    """
    columns = ["delivery_id", *(c for c in TRIP_COLUMNS if c != "hvfhs_license_num")]
    trips = in_force.where("service = 'fhv'").select(*columns, base_spelling("dispatching_base_num").alias("base"), base_spelling("affiliated_base_number").alias("own"))
    placed = F.col("base").isNotNull() & F.col("pickup_datetime").isNotNull()
    day = Window.partitionBy("base", "day")
    known = trips.where(placed).withColumn("day", F.to_date("pickup_datetime"))
    moments = known.where("own is not null").groupBy("base", "day", "pickup_datetime").agg(F.min("own").alias("used"))
    last_of_day = moments.groupBy("base", "day").agg(F.max_by("used", "pickup_datetime").alias("day_end"))
    days = known.select("base", "day").distinct().join(last_of_day, ["base", "day"], "left")
    earlier = Window.partitionBy("base").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("base", "day", F.last("day_end", ignorenulls=True).over(earlier).alias("carried"))
    # The smallest number of each moment, then the last moment up to the trip's own.
    at_moment = known.withColumn("used", F.min("own").over(Window.partitionBy("base", "day", "pickup_datetime")))
    today = at_moment.withColumn("today", F.last("used", ignorenulls=True).over(day.orderBy("pickup_datetime")))
    filled = today.join(carried, ["base", "day"]).withColumn("found", F.coalesce("today", "carried"))
    rest = trips.where(~placed).withColumn("found", F.lit(None).cast("string"))
    every = filled.select(*columns, "own", "found").unionByName(rest.select(*columns, "own", "found"))
    return every.select(*columns, F.coalesce("own", "found").alias("affiliation"), (F.col("own").isNull() & F.col("found").isNotNull()).alias("is_filled"))


def base_groups(in_force: DataFrame) -> DataFrame:
    """Groups of FHV bases that affiliation joins, directly or through others, in each file month.

    Every base takes over the smallest base number among its neighbours' until
    nothing changes; taking over that base's own group as well makes long
    chains short. The graph has one edge per pair of bases and month, however
    many trips there are.
    """
    checkpoint_dir(in_force.sparkSession)
    rows = in_force.where("service = 'fhv'").select("yearmonth", base_spelling("dispatching_base_num").alias("a"), base_spelling("affiliated_base_number").alias("b"))
    pairs = rows.groupBy("yearmonth", "a", "b").agg(F.count("*").alias("trips")).checkpoint()
    both = pairs.where("a is not null and b is not null and a != b")
    edges = both.select("yearmonth", "a", "b").union(both.select("yearmonth", "b", "a")).distinct().checkpoint()
    bases = pairs.select("yearmonth", F.explode(F.array("a", "b")).alias("base_num")).where("base_num is not null").distinct()
    groups = bases.withColumn("group_base", F.col("base_num")).checkpoint()
    changed = True
    while changed:
        near = edges.join(groups.withColumnRenamed("base_num", "b"), ["yearmonth", "b"]).select("yearmonth", F.col("a").alias("base_num"), "group_base")
        least = groups.union(near).groupBy("yearmonth", "base_num").agg(F.min("group_base").alias("group_base"))
        above = least.select("yearmonth", F.col("base_num").alias("group_base"), F.col("group_base").alias("higher"))
        moved = least.join(above, ["yearmonth", "group_base"]).select("yearmonth", "base_num", F.col("higher").alias("group_base")).checkpoint()
        changed = bool(moved.exceptAll(groups).take(1))
        groups = moved
    trips = pairs.groupBy("yearmonth", F.col("a").alias("base_num")).agg(F.sum("trips").alias("trips"))
    sizes = groups.join(trips, ["yearmonth", "base_num"], "left").groupBy("yearmonth", "group_base").agg(
        F.count("*").alias("group_bases"), F.coalesce(F.sum("trips"), F.lit(0)).alias("group_trips")
    )
    return groups.join(sizes, ["yearmonth", "group_base"]).select("yearmonth", "base_num", "group_base", "group_bases", "group_trips")
