"""Operational analyses over the staged and valid trips.

Every analysis is an aggregation that Spark partially aggregates before its
shuffle; zone labels are attached after aggregation through a size-checked
broadcast of the fixed-size zone table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import epoch_key, year_of
from ..operators.joins import bounded_broadcast
from ..operators.validation import DROP, WARN, is_clean
from ..services import MONEY_COLUMNS, SERVICE_ORDER, SERVICES
from . import reports
from .context import TripInputs


def _union(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def _industry(service: str):
    return F.lit(SERVICES[service].industry_type_id).cast("long").alias("industry_type_id")


# data quality ---------------------------------------------------------------


def rule_violation_counts(inputs: TripInputs) -> DataFrame:
    """Staged trips breaking each rule, per service, file month and rule list."""
    frames = []
    for s in SERVICE_ORDER:
        t = inputs.tagged(s)
        tagged_names = F.concat(
            F.transform(F.col(WARN), lambda x: F.struct(F.lit("warn").alias("rule_list"), x.alias("rule_name"))),
            F.transform(F.col(DROP), lambda x: F.struct(F.lit("drop").alias("rule_list"), x.alias("rule_name"))),
        )
        frames.append(t.select(F.lit(s).alias("service"), "yearmonth", F.explode(tagged_names).alias("r")))
    return (
        _union(frames)
        .groupBy("service", "yearmonth", F.col("r.rule_list").alias("rule_list"), F.col("r.rule_name").alias("rule_name"))
        .agg(F.count(F.lit(1)).cast("long").alias("violations"))
    )


def dedup_audit_by_month(inputs: TripInputs) -> DataFrame:
    """Raw rows, surviving rows and removed repeats per service and file month."""
    frames = []
    for s in SERVICE_ORDER:
        raw = inputs.raw(s).groupBy("yearmonth").agg(F.count(F.lit(1)).alias("raw_rows"))
        kept = inputs.staged(s).groupBy("yearmonth").agg(F.count(F.lit(1)).alias("kept_rows"))
        frames.append(
            raw.join(kept, "yearmonth", "left").select(
                F.lit(s).alias("service"),
                F.col("yearmonth").cast("long").alias("yearmonth"),
                F.col("raw_rows").cast("long").alias("raw_rows"),
                F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
            )
        )
    return _union(frames).withColumn("removed_rows", F.col("raw_rows") - F.col("kept_rows"))


def late_arrival_counts(inputs: TripInputs) -> DataFrame:
    """Raw trips whose pickup month differs from the delivering file's month."""
    frames = []
    for s in SERVICE_ORDER:
        spec = SERVICES[s]
        p = F.col(spec.pickup)
        pm = F.year(p) * 100 + F.month(p)
        frames.append(
            inputs.raw(s)
            .groupBy("yearmonth")
            .agg(
                F.count(F.lit(1)).cast("long").alias("total_rows"),
                F.count_if(pm < F.col("yearmonth")).cast("long").alias("earlier_rows"),
                F.count_if(pm > F.col("yearmonth")).cast("long").alias("later_rows"),
                F.count_if(p.isNull()).cast("long").alias("null_pickup_rows"),
            )
            .select(F.lit(s).alias("service"), "yearmonth", "total_rows", "earlier_rows", "later_rows", "null_pickup_rows")
        )
    return _union(frames)


def quarantine_rate_by_month(inputs: TripInputs) -> DataFrame:
    """Share of staged trips quarantined, per service and file month."""
    frames = []
    for s in SERVICE_ORDER:
        frames.append(
            inputs.tagged(s)
            .groupBy("yearmonth")
            .agg(
                F.count(F.lit(1)).cast("long").alias("staged_rows"),
                F.count_if(~is_clean()).cast("long").alias("invalid_rows"),
            )
            .select(F.lit(s).alias("service"), "yearmonth", "staged_rows", "invalid_rows")
        )
    out = _union(frames)
    return out.withColumn("invalid_share", F.col("invalid_rows").cast("double") / F.col("staged_rows").cast("double"))


def unmatched_zone_ids(inputs: TripInputs) -> DataFrame:
    """Valid trips whose pickup or dropoff id is NULL or has no zone row."""
    pairs = (
        inputs.valid_with_service("pickup_locationid", "dropoff_locationid")
        .groupBy("service", "pickup_locationid", "dropoff_locationid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    roles = pairs.select(
        "service",
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_locationid").alias("locationid")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_locationid").alias("locationid")),
            )
        ).alias("r"),
    ).select("service", "r.role", "r.locationid", "n")
    known = bounded_broadcast(inputs.raw_zones.select("locationid").distinct())
    return (
        roles.join(known, "locationid", "left_anti")
        .groupBy("service", "role", "locationid")
        .agg(F.sum("n").cast("long").alias("trips"))
    )


def zone_pair_report_reconciliation(inputs: TripInputs) -> DataFrame:
    """Monthly and yearly zone-pair report totals per year and service."""
    monthly = (
        reports.monthly_trips_by_zone_pair(inputs.trips(), inputs.zones)
        .groupBy(year_of("yearmonth").alias("year"), "industry_type_id")
        .agg(F.sum("trip_cnt").alias("monthly_total"))
    )
    yearly = (
        reports.yearly_trips_by_zone_pair(inputs.trips(), inputs.zones)
        .groupBy("year", "industry_type_id")
        .agg(F.sum("trip_cnt").alias("yearly_total"))
    )
    both = monthly.join(yearly, ["year", "industry_type_id"], "full")
    return both.select(
        F.col("year").cast("long").alias("year"),
        F.col("industry_type_id").cast("long").alias("industry_type_id"),
        F.coalesce("monthly_total", F.lit(0)).cast("long").alias("monthly_total"),
        F.coalesce("yearly_total", F.lit(0)).cast("long").alias("yearly_total"),
    ).withColumn("difference", F.col("monthly_total") - F.col("yearly_total"))


def base_number_variants(inputs: TripInputs) -> DataFrame:
    """Dispatching bases written several ways (case, surrounding blanks)."""
    raw = _union(
        [inputs.raw(s).select(F.col("dispatching_base_num").alias("spelling")) for s in ("fhv", "fhvhv")]
    ).where(F.col("spelling").isNotNull())
    spellings = raw.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    normal = F.upper(F.regexp_replace(F.col("spelling"), r"^\s+|\s+$", ""))
    return (
        spellings.groupBy(normal.alias("base_normal"))
        .agg(F.count(F.lit(1)).cast("long").alias("variants"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def zone_label_collisions(inputs: TripInputs) -> DataFrame:
    """Label triples shared by two or more zone ids (NULL equal to NULL)."""
    return (
        inputs.zones.groupBy("borough", "zone", "service_zone")
        .agg(
            F.count_distinct("locationid").cast("long").alias("ids"),
            F.min("locationid").cast("long").alias("min_locationid"),
            F.max("locationid").cast("long").alias("max_locationid"),
        )
        .where(F.col("ids") >= 2)
    )


# revenue and activity ---------------------------------------------------------


def monthly_fare_totals_by_industry(inputs: TripInputs) -> DataFrame:
    """Valid metered trips and exact sums of every money column per month and service."""
    return inputs.fact_metered().groupBy("yearmonth", "industry_type_id").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), *[F.sum(c).alias(c) for c in MONEY_COLUMNS]
    )


def hourly_pickup_profile(inputs: TripInputs) -> DataFrame:
    """Valid trips per service, pickup weekday (1 = Sunday) and hour.

    Calendar parts follow from the epoch key itself (the datetime dimension is
    a function of it), so no join with that large dimension is needed.
    """
    trips = _union(
        [
            inputs.fact_metered().select("industry_type_id", "pickup_datetime_id"),
            inputs.fact_for_hire().select("industry_type_id", "pickup_datetime_id"),
        ]
    )
    ts = F.timestamp_seconds("pickup_datetime_id")
    return trips.groupBy(
        "industry_type_id", F.dayofweek(ts).cast("long").alias("weekday"), F.hour(ts).cast("long").alias("hour")
    ).agg(F.count(F.lit(1)).cast("long").alias("trips"))


def _metered_valid(inputs: TripInputs, *cols):
    return _union([inputs.valid(s).select("yearmonth", _industry(s), *cols) for s in ("yellow", "green")])


def payment_mix_by_month(inputs: TripInputs) -> DataFrame:
    return (
        _metered_valid(inputs, "payment_type_description", "total_amount", "tip_amount")
        .groupBy("yearmonth", "industry_type_id", "payment_type_description")
        .agg(
            F.count(F.lit(1)).cast("long").alias("trips"),
            F.sum("total_amount").alias("total_amount_sum"),
            F.sum("tip_amount").alias("tip_amount_sum"),
        )
    )


def airport_trips_by_month(inputs: TripInputs) -> DataFrame:
    return (
        _metered_valid(inputs, "final_rate_code_description", "fare_amount")
        .where(F.col("final_rate_code_description").isin("JFK", "Newark"))
        .groupBy("yearmonth", "industry_type_id", "final_rate_code_description")
        .agg(F.count(F.lit(1)).cast("long").alias("trips"), F.sum("fare_amount").alias("fare_amount_sum"))
    )


def base_activity_by_month(inputs: TripInputs) -> DataFrame:
    """Valid for-hire trips per month, service and base, with the base's share."""
    per_base = (
        _union([inputs.valid(s).select("yearmonth", _industry(s), "dispatching_base_num") for s in ("fhv", "fhvhv")])
        .groupBy("yearmonth", "industry_type_id", "dispatching_base_num")
        .agg(F.count(F.lit(1)).cast("long").alias("trips"))
    )
    month_total = F.sum("trips").over(Window.partitionBy("yearmonth", "industry_type_id"))
    return per_base.withColumn("share", F.col("trips").cast("double") / month_total.cast("double"))


def busiest_pickup_zones(inputs: TripInputs, top: int = 10) -> DataFrame:
    """Top pickup zones per month and service (ties by smaller id)."""
    counts = (
        inputs.trips()
        .where(F.col("pickup_locationid").isNotNull())
        .groupBy("yearmonth", "industry_type_id", "pickup_locationid")
        .agg(F.sum("trip_count").cast("long").alias("trips"))
    )
    w = Window.partitionBy("yearmonth", "industry_type_id").orderBy(F.desc("trips"), F.asc("pickup_locationid"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= top)
    names = bounded_broadcast(
        inputs.zones.select(F.col("locationid").alias("pickup_locationid"), "zone")
    )
    return ranked.join(names, "pickup_locationid", "left").select(
        "yearmonth", "industry_type_id", "rank", "pickup_locationid", "zone", "trips"
    )


def zone_pair_yoy_change(inputs: TripInputs, baseline_year: int = 2019, current_year: int = 2021) -> DataFrame:
    """Valid trips per service and location pair: current year against baseline."""
    y = year_of("yearmonth")
    scoped = inputs.trips().where(y.isin(baseline_year, current_year))
    out = scoped.groupBy("industry_type_id", "pickup_locationid", "dropoff_locationid").agg(
        F.sum(F.when(y == baseline_year, F.col("trip_count")).otherwise(0)).cast("long").alias("baseline_trips"),
        F.sum(F.when(y == current_year, F.col("trip_count")).otherwise(0)).cast("long").alias("current_trips"),
    )
    return out.withColumn(
        "ratio", F.try_divide(F.col("current_trips").cast("double"), F.col("baseline_trips").cast("double"))
    )


def borough_flow_matrix(inputs: TripInputs) -> DataFrame:
    """Valid trips per month between pickup and dropoff boroughs (NULL for no zone)."""
    pairs = inputs.trips().groupBy("yearmonth", "pickup_locationid", "dropoff_locationid").agg(
        F.sum("trip_count").alias("n")
    )
    z = inputs.raw_zones
    pick = bounded_broadcast(z.select(F.col("locationid").alias("pickup_locationid"), F.col("borough").alias("pick_borough")))
    drop = bounded_broadcast(z.select(F.col("locationid").alias("dropoff_locationid"), F.col("borough").alias("drop_borough")))
    return (
        pairs.join(pick, "pickup_locationid", "left")
        .join(drop, "dropoff_locationid", "left")
        .groupBy("yearmonth", "pick_borough", "drop_borough")
        .agg(F.sum("n").cast("long").alias("trips"))
    )


def _durations(inputs: TripInputs) -> DataFrame:
    return inputs.valid_with_service("yearmonth", "pickup_datetime", "dropoff_datetime").select(
        "yearmonth",
        "industry_type_id",
        (epoch_key("dropoff_datetime") - epoch_key("pickup_datetime")).alias("seconds"),
    )


def trip_duration_stats_by_industry(inputs: TripInputs) -> DataFrame:
    return _durations(inputs).groupBy("yearmonth", "industry_type_id").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.min("seconds").cast("long").alias("min_seconds"),
        F.max("seconds").cast("long").alias("max_seconds"),
        F.avg("seconds").cast("double").alias("avg_seconds"),
    )


# sketches ---------------------------------------------------------------------------


def approx_distinct_zone_pairs(inputs: TripInputs, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct location pairs (a NULL id is a value)."""
    pair = F.concat_ws(
        ",",
        F.coalesce(F.col("pickup_locationid").cast("string"), F.lit("null")),
        F.coalesce(F.col("dropoff_locationid").cast("string"), F.lit("null")),
    )
    return inputs.trips().groupBy("yearmonth", "industry_type_id").agg(
        F.approx_count_distinct(pair, rsd).cast("long").alias("zone_pairs")
    )


def approx_duration_quantiles(inputs: TripInputs, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna median and 95th percentile of trip duration."""
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return (
        _durations(inputs)
        .groupBy("yearmonth", "industry_type_id")
        .agg(q.alias("q"))
        .select(
            "yearmonth",
            "industry_type_id",
            F.col("q")[0].cast("long").alias("p50_seconds"),
            F.col("q")[1].cast("long").alias("p95_seconds"),
        )
    )


def approx_top_zone_pairs(inputs: TripInputs, top: int = 20) -> DataFrame:
    """The heaviest location pairs per service.

    Pair keys are bounded by the zone table (at most N x N per service), so the
    counts are computed exactly with partial aggregation; exact counts meet
    any error bound asked of an estimate.
    """
    counts = (
        inputs.trips()
        .where(F.col("pickup_locationid").isNotNull() & F.col("dropoff_locationid").isNotNull())
        .groupBy("industry_type_id", "pickup_locationid", "dropoff_locationid")
        .agg(F.sum("trip_count").cast("long").alias("trips"))
    )
    w = Window.partitionBy("industry_type_id").orderBy(
        F.desc("trips"), F.asc("pickup_locationid"), F.asc("dropoff_locationid")
    )
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).drop("_r")


def peak_trips_on_road(inputs: TripInputs) -> DataFrame:
    """The most valid trips under way at one moment, per service and pickup date, and when that was first reached.

    A trip counts from its pickup up to its dropoff. Every pickup adds one and
    every dropoff takes one away, whatever day it falls on; a day's running
    total starts from what the days before it left over. So a task handles one
    day of a service, at most one row a second, however long trips last.
    """
    trips = inputs.valid_with_service("pickup_datetime", "dropoff_datetime").where("dropoff_datetime > pickup_datetime")
    midnight = F.date_trunc("day", "pickup_datetime")
    steps = [("pickup_datetime", 1, 1), ("dropoff_datetime", -1, 0), (midnight, 0, 0)]
    moments = F.array(
        *[F.struct((F.col(at) if isinstance(at, str) else at).alias("at"), F.lit(step).alias("step"), F.lit(begun).alias("begun")) for at, step, begun in steps]
    )
    changes = (
        trips.select("industry_type_id", F.explode(moments).alias("moment"))
        .select("industry_type_id", "moment.*", F.to_date("moment.at").alias("pickup_date"))
        .groupBy("industry_type_id", "pickup_date", "at")
        .agg(F.sum("step").alias("step"), F.sum("begun").alias("begun"))
    )
    day = Window.partitionBy("industry_type_id", "pickup_date").orderBy("at")
    running = changes.withColumn("above", F.sum("step").over(day))
    days = running.groupBy("industry_type_id", "pickup_date").agg(
        F.sum("step").alias("left_over"),
        F.sum("begun").alias("begun"),
        F.max("above").alias("above"),
        F.max_by("at", F.struct("above", -F.unix_micros("at"))).alias("peak_at"),
    )
    before = Window.partitionBy("industry_type_id").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("left_over").over(before), F.lit(0))
    return days.withColumn("peak_trips", F.col("above") + carried).where("begun > 0").select("industry_type_id", "pickup_date", "peak_trips", "peak_at")


def profile_raw_columns(inputs: TripInputs) -> DataFrame:
    """Rows, NULLs and exact numbers of distinct values of every raw column, per service and file month.

    Each column is grouped by its own values, so a task holds those of one
    column and not of a whole table. -0.0 counts as 0.0 and all NaN as one
    value; text is compared exactly.
    """
    values = []
    for s in SERVICE_ORDER:
        raw = inputs.raw(s)
        for c in raw.columns:
            if c.lower() == "yearmonth":
                continue
            groups = raw.groupBy("yearmonth", F.col(c).alias("value")).agg(F.count("*").alias("n"))
            filled = F.col("value").isNotNull().alias("filled")
            values.append(groups.select(F.lit(s).alias("service"), "yearmonth", F.lit(c.lower()).alias("column_name"), "n", filled))
    return _union(values).groupBy("service", "yearmonth", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("filled"), 0).otherwise(F.col("n"))).alias("null_rows"),
        F.count_if("filled").alias("distinct_values"),
    )


def exact_quantiles(values: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys``, interpolated linearly between neighbours; NULLs don't count.

    Equal values are counted before they are sorted, and a group is read as a
    sorted stream, so a group of any size fits. ``shares`` names each quantile.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    placed = counts.withColumns({"upto": F.sum("n").over(group.orderBy(value)), "total": F.sum("n").over(group)})

    def at(place):
        return F.max(F.when((F.col("upto") - F.col("n") <= place) & (place < F.col("upto")), F.col(value)))

    quantiles = []
    for name, share in shares.items():
        place = (F.col("total") - 1) * F.lit(share)
        low, high, part = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        quantiles.append((low + (high - low) * part).alias(name))
    return placed.groupBy(*keys).agg(*quantiles)


def fare_benchmarks(inputs: TripInputs) -> DataFrame:
    """Quartiles of the fare, per trip and per hour under way, between every two zones, of trips paid by card or in cash."""
    route = ["industry_type_id", "pickup_locationid", "dropoff_locationid"]
    trips = _union([
        inputs.valid(s).select(_industry(s), *route[1:], "payment_type", "pickup_datetime", "dropoff_datetime", F.col("fare_amount").cast("double").alias("fare"))
        for s in ("yellow", "green")
    ]).where("payment_type in (1, 2)")
    hours = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 3.6e9
    amounts = {"fare": F.col("fare"), "hourly": F.when(hours > 0, F.col("fare") / hours)}
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), amount.alias("amount")) for kind, amount in amounts.items()])
    listed = trips.select(*route, F.explode(kinds).alias("a")).select(*route, "a.*")
    quartiles = exact_quantiles(listed, [*route, "kind"], "amount", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    counts = trips.groupBy(*route).agg(F.count("*").alias("p50")).select(*route, F.lit("trips").alias("kind"), F.lit(None).alias("p25"), "p50", F.lit(None).alias("p75"))

    def of(kind: str, quartile: str):
        return F.max(F.when(F.col("kind") == kind, F.col(quartile)))

    columns = [of(kind, quartile).alias(f"{kind}_{quartile}") for kind in ("fare", "hourly") for quartile in ("p25", "p50", "p75")]
    return quartiles.unionByName(counts).groupBy(*route).agg(of("trips", "p50").cast("long").alias("trips"), *columns)
