"""Files delivered again: stored trips, the corrected fact and the change reports. All trips are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripmart.plans import redeliveries
from tripmart.plans.incremental import FACT_KEY_COLUMNS
from tripmart.sources.deliveries import TRIP_COLUMNS, DeliveredTrips, trips_in_force
from tripmart.sources.layers import Layers

AS_OF = "2022-06-01 00:00:00"
DELIVERIES = "delivery_id bigint, sender bigint, service string, yearmonth bigint, arrived_at timestamp"
TRIPS = (
    "delivery_id bigint, dispatching_base_num string, affiliated_base_number string, hvfhs_license_num string,"
    " pickup_datetime timestamp, dropoff_datetime timestamp, pulocationid bigint, dolocationid bigint, sr_flag bigint"
)


def made_up(seed: int) -> tuple[list[tuple], dict[int, list[tuple]]]:
    """Three deliveries each of many small files that share trips, with ties in arrival, repeats and faults."""
    rng = random.Random(seed)
    start = datetime(2021, 1, 5, 8)

    def trip(service: str) -> tuple:
        pickup = rng.choice([None, *(start + timedelta(minutes=10 * k) for k in range(6))])
        dropoff = start + timedelta(minutes=rng.choice([5, 30, 60]))
        bases = (rng.choice(["B1", " b1", "B2"]), rng.choice(["B1", "B3", "", None]), None) if service == "fhv" else ("B9", None, rng.choice(["HV1", "HV2"]))
        return (*bases, pickup, dropoff, rng.choice([None, 7, -1, 9]), 3, None)

    deliveries, rows, ids = [], {}, iter(rng.sample(range(1000), 60))
    for sender in (1, 2):
        for service in ("fhv", "fhvhv"):
            for month in (202101, 202102, 202104):
                current = []
                for _ in range(rng.randint(1, 3)):
                    current = [row for row in current if rng.random() < 0.8] + [trip(service) for _ in range(rng.randint(0, 4))]
                    current += current[:1]
                    number = next(ids)
                    deliveries.append((number, sender, service, month, start + timedelta(days=rng.randint(0, 3))))
                    rows[number] = current if rng.random() < 0.9 else []
    return deliveries, rows


def frames(spark, deliveries, rows):
    flat = [(number, *row) for number in rows for row in rows[number]]
    return spark.createDataFrame(deliveries, DELIVERIES), spark.createDataFrame([*flat, (5000, *flat[0][1:])], TRIPS)


def in_force(deliveries):
    last = {}
    for delivery in deliveries:
        last[delivery[1:4]] = max(last.get(delivery[1:4], delivery), delivery, key=lambda d: (d[4], d[0]))
    return last


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_deliveries_leaves_the_same_trips_and_fact(spark, seed):
    deliveries, rows = made_up(seed)
    expected = Counter((*file, d[0], *row) for file, d in in_force(deliveries).items() for row in rows[d[0]])
    layers, shuffled = Layers(spark), random.Random(seed).sample(deliveries, len(deliveries))
    _, trips = frames(spark, deliveries, rows)
    store = DeliveredTrips(layers, "delivered_test", f"trips_{seed}")
    for batch in (shuffled[:10], shuffled[10:], shuffled[5:15]):
        store.apply(spark.createDataFrame(batch, DELIVERIES), trips)
        fact = redeliveries.correct_for_hire_fact(layers, store, AS_OF, "delivered_test", f"fact_{seed}")
    assert Counter(map(tuple, store.in_force().collect())) == expected
    assert Counter(map(tuple, trips_in_force(*frames(spark, deliveries, rows)).collect())) == expected
    rebuilt = redeliveries.for_hire_fact(store.in_force(), AS_OF).select(*fact.columns)
    assert Counter(map(tuple, fact.collect())) == Counter(map(tuple, rebuilt.collect()))
    # The plain rule: a valid trip counts once, under the smallest month that holds it.
    months = {}
    for (_, service, month), delivery in in_force(deliveries).items():
        for *_, pickup, dropoff, start, end, _ in rows[delivery[0]]:
            if pickup and pickup <= dropoff and start != -1:
                key = (service, pickup, dropoff, start, end)
                months[key] = min(month, months.get(key, month))
    counted = fact.groupBy("industry_type_id", "yearmonth").agg(F.sum("trip_count").alias("n")).collect()
    assert {(r[0], r[1]): r[2] for r in counted} == Counter((2 if key[0] == "fhv" else 3, month) for key, month in months.items())


def test_correction_writes_only_months_it_changes(spark):
    trip = ("B1", None, None, datetime(2021, 1, 5, 8), datetime(2021, 1, 5, 9), 7, 9, None)
    other, third = (*trip[:5], 8, 9, None), (*trip[:5], 6, 9, None)
    files = [(1, 1, "fhv", 202101, datetime(2021, 2, 1)), (2, 1, "fhv", 202102, datetime(2021, 3, 1)), (3, 2, "fhv", 202103, datetime(2021, 4, 1))]
    again = [(4, 1, "fhv", 202101, datetime(2021, 5, 1))]
    _, trips = frames(spark, files, {1: [trip, other], 2: [trip], 3: [third], 4: [other]})
    layers = Layers(spark)
    store = DeliveredTrips(layers, "delivered_test", "few_trips")
    written = []
    for batch in (files, again):
        store.apply(spark.createDataFrame(batch, DELIVERIES), trips)
        fact = redeliveries.correct_for_hire_fact(layers, store, AS_OF, "delivered_test", "few_fact")
        table = spark.table(layers.stored("delivered_test", "few_fact"))
        written.append({name.split("yearmonth=")[1] for name in table.inputFiles()})
    # The withdrawn trip goes on under the later month that still holds it.
    assert sorted((r["pickup_locationid"], r["yearmonth"]) for r in fact.collect()) == [(6, 202103), (7, 202102), (8, 202101)]
    kept = written[0] & written[1]
    assert {name[:6] for name in kept} == {"202103"}


def test_changes_between_deliveries_count_copies(spark):
    deliveries, rows = made_up(7)
    got = {r["delivery_id"]: tuple(r)[1:] for r in redeliveries.redelivery_changes(*frames(spark, deliveries, rows)).collect()}
    files = {}
    for delivery in sorted(deliveries, key=lambda d: (d[4], d[0])):
        files.setdefault(delivery[1:4], [None]).append(delivery[0])
    expected = {}
    for order in files.values():
        for before, now in zip(order, order[1:]):
            old, new = Counter(rows.get(before, [])), Counter(rows[now])
            kept = (old & new).total()
            expected[now] = (before, kept, new.total() - kept, old.total() - kept, new.total() - len(new))
    assert got == expected


def test_affiliations_are_compared_with_the_last_month_that_has_any(spark):
    deliveries, rows = made_up(9)
    used = {}
    for (_, service, month), delivery in in_force(deliveries).items():
        for base, affiliated, licence, *_ in rows[delivery[0]]:
            affiliation = ((affiliated if service == "fhv" else licence) or "").strip().upper()
            if affiliation:
                used.setdefault((service, base.strip().upper()), {}).setdefault(month, set()).add(affiliation)
    expected = set()
    for (service, base), months in used.items():
        for before, now in zip(sorted(months), sorted(months)[1:]):
            expected |= {(service, base, now, a, before, "started") for a in months[now] - months[before]}
            expected |= {(service, base, now, a, before, "ended") for a in months[before] - months[now]}
    got = redeliveries.base_affiliation_changes(trips_in_force(*frames(spark, deliveries, rows))).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected


def test_missing_affiliations_come_from_the_last_trip_before(spark):
    deliveries, rows = made_up(12)
    trips = [(d[0], *row) for file, d in in_force(deliveries).items() if file[1] == "fhv" for row in rows[d[0]]]
    spelled = lambda text: (text or "").strip().upper() or None
    expected = []
    for number, base, affiliated, _, pickup, *rest in trips:
        own, found = spelled(affiliated), None
        if not own and pickup and spelled(base):
            used = [(p, spelled(a)) for _, b, a, _, p, *_ in trips if spelled(a) and p and p <= pickup and spelled(b) == spelled(base)]
            found = min((a for p, a in used if p == max(p for p, _ in used)), default=None)
        expected.append((number, base, affiliated, pickup, *rest, own or found, found is not None))
    got = redeliveries.fill_missing_affiliations(trips_in_force(*frames(spark, deliveries, rows))).collect()
    assert any(row[-1] for row in expected) and Counter(map(tuple, got)) == Counter(expected)


def test_bases_are_grouped_through_others(spark):
    """Made-up affiliations: a chain of twenty bases, a pair in another month, and a base by itself."""
    names = [f"B{k:02}" for k in range(21)]
    random.Random(3).shuffle(names)
    links = [(202101, a, f" {b.lower()}") for a, b in zip(names, names[1:])] * 2 + [(202102, "B00", "B20"), (202102, "B05", None), (202102, None, "B05"), (202102, "", "")]
    schema = "yearmonth bigint, dispatching_base_num string, affiliated_base_number string"
    got = redeliveries.base_groups(spark.createDataFrame(links, schema).withColumn("service", F.lit("fhv"))).collect()
    chain = {(202101, name, "B00", 21, 40) for name in names}
    assert set(map(tuple, got)) == chain | {(202102, "B00", "B00", 2, 1), (202102, "B20", "B00", 2, 1), (202102, "B05", "B05", 1, 1)}


def test_no_deliveries(spark):
    nothing = spark.createDataFrame([], DELIVERIES), spark.createDataFrame([], TRIPS)
    layers = Layers(spark)
    store = DeliveredTrips(layers, "delivered_test", "no_trips")
    assert store.apply(*nothing).count() == 0
    fact = redeliveries.correct_for_hire_fact(layers, store, AS_OF, "delivered_test", "no_fact")
    assert fact.count() == 0 and set(FACT_KEY_COLUMNS) < set(fact.columns)
    assert redeliveries.redelivery_changes(*nothing).count() == 0
    assert set(TRIP_COLUMNS) < set(store.in_force().columns)
