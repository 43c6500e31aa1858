"""Publishing: a new version replaces the old one whole, and views serve every session."""

from __future__ import annotations

import threading

from tripmart.jobs import report_jobs, staging_jobs
from tripmart.sources import load
from tripmart.sources.layers import Layers
from tripmart.sources.raw import read_raw_trips

SCHEMA = "trips bigint, yearmonth bigint"


def test_republished_table_has_only_its_new_partitions(spark):
    layers = Layers(spark)
    layers.publish_table(spark.createDataFrame([(1, 202101), (2, 202102)], SCHEMA), "layer_test", "facts", ["yearmonth"])
    layers.publish_table(spark.createDataFrame([(3, 202101)], SCHEMA), "layer_test", "facts", ["yearmonth"])
    assert [tuple(r) for r in layers.read("layer_test", "facts").collect()] == [(3, 202101)]
    assert spark.sql(f"SHOW PARTITIONS {layers.stored('layer_test', 'facts')}").count() == 1


def test_readers_always_find_a_whole_version(spark):
    """A reader in a loop sees one version or the other while the table is published again and again."""
    layers, other = Layers(spark), spark.newSession()
    versions = [spark.createDataFrame([(k, month) for month in (202101, 202102)], SCHEMA) for k in range(6)]
    layers.publish_table(versions[0], "layer_test", "switched", ["yearmonth"])
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append([r["trips"] for r in other.table("layer_test.switched").collect()])

    reader = threading.Thread(target=read)
    reader.start()
    for version in versions[1:]:
        layers.publish_table(version, "layer_test", "switched", ["yearmonth"])
    done.set()
    reader.join()
    assert len(seen) > 1 and all(len(rows) == 2 and len(set(rows)) == 1 for rows in seen)
    # A failed read would have ended the reader early.
    assert seen[-1][0] > 0


def test_raw_tables_load_twice_and_describe_their_columns(spark, small_dir):
    layers = Layers(spark)
    for _ in range(2):
        table = load.load_day_partitioned(layers, read_raw_trips(spark, small_dir, "fhv"), "fhv", "raw_test")
    raw = read_raw_trips(spark, small_dir, "fhv")
    assert table.drop("pickup_date").exceptAll(raw).count() == raw.exceptAll(table.drop("pickup_date")).count() == 0
    described = {c.name: c.description for c in spark.catalog.listColumns("raw_test.raw_fhv_trips")}
    assert set(described) == {*raw.columns, "pickup_date"} and all(described.values())
    assert described["pickup_datetime"] == load.DESCRIPTIONS["pickup_datetime"]


def test_industry_report_of_another_year_leaves_no_old_months(spark, small_dir):
    report_jobs.monthly_trips_by_industry(spark, small_dir, current_year=2020)
    report = report_jobs.monthly_trips_by_industry(spark, small_dir, current_year=2021)
    assert {r["yearmonth"] // 100 for r in report.select("yearmonth").collect()} == {2021}


def test_staging_views_are_seen_by_other_sessions(spark, small_dir):
    staged = staging_jobs.stage_green_trips(spark, small_dir)
    zones = staging_jobs.stage_zones(spark, small_dir)
    other = spark.newSession()
    assert other.table("staging.stage_green_trips").count() == staged.count() > 0
    assert other.table("staging.stage_zones").count() == zones.count()


def test_rows_that_come_by_month_are_written_where_they_are(spark, tmp_path):
    """A table read by month and written by month again needs no shuffle, so every file comes from one reading task."""
    layers = Layers(spark, str(tmp_path))
    rows = spark.range(600).selectExpr("id", "cast(202101 + id % 3 as bigint) as yearmonth")
    stored = layers.publish_table(rows, "grouped_test", "source", ["yearmonth"])
    copied = layers.publish_table(stored.where("id >= 300"), "grouped_test", "copy", ["yearmonth"], grouped=True)
    assert sorted(map(tuple, copied.collect())) == sorted((k, 202101 + k % 3) for k in range(300, 600))
    files = [f for f in copied.inputFiles()]
    assert len(files) <= len(stored.inputFiles()) and all(f.endswith(".zstd.parquet") for f in files)
