"""Refresh strategies on stored, month-partitioned tables."""

from __future__ import annotations

import pytest

from tripmart.operators import refresh
from tripmart.sources.layers import Layers

SCHEMA = "yearmonth bigint, industry_type string, trip_count bigint"


def _rows(df):
    return sorted(tuple(r) for r in df.select("yearmonth", "industry_type", "trip_count").collect())


def test_merge_replaces_matching_keys_and_keeps_the_rest(spark):
    layers = Layers(spark)
    target = spark.createDataFrame([(202001, "Green", 5), (202101, "Green", 6), (202101, "FHV", 7)], SCHEMA)
    source = spark.createDataFrame([(202101, "Green", 60), (202102, "Yellow", 8)], SCHEMA)
    layers.publish_table(target, "rpt_test", "merge_target", ["yearmonth"])
    out = refresh.merge_by_key(layers, source, "rpt_test", "merge_target", ["yearmonth", "industry_type"], "yearmonth")
    expected = [(202001, "Green", 5), (202101, "FHV", 7), (202101, "Green", 60), (202102, "Yellow", 8)]
    assert _rows(out) == expected
    again = refresh.merge_by_key(layers, source, "rpt_test", "merge_target", ["yearmonth", "industry_type"], "yearmonth")
    assert _rows(again) == expected


def test_merge_creates_a_missing_target_and_rejects_bad_keys(spark):
    layers = Layers(spark)
    source = spark.createDataFrame([(202101, "Green", 1)], SCHEMA)
    layers.drop("rpt_test", "merge_new")
    out = refresh.merge_by_key(layers, source, "rpt_test", "merge_new", ["yearmonth", "industry_type"], "yearmonth")
    assert _rows(out) == [(202101, "Green", 1)]
    with pytest.raises(refresh.RefreshError):
        refresh.merge_by_key(layers, source, "rpt_test", "merge_new", ["yearmonth", "no_such"], "yearmonth")
    with pytest.raises(refresh.RefreshError):
        refresh.merge_by_key(layers, source, "rpt_test", "merge_new", ["yearmonth", "yearmonth"], "yearmonth")
    repeated = spark.createDataFrame([(202101, "Green", 1), (202101, "Green", 2)], SCHEMA)
    with pytest.raises(refresh.RefreshError):
        refresh.merge_by_key(layers, repeated, "rpt_test", "merge_new", ["yearmonth", "industry_type"], "yearmonth")


def test_replace_range_drops_in_range_months_without_new_rows(spark):
    layers = Layers(spark)
    old = spark.createDataFrame([(202012, "Green", 1), (202101, "Green", 2), (202107, "Green", 3)], SCHEMA)
    layers.publish_table(old, "rpt_test", "range_target", ["yearmonth"])
    new = spark.createDataFrame([(202101, "Green", 20)], SCHEMA)
    out = refresh.replace_range(layers, new, "rpt_test", "range_target", "yearmonth", 202101, 202112)
    assert _rows(out) == [(202012, "Green", 1), (202101, "Green", 20)]
    again = refresh.replace_range(layers, new, "rpt_test", "range_target", "yearmonth", 202101, 202112)
    assert _rows(again) == [(202012, "Green", 1), (202101, "Green", 20)]


def test_truncate_reload_leaves_no_old_row(spark):
    layers = Layers(spark)
    layers.publish_table(spark.createDataFrame([(201901, "Green", 1)], SCHEMA), "rpt_test", "reload_target")
    fresh = spark.createDataFrame([(202101, "FHV", 2)], SCHEMA)
    assert _rows(refresh.truncate_reload(layers, fresh, "rpt_test", "reload_target")) == [(202101, "FHV", 2)]


def test_overwrite_partitions_touches_only_new_months(spark):
    layers = Layers(spark)
    layers.drop("rpt_test", "parts")
    first = spark.createDataFrame([(202101, "Green", 1), (202102, "Green", 2)], SCHEMA)
    refresh.overwrite_partitions(layers, first, "rpt_test", "parts", "yearmonth")
    second = spark.createDataFrame([(202102, "Green", 22), (202103, "Green", 3)], SCHEMA)
    out = refresh.overwrite_partitions(layers, second, "rpt_test", "parts", "yearmonth")
    assert _rows(out) == [(202101, "Green", 1), (202102, "Green", 22), (202103, "Green", 3)]
