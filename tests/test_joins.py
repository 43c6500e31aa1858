"""Narrowing a join on times to the days that both sides have."""

from __future__ import annotations

from datetime import datetime

from tripmart.operators.joins import on_days_of


def test_rows_of_other_days_are_left_out(spark):
    rows = [(1, datetime(2021, 1, 1, 0, 0)), (2, datetime(2021, 1, 1, 23, 59)), (3, datetime(2021, 1, 2)), (4, None), (4, None)]
    stored = spark.createDataFrame(rows, "id int, at timestamp")
    new = spark.createDataFrame([(datetime(2021, 1, 1, 12, 0),), (None,), (datetime(2021, 1, 1, 13, 0),)], "seen timestamp")
    near = on_days_of(stored, "at", new, "seen")
    assert near.columns == ["id", "at"]
    assert sorted(r.id for r in near.collect()) == [1, 2, 4, 4]
    assert on_days_of(stored, "at", new.where("false"), "seen").count() == 0
