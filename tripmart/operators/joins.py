"""Join helpers that only broadcast a side whose size has been checked or is bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables at or under this many rows are shipped to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is returned
    unmarked so the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def on_days_of(rows: DataFrame, column: str, others: DataFrame, other_column: str | None = None) -> DataFrame:
    """Those ``rows`` whose time ``column`` falls on a day that ``others`` has too; a missing time is a day of its own.

    Rows that share a time share its day, so this narrows a join on times
    before anything is shuffled. Days are few, and are broadcast.
    """

    def day(name: str):
        return F.coalesce(F.unix_date(F.to_date(name)), F.lit(-(2**31))).alias("_day")

    days = others.select(day(other_column or column)).distinct()
    return rows.withColumn("_day", day(column)).join(F.broadcast(days), "_day", "left_semi").drop("_day")
