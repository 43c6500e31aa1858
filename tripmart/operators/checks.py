"""Table-level data checks that count failing rows.

Each check returns a small DataFrame (one row per checked column) computed
by aggregation, so checking a billion-row fact moves only per-value counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import bounded_broadcast


class DataCheckFailure(RuntimeError):
    """An error-level data check failed."""


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values occurring more than once: how many, and on how many rows."""
    repeats = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return repeats.agg(
        F.count(F.lit(1)).cast("long").alias("failing_values"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failing_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failing_values", "failing_rows")


def check_not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias("null_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "null_rows"
    )


def parent_keys(parent: DataFrame, field: str) -> DataFrame:
    """Distinct key values of a parent, marked for broadcast if proven small."""
    return bounded_broadcast(parent.select(F.col(field).alias("_value")).distinct())


def check_relationship(
    child: DataFrame,
    table: str,
    column: str,
    parent: DataFrame,
    parent_table: str,
    field: str,
    severity: str = "warn",
    small_parent: bool = True,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``parent.field``.

    The child is first reduced to one row per value (partial aggregation),
    so the anti join only sees distinct keys.  Small parents are broadcast
    after a size check; for one that grows with the data see
    ``check_shared_parent``.  ``keys`` (from ``parent_keys``) lets several
    checks share one prepared key set and its size check.
    """
    if not small_parent:
        return check_shared_parent([(child, table, column)], parent, parent_table, field, severity)
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).count()
    orphans = values.join(parent_keys(parent, field) if keys is None else keys, "_value", "left_anti")
    return orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("orphan_rows")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(parent_table).alias("parent_table"),
        "orphan_rows",
        F.lit(severity).alias("severity"),
    )


def check_shared_parent(
    children: Sequence[tuple[DataFrame, str, str]], parent: DataFrame, parent_table: str, field: str, severity: str = "warn"
) -> DataFrame:
    """``check_relationship`` of every ``(child, table, column)`` with one parent that grows with the data.

    The values of all columns and of the parent are grouped once, and a group
    without a parent row counts its orphans.  No side is sorted or held for a
    join, so a task needs memory for the groups of its partition only.
    """
    sides = [parent.select(F.col(field).alias("_value"), F.lit(-1).alias("_side"))]
    sides += [child.select(F.col(column).alias("_value"), F.lit(i).alias("_side")) for i, (child, _, column) in enumerate(children)]
    counts = [F.count_if(F.col("_side") == i).alias(f"c{i}") for i in range(len(children))]
    groups = union_all(sides).where(F.col("_value").isNotNull()).groupBy("_value").agg(F.min("_side").alias("_first"), *counts)
    orphans = groups.where(F.col("_first") >= 0).agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("long").alias(f"c{i}") for i in range(len(children))])
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent_table).alias("parent_table"), F.col(f"c{i}").alias("orphan_rows"))
        for i, (_, table, column) in enumerate(children)
    ]
    return orphans.select(F.explode(F.array(*rows)).alias("r")).select("r.*", F.lit(severity).alias("severity"))


def check_expressions(df: DataFrame, table: str, checks: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Rows failing each ``(column, check_name, predicate)``, all in one pass.

    ``not_null`` predicates fail on NULL; for other predicates a NULL result
    (a NULL operand) does not fail.
    """
    aggs = []
    for i, (column, name, pred) in enumerate(checks):
        failing = F.col(column).isNull() if name == "not_null" else ~F.coalesce(pred, F.lit(True))
        aggs.append(F.count_if(failing).cast("long").alias(f"c{i}"))
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("check_name"), F.col(f"c{i}").alias("failing_rows"))
                for i, (column, name, _) in enumerate(checks)
            ]
        )
    ).alias("r")
    return row.select(stacked).select(F.lit(table).alias("table_name"), "r.column_name", "r.check_name", "r.failing_rows")


def check_row_count(df: DataFrame, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(table).alias("table_name"),
        "row_count",
        F.when(F.col("row_count") > 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
