"""Keep one survivor per group of repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``df`` with each row's place in its ``keys`` group (NULLs equal) by ``order``, from 1.

    Every ordering column sorts ascending with NULLs last, so the places are
    deterministic whatever the partitioning.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(name, F.row_number().over(w))


def dedup_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group (NULLs equal): the smallest by ``order``.

    ``row_number() = 1`` plans as a window group limit that also runs before
    the shuffle, so a hot group is cut to one row per input partition before
    it moves.
    """
    return rank_rows(df, keys, order, "_survivor_rank").where(F.col("_survivor_rank") == 1).drop("_survivor_rank")
