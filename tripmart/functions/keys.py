"""Deterministic keys computed from a row's own values (no lookups)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL part of a hashed key, so NULLs hash stably.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols) -> Column:
    """MD5 hex of the parts as text joined by ``-``; NULL parts use a sentinel.

    Order-sensitive and NULL-safe; timestamps render as ``yyyy-MM-dd HH:mm:ss``
    in the (UTC) session time zone, so keys are stable across runs.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit(NULL_KEY_TEXT)))
    return F.md5(F.concat_ws("-", *parts))


def epoch_key(col) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC."""
    col = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(col.cast("timestamp"))
