"""Quality rules: tag each row with the names of the rules it breaks.

A rule is ``(name, condition)``; a TRUE condition means the row breaks it,
while a NULL condition (a comparison with a NULL operand) does not fire.
Arrays are always arrays, empty when nothing fires, never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN = "quality_warn"
DROP = "quality_drop"
FIXES = "fixes_applied"
TAG_COLUMNS = (WARN, DROP, FIXES)


def rule_names(rules: Sequence[tuple[str, Column]]) -> list[str]:
    return [name for name, _ in rules]


def violation_array(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition is TRUE, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def metered_rules(as_of: Column) -> tuple[list, list]:
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    warn = [
        ("pickup_datetime_null", p.isNull()),
        ("dropoff_datetime_null", d.isNull()),
        ("fare_amount_negative", F.col("fare_amount") < 0),
        ("passenger_count_zero", F.col("passenger_count") == 0),
        ("trip_distance_negative", F.col("trip_distance") < 0),
        ("total_amount_negative", F.col("total_amount") < 0),
    ]
    drop = [
        ("pickup_datetime_invalid", p > as_of),
        ("dropoff_datetime_invalid", d > as_of),
        ("pickup_dropoff_invalid", p > d),
        ("fare_amount_null", F.col("fare_amount").isNull()),
        ("total_amount_null", F.col("total_amount").isNull()),
    ]
    return warn, drop


def for_hire_rules(as_of: Column) -> tuple[list, list]:
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    warn = [
        ("pickup_datetime_null", p.isNull()),
        ("dropoff_datetime_null", d.isNull()),
        ("pickup_locationid_negative", F.col("pickup_locationid") < 0),
        ("dropoff_locationid_negative", F.col("dropoff_locationid") < 0),
    ]
    drop = [
        ("pickup_datetime_invalid", p > as_of),
        ("dropoff_datetime_invalid", d > as_of),
        ("pickup_dropoff_invalid", p > d),
    ]
    return warn, drop


def tag_rules(df: DataFrame, warn_rules, drop_rules) -> DataFrame:
    """Append ``quality_warn``, ``quality_drop`` and an empty ``fixes_applied``."""
    return df.withColumns(
        {
            WARN: violation_array(warn_rules),
            DROP: violation_array(drop_rules),
            FIXES: F.array().cast("array<string>"),
        }
    )


def is_clean() -> Column:
    return (F.size(F.col(WARN)) == 0) & (F.size(F.col(DROP)) == 0)


def keep_valid(tagged: DataFrame) -> DataFrame:
    """Rows breaking no rule (warn and drop reject alike), arrays removed."""
    return tagged.where(is_clean()).drop(*TAG_COLUMNS)


def keep_quarantined(tagged: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with all three arrays kept."""
    return tagged.where(~is_clean())
