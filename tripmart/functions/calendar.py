"""Calendar helpers over file months (``yyyymm`` longs) and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_of(yearmonth) -> Column:
    return (_c(yearmonth) / 100).cast("long")


def month_of(yearmonth) -> Column:
    return (_c(yearmonth) % 100).cast("long")


def month_start(yearmonth) -> Column:
    return F.make_date(year_of(yearmonth).cast("int"), month_of(yearmonth).cast("int"), F.lit(1))


def minutes_in_month(yearmonth) -> Column:
    """Minutes from a month's first midnight to the next month's (no DST)."""
    start = month_start(yearmonth)
    return (F.datediff(F.add_months(start, 1), start) * F.lit(1440)).cast("long")


def calendar_parts(ts) -> dict:
    """Year, month, day, hour, minute and weekday (1 = Sunday) as longs."""
    ts = _c(ts)
    return {
        "year": F.year(ts).cast("long"),
        "month": F.month(ts).cast("long"),
        "day": F.dayofmonth(ts).cast("long"),
        "hour": F.hour(ts).cast("long"),
        "minute": F.minute(ts).cast("long"),
        "weekday": F.dayofweek(ts).cast("long"),
    }
