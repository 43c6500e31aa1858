"""Column expressions: pure functions from Columns to a Column, all JVM-side."""

from .codes import decode_payment_type, decode_rate_code, decode_trip_type, decode_vendor
from .keys import NULL_KEY_TEXT, epoch_key, surrogate_key
from .calendar import calendar_parts, minutes_in_month, month_of, year_of, month_start
from .zones import CITY_BOROUGHS, classify_borough, relabel_service_zone

__all__ = [
    "decode_payment_type",
    "decode_rate_code",
    "decode_trip_type",
    "decode_vendor",
    "NULL_KEY_TEXT",
    "epoch_key",
    "surrogate_key",
    "calendar_parts",
    "minutes_in_month",
    "month_of",
    "year_of",
    "month_start",
    "CITY_BOROUGHS",
    "classify_borough",
    "relabel_service_zone",
]
