"""Decoders from trip codes to their published labels.

Unknown codes and NULL both give ``EMPTY``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY = "EMPTY"

# Payment type codes and labels.
PAYMENT_TYPES = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}
# Final rate codes and labels.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
# Green trip types.
TRIP_TYPES = {1: "Street-hail", 2: "Dispatch"}
# Technology providers that report the trips (vendor ids).
VENDORS = {1: "Creative Mobile Technologies and LLC", 2: "VeriFone Inc."}


def _decode(col: Column, labels: dict) -> Column:
    expr = None
    for code, label in labels.items():
        expr = F.when(col == code, F.lit(label)) if expr is None else expr.when(col == code, F.lit(label))
    return expr.otherwise(F.lit(EMPTY))


def decode_payment_type(col: Column) -> Column:
    return _decode(col, PAYMENT_TYPES)


def decode_rate_code(col: Column) -> Column:
    return _decode(col, RATE_CODES)


def decode_trip_type(col: Column) -> Column:
    return _decode(col, TRIP_TYPES)


def decode_vendor(col: Column) -> Column:
    return _decode(col, VENDORS)
