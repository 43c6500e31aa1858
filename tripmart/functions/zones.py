"""Zone label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five city boroughs, spelled exactly as in the zone lookup.
CITY_BOROUGHS = ("Queens", "Bronx", "Brooklyn", "Manhattan", "Staten Island")


def relabel_service_zone(col) -> Column:
    """Every ``Boro`` becomes ``Green`` (case-sensitive); NULL stays NULL."""
    col = F.col(col) if isinstance(col, str) else col
    return F.replace(col, F.lit("Boro"), F.lit("Green"))


def classify_borough(col) -> Column:
    """``NYC`` for a city borough, ``Unknown`` for NULL or Unknown, else ``Non-NYC``."""
    col = F.col(col) if isinstance(col, str) else col
    return (
        F.when(col.isin(*CITY_BOROUGHS), F.lit("NYC"))
        .when(col.isNull() | (col == F.lit("Unknown")), F.lit("Unknown"))
        .otherwise(F.lit("Non-NYC"))
    )
