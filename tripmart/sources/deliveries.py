"""For-hire trips delivered file by file, some of them again in corrected form.

A file is the trips of one sender, service and file month. The delivery in
force is the one that arrived last (the largest id of those that arrived
together); it replaces the earlier ones whole, even if it has no rows.

The rows of every delivery are written once and never changed. A small ledger
says which delivery of each file is in force, and switching to the next ledger
is what makes a delivery count. So a stopped run leaves nothing half done,
files that were not delivered again are never rewritten, and what changed
between two ledgers can be told later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import refresh
from ..operators.joins import bounded_broadcast
from ..session import checkpoint_dir, ensure_utc, new_run_id
from .layers import Layers

FILE = ("sender", "service", "yearmonth")
TRIP_COLUMNS = (
    "dispatching_base_num",
    "affiliated_base_number",
    "hvfhs_license_num",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "sr_flag",
)
LEDGER = "sender bigint, service string, yearmonth bigint, delivery_id bigint, arrived_at timestamp, load string"


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The delivery in force of every file, with the columns of ``deliveries``."""
    last = F.max_by(F.struct(*deliveries.columns), F.struct("arrived_at", "delivery_id"))
    return deliveries.groupBy(*FILE).agg(last.alias("last")).select("last.*")


def trips_in_force(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """All rows of the deliveries in force, with their file; nothing is stored."""
    files = bounded_broadcast(latest_deliveries(deliveries).select("delivery_id", *FILE))
    return trips.join(files, "delivery_id").select(*FILE, "delivery_id", *TRIP_COLUMNS)


class DeliveredTrips:
    """The stored trips in force, as the view ``layer.name`` over all rows and the ledger."""

    def __init__(self, layers: Layers, layer: str = "delivered", name: str = "for_hire_trips"):
        ensure_utc(layers.spark)
        self.layers, self.layer, self.name = layers, layers.ensure(layer), name
        self.rows, self.ledger_name = f"{name}_rows", f"{name}_deliveries"

    def ledger(self) -> DataFrame:
        """One row per file: its delivery in force, and the load that brought it."""
        if self.layers.exists(self.layer, self.ledger_name):
            return self.layers.read(self.layer, self.ledger_name)
        return self.layers.spark.createDataFrame([], LEDGER)

    def apply(self, deliveries: DataFrame, trips: DataFrame) -> DataFrame:
        """Take in some deliveries with their trips, in any order and any batches; returns the trips in force.

        Deliveries already in force, and those that a later one replaces, add
        nothing. Trips whose delivery is not among ``deliveries`` are left out.
        """
        checkpoint_dir(self.layers.spark)
        known, load = self.ledger(), new_run_id()
        arriving = deliveries.select(*FILE, "delivery_id", "arrived_at", F.lit(load).alias("load"))
        arriving = arriving.join(known, "delivery_id", "left_anti")
        current = latest_deliveries(known.unionByName(arriving)).checkpoint()
        fresh = bounded_broadcast(current.where(F.col("load") == load).select("delivery_id", "yearmonth", "load"))
        rows = trips.select("delivery_id", *TRIP_COLUMNS).join(fresh, "delivery_id")
        refresh.append_rows(self.layers, rows, self.layer, self.rows, ["yearmonth", "load"])
        self.layers.publish_table(current, self.layer, self.ledger_name)
        files, columns = ", ".join(f"d.{c}" for c in (*FILE, "delivery_id")), ", ".join(f"r.{c}" for c in TRIP_COLUMNS)
        self.layers.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.layer}`.`{self.name}` AS SELECT {files}, {columns}"
            f" FROM `{self.layer}`.`{self.rows}` r JOIN `{self.layer}`.`{self.ledger_name}` d"
            " ON r.delivery_id = d.delivery_id AND r.load = d.load AND r.yearmonth = d.yearmonth"
        )
        return self.in_force()

    def in_force(self) -> DataFrame:
        return self.layers.spark.table(f"`{self.layer}`.`{self.name}`")

    def changed_trips(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Trips that one ledger has more or fewer copies of than the other, with ``copies`` gained (or lost, if negative).

        Only deliveries that came or went are read, and trips that a
        corrected file merely repeats cancel out.
        """
        sides = [ledger.select("delivery_id", "load", "service", "yearmonth", F.lit(sign).alias("sign")) for ledger, sign in ((before, -1), (after, 1))]
        moved = sides[0].unionByName(sides[1]).groupBy("delivery_id", "load", "service", "yearmonth").agg(F.sum("sign").alias("sign")).where("sign != 0")
        rows = self.layers.read(self.layer, self.rows).join(bounded_broadcast(moved), ["delivery_id", "load", "yearmonth"])
        return rows.groupBy("service", "yearmonth", *TRIP_COLUMNS).agg(F.sum("sign").alias("copies")).where("copies != 0")
