"""Zone flow rank: the stationary share of a damped random walk over trips.

Nodes are the zones of the lookup; the weight of edge (a, b) is the number
of valid trips picked up in ``a`` and dropped off in ``b``.  The walk follows
an edge with probability ``damping`` (in proportion to its weight) and
otherwise jumps to a uniformly chosen zone; a zone with no outgoing trip
spreads its whole share uniformly.  The result is the unique fixed point
``r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/out(a) + dangling/N)``.

The trips are reduced to one row per zone pair on the cluster (partial
aggregation), so the iteration works on at most N x N edge rows with N the
fixed size of the zone table; each step is a join and an aggregation, and the
lineage is cut with a checkpoint every few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import checkpoint_dir


def flow_edges(trips: DataFrame, nodes: DataFrame) -> DataFrame:
    """Trip counts per (pickup zone, dropoff zone), both ends in ``nodes``."""
    ids = bounded_broadcast(nodes.select(F.col("locationid").alias("id")))
    pairs = trips.groupBy(F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst")).agg(
        F.sum("trip_count").cast("double").alias("w")
    )
    pairs = pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return pairs.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")


def zone_flow_rank(
    trips: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_steps: int = 500,
    steps_per_check: int = 10,
) -> DataFrame:
    """``(locationid, rank)`` for every node, ranks summing to 1.

    Raises ``ArithmeticError`` if the ranks still move after ``max_steps``.
    """
    spark = trips.sparkSession
    checkpoint_dir(spark)
    nodes = nodes.select(F.col("locationid").cast("long").alias("locationid")).distinct()
    nodes = bounded_broadcast(nodes).checkpoint(eager=True)
    n = nodes.count()
    edges = flow_edges(trips, nodes)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    moves = (
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(eager=True)
    )
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    teleport = (1.0 - damping) / n
    # Sums over the fixed-size node table (at most N + 1 rows), not over trips.
    everyone = Window.partitionBy()
    step = 0
    while step < max_steps:
        previous = ranks
        for _ in range(steps_per_check):
            # One read of the previous ranks per step: a zone with no outgoing
            # edge lands in the NULL destination group, whose total is the
            # dangling share spread over every zone.
            sent = ranks.withColumnRenamed("locationid", "src").join(moves, "src", "left")
            received = sent.groupBy("dst").agg(
                F.sum(F.when(F.col("dst").isNull(), F.col("rank")).otherwise(F.col("rank") * F.col("p"))).alias("flow")
            )
            both = nodes.join(received, nodes["locationid"] == received["dst"], "full_outer")
            spread = F.max(F.when(F.col("dst").isNull(), F.col("flow"))).over(everyone)
            ranks = (
                both.withColumn("spread", F.coalesce(spread, F.lit(0.0)))
                .where(F.col("locationid").isNotNull())
                .select(
                    "locationid",
                    (
                        F.lit(teleport)
                        + F.lit(damping)
                        * (F.coalesce(F.col("flow"), F.lit(0.0)) + F.col("spread") / F.lit(float(n)))
                    ).alias("rank"),
                )
            )
            step += 1
        ranks = ranks.checkpoint(eager=True)
        change = (
            ranks.join(previous.select("locationid", F.col("rank").alias("before")), "locationid")
            .agg(F.sum(F.abs(F.col("rank") - F.col("before"))).alias("change"))
            .first()["change"]
        )
        if change < tolerance * steps_per_check:
            break
    else:
        raise ArithmeticError(f"ranks have not settled after {step} steps")
    return ranks.select("locationid", "rank")
