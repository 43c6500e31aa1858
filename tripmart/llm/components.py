"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.store import checkpointed


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger (or its smaller) neighbours to the least node around it."""
    sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    if large:
        sides = sides.unionByName(sides.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = sides.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    tied = sides.join(least, "node")
    if large:
        return tied.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    return tied.select(F.explode(F.array("near", "node")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node is either tied to one smaller node or has nodes tied to it, not both."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("centre")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("tied"), F.lit(1).alias("centre")),
    )).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("centre").alias("centre"))
    return nodes.where("tied + centre > 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component_id).

    ``links`` has two id columns, a and b, in any order and with repeats.
    Nodes without a link don't occur in the result, nor do links to null.
    Every pass is checkpointed, so the plan stays short and lost executors
    cost at most one pass.
    """
    links = links.where("a != b").select("a", "b")
    while True:
        links = checkpointed(_stars(_stars(links, large=True), large=False))
        if _settled(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
            )
