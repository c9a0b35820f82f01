"""Connected components of link tables, without collecting links or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Group nodes joined by ``links`` (``a``, ``b``, whole numbers): ``node``, ``component``.

    ``component`` is one node of the group.  Nodes without a link to another
    node are left out.  Every round points each node to the neighbour that
    comes first in an order drawn anew for the round, and goes on with the
    links between the nodes pointed to, so the number of nodes shrinks by a
    constant factor on chains as well as on stars.
    """
    spark = links.sparkSession
    left = stored(links.filter("a != b").select("a", "b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), F.col(c)).alias("order"), F.col(c).alias("node"))
        both = left.select("a", "b").union(left.select("b", "a"))
        target = (
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("best"))
            .select("node", F.least("best", order("node"))["node"].alias("target"))
        )
        target = stored(target, "targets")
        moved = (
            left.join(target.toDF("a", "to_a"), "a")
            .join(target.toDF("b", "to_b"), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .filter("a != b")
            .distinct()
        )
        left = stored(moved, "links")
        rounds.append(target)
    if not rounds:
        return spark.createDataFrame([], "node long, component long")
    labels = rounds.pop().toDF("node", "component")
    while rounds:
        earlier = rounds.pop()
        labels = (
            earlier.join(labels.withColumnRenamed("node", "target"), "target", "left")
            .select("node", F.coalesce("component", "target").alias("component"))
        )
    return stored(labels, "components")
