"""Groups of rows that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.sources.tables import saved


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node named in ``links``.

    ``links`` has two columns of one type that can be ordered, such as ids or texts; order, repeats and self-links don't matter. Every round
    hangs each node's larger neighbours, then its smaller ones, on its smallest neighbour,
    until each group is a star around its smallest node. Rounds grow with the logarithm of
    a group's diameter. Every round is written to the shared folder; nothing but two sums
    per round reaches the driver. A node that has only self-links is left out.
    """
    x, y = links.columns
    edges = links.where(F.col(x) != F.col(y)) \
        .select(F.greatest(x, y).alias("node"), F.least(x, y).alias("to")).distinct()
    edges, before = saved(edges, "links"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            smallest = edges.select(F.col("to").alias("node"), "to").distinct()
            return edges.unionByName(smallest).withColumnRenamed("to", "component")
        before = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        # Written first, so that both sides of the join are plain scans and a hub's rows can be split.
        least = saved(both.groupBy("node").agg(F.min("to").alias("least"))
                      .select("node", F.least("node", "least").alias("least")), "links")
        outer = both.join(least, "node").where(F.col("to") > F.col("node")) \
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        nearest = outer.groupBy("node").agg(F.min("to").alias("least"))
        inner = outer.join(nearest, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("to")),
            F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e")) \
            .select("e.node", "e.to").where(F.col("node") != F.col("to")).distinct()
        edges = saved(inner, "links")
